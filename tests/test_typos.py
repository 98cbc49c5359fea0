"""Identifier validation tests and brute-force reference helpers for fuzzy matching."""

from __future__ import annotations
from random import Random

import pytest

from tallyhouse.analytics import queries
from tallyhouse.analytics.filing_risks import check_identifiers
from tallyhouse.crosscheck import expand_sql
from tests.support import make_dataframe, with_sequential_ids, rows_of

ALL_NAME_PAIRS_SQL = expand_sql("""
WITH names AS (SELECT DISTINCT fold(client_name) AS name FROM client_register)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name) AS edit_count
FROM names a, names b
WHERE a.name < b.name AND least(length(a.name), length(b.name)) >= 8 AND edit_count <= 2
""")


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current = [i]
        for above, diagonal, target_char in zip(previous[1:], previous, target):
            current.append(
                min(above + 1, current[-1] + 1, diagonal + (source_char != target_char))
            )
        previous = current
    return previous[-1]


def add_typos(rng, text, alphabet):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


def fold(text):
    return text.upper().rstrip(" ")


def make_clients(names):
    return with_sequential_ids("client_id", [{"client_name": name} for name in names])


def test_validates_identifier_format_and_check_digit(spark):
    # Synthetic identifiers. The first of each type has valid check digits.
    tax_ids = {"A": "PL1234563218", "B": "1234563219", "C": "123-456-32-18"}
    account_numbers = {"A": "04" + "0" * 24, "B": "05" + "0" * 24, "C": "04"}
    entities = [{"entity_id": key, "tax_id": value} for key, value in tax_ids.items()]
    accounts = [
        {"code": key, "account_no": value} for key, value in account_numbers.items()
    ]
    violations_df = check_identifiers(
        make_dataframe(spark, "entities", entities),
        make_dataframe(spark, "accounts", accounts),
    )
    assert rows_of(violations_df, "table_name", "row_key", "problem") == [
        (table_name, *violation)
        for table_name in ("accounts", "entities")
        for violation in (("B", "bad_check_digit"), ("C", "bad_format"))
    ]
