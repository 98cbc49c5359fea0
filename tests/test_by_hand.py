"""Boundary-case tests for audit reports, using small inputs and hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import deliveries, queries
from tallyhouse.operators.validation import get_staged_verdicts
from tests.support import (
    DICTIONARIES,
    make_dataframe,
    with_sequential_ids,
    rows_of,
    make_tables,
    write_export_folder,
)

AMOUNT_PRECISION = Decimal("0.0001")


def day(day_of_month, month=3):
    return date(2024, month, day_of_month)


def make_rows(column, *values, **common_fields):
    return [{column: value, **common_fields} for value in values]


def staged(*batches):
    """Build staging table rows from `[header, *lines]` batches, with batch IDs starting at 1."""
    tables = {"batches": [], "raw_headers": [], "raw_lines": []}
    for batch_id, (header, *lines) in enumerate(batches, 1):
        entity_period = {
            name: header[name] for name in ("entity_id", "period") if name in header
        }
        tables["batches"].append({"batch_id": batch_id})
        tables["raw_headers"].append({"batch_id": batch_id, **header})
        tables["raw_lines"] += [
            {"batch_id": batch_id, **entity_period, **line} for line in lines
        ]
    return tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, lines=(), statements=({},), **tables):
        base_tables = {
            "posted_lines": with_sequential_ids("line_id", lines),
            "posted_statements": with_sequential_ids("statement_id", statements),
            "client_register": [{}],
            "report_requests": [{"request_id": 1}],
        }
        return rows_of(
            query(
                spark,
                write_export_folder(tmp_path, DICTIONARIES | base_tables | tables),
            )
        )

    return run_query


def test_foreign_currency_lines(run):
    lines = make_rows("currency", "PLN", "pln ", "zł", "Zł", "", " ", "EUR")
    assert run(
        queries.foreign_currency_lines, [*lines, {"currency": "eur", "amount": -3}]
    ) == [
        ("E1", "202403", "EUR", 2, 10, 3),
        ("E1", "202403", "unknown", 2, 20, 0),
    ]


def test_split_payments(run):
    lines = [
        *make_rows("currency", "PLN", "pln", "zł", "EUR", "", amount=5000),
        *make_rows("amount", 15_000, -5000),
        *make_rows("amount", 7500, 7500 - AMOUNT_PRECISION, operation_date=day(5)),
    ]
    assert run(queries.split_payments, lines) == [("E1", "FAR", day(4), 3, 15_000, 1)]


def test_first_digit_test(run):
    benford_p1 = math.log10(2)
    benford_p9 = math.log10(10 / 9)
    deviation = 2 * (1 - benford_p1 - benford_p9) / 9
    chi_square = 4 * (0.25 / benford_p1 + 0.25 / benford_p9 - 1)
    assert run(
        queries.first_digit_test,
        make_rows("amount", 10, -199, 90, 9999, 10 - AMOUNT_PRECISION, 0),
    ) == [("E1", 4, round(deviation, 6), round(chi_square, 2), 9)]


def test_audit_sample(run):
    lines = [
        *make_rows("amount", AMOUNT_PRECISION, 0, 99_999, -100_001),
        {"amount": 50_000 - AMOUNT_PRECISION},
    ]
    lines[-1]["operation_date"] = day(1)
    assert run(
        queries.audit_sample, [*lines, {"currency": "EUR", "amount": 49_999}]
    ) == [
        (1, "E1", "PLN", AMOUNT_PRECISION, 50_000, 1),
        (4, "E1", "PLN", -100_001, 250_000, 2),
    ]


def test_duplicate_payments(run):
    duplicates = [{}, {"statement_id": 2}, {"sender_code": "OTHER"}]
    unflagged = [
        {"description": "goods "},
        *make_rows("statement_id", 3, 9),
        *make_rows("amount", -10, -10),
    ]
    assert run(
        queries.duplicate_payments,
        duplicates + unflagged,
        [{}, {}, {"entity_id": "e2"}],
    ) == [
        (2, 1, "E1", 10, 3),
        (3, 1, "E1", 10, 3),
    ]


def test_recurring_payments(run):
    dates = (
        date(2023, 11, 30),
        date(2023, 12, 1),
        day(1, 1),
        day(31, 1),
        day(1, 3),
        day(1, 4),
    )
    lines = [
        *make_rows("operation_date", *dates),
        {"operation_date": day(1, 2), "amount": 11},
    ]
    assert run(queries.recurring_payments, lines) == [
        ("E1", "FAR", "PLN", 10, "202311", "202401", 3, 4)
    ]


def test_unusual_amounts(run):
    lines = make_rows("amount", 1, 1, 1, 2, 9, 9, 20, 20 + AMOUNT_PRECISION)
    undersized_group = make_rows("amount", *[1] * 6, 1000, -1, receiver_code="RARE")
    assert run(queries.unusual_amounts, lines + undersized_group) == [
        (8, "E1", "FAR", "PLN", 20 + AMOUNT_PRECISION, 2, 8)
    ]


def test_match_intercompany_transfers(run):
    credit = {
        "statement_id": 2,
        "sender_code": "FAR",
        "receiver_code": "OWN",
        "amount": -10,
    }
    lines = [{}, {"currency": "EUR"}, {"receiver_code": "OUTSIDER"}]
    lines += make_rows("operation_date", day(8), day(7), day(1), **credit)
    assert run(
        queries.match_intercompany_transfers, lines, [{}, {"entity_id": "e2"}]
    ) == [
        (1, "E1", 10, 2, 5, "e2", 3),
        (2, "E1", 10, 0, None, None, None),
    ]


def test_missing_months(run):
    statements = make_rows("period", "202311", "202402", "202403", "202413")
    statements += [
        {"entity_id": "e2", "period": "202402"},
        {"entity_id": "e1", "period": "202409"},
    ]
    assert run(queries.missing_months, statements=statements) == [
        ("E1", "202312", "202401", 2, False),
        ("e2", "202403", "202403", 1, True),
    ]


def test_statement_coverage_gaps(run):
    day_ranges = [(1, 10), (2, 3), (11, 12), (14, 13), (15, 15), (17, 20)]
    statements = [
        {"date_from": day(start), "date_to": day(end)} for start, end in day_ranges
    ]
    assert run(queries.statement_coverage_gaps, statements=statements) == [
        ("E1", day(13), day(14), 2),
        ("E1", day(16), day(16), 1),
    ]


def test_statement_reconciliation(run):
    lines = make_rows("operation_date", day(1), day(31), day(1, 4))
    lines += [{"amount": -4, "currency": ""}, *make_rows("statement_id", 3, 9)]
    reversed_range = {"statement_no": "w1", "date_from": day(9), "date_to": day(2)}
    assert run(queries.statement_reconciliation, lines, [{}, {}, reversed_range]) == [
        (1, "E1", "202403", 4, 30, 4, 2, 1, True),
        (2, "E1", "202403", 0, 0, 0, 0, 0, True),
        (3, "E1", "202403", 1, 10, 0, 1, 1, False),
    ]


def test_top_clients(run):
    clients = with_sequential_ids(
        "client_id", [*make_rows("tax_id", *"fedcba"), {"tax_id": "f"}]
    )
    clients[-1]["client_name"] = "Renamed"
    lines = [
        *make_rows("statement_id", *range(1, 8)),
        {"currency": "pln"},
        {"amount": -5},
    ]
    statements = make_rows("client_id", *range(1, 8))
    assert run(queries.top_clients, lines, statements, client_register=clients) == [
        ("E1", 1, "f", "Renamed", 2, 20, pytest.approx(2 / 7)),
        *(
            ("E1", rank, tax_id, "Client", 1, 10, pytest.approx(1 / 7))
            for rank, tax_id in enumerate("abcd", 2)
        ),
    ]


def test_turnover_summary(run):
    lines = [
        {},
        {"currency": "pln ", "amount": 0},
        *make_rows("statement_id", 2, 9, amount=-3),
    ]
    assert run(queries.turnover_summary, lines, [{}, {"period": "202402"}]) == [
        ("all", "PLN", None, None, 3, 2, 10, 3),
        ("entity", "PLN", "E1", None, 3, 2, 10, 3),
        ("entity_period", "PLN", "E1", "202402", 1, 1, 0, 3),
        ("entity_period", "PLN", "E1", "202403", 2, 1, 10, 0),
        ("period", "PLN", None, "202402", 1, 1, 0, 3),
        ("period", "PLN", None, "202403", 2, 1, 10, 0),
    ]


def test_reload_differences(run):
    equivalent_line = {
        "amount": "10,00",
        "operation_date": "20240304",
        "sender_code": "own",
    }
    batches = staged(
        [{}, {"amount": "1"}],
        [{}, equivalent_line, {"amount": "8"}],
        [{}, {"amount": "x"}],
    )
    row_prefix = (2, "E1", "202403", "W1", "OWN", "FAR", day(4))
    assert run(
        queries.reload_differences, make_rows("amount", 10, 7, 7), **batches
    ) == [
        (*row_prefix, 7, "PLN", "goods", 2, 0),
        (*row_prefix, 8, "PLN", "goods", 0, 1),
    ]


def test_filings_to_resubmit(run):
    batches = staged([{"period": "202401"}, {"amount": "4"}], [{}, {"amount": "6"}])
    periods = ("202312", "202401", "202402", "202403", "202404")
    requests = with_sequential_ids("request_id", make_rows("period", *periods))
    assert run(
        queries.filings_to_resubmit, [{}], report_requests=requests, **batches
    ) == [
        ("E1", "202401", 1, 0, -4),
        ("E1", "202402", None, -4, -4),
        ("E1", "202403", 2, -4, 0),
    ]


def test_unfiled_months(run):
    april = {"entity_id": "E2", "period": "202404"}
    unknown_sender = {"sender_code": "GONE"}
    batches = staged(
        [april, {}],
        [april, unknown_sender],
        [{}, unknown_sender],
        [{"period": "202402"}],
    )
    statements = make_rows("period", "202403", "202403", "202401", "202413")
    filings = with_sequential_ids(
        "filing_id", [{"period": "202401"}, {"entity_id": "e1"}]
    )
    assert run(
        queries.unfiled_months, statements=statements, sent_filings=filings, **batches
    ) == [
        ("E1", "202402", "blocked", 4, 7, 0),
        ("E1", "202403", "to_file", 3, 8, 2),
        ("e2", "202404", "to_post", 1, None, 0),
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_resent_batches(run, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    a, b = make_rows("description", "a", "A")
    batches = staged(
        [{}, a, a, b], [{}, a, b, b], [{}, b, a, a], [{}, b, b, a], [{}, a, b]
    )
    assert run(queries.resent_batches, **batches) == [(3, 1, 1, 3), (4, 2, 1, 3)]


def test_rejection_rates(run):
    invalid_batch = [{}, {"receiver_code": "?"}, {"statement_no": "lost"}]
    tables = staged([{}, {}], invalid_batch, [{}], [{}, {}])
    tables["batches"][-1]["received_at"] = datetime(2024, 4, 30, 23, 59)
    assert run(queries.rejection_rates, **tables) == [
        ("clerk", "202404", 1, 0, 0, None, 0),
        ("clerk", "202405", 3, 2, pytest.approx(2 / 3), 7, 2),
    ]


def test_retry_rejected_batches(spark):
    new_receiver = {"receiver_code": "new"}
    february = {"period": "202402"}
    batches = staged(
        [{}, new_receiver],
        [{}, {}],
        [february, new_receiver],
        [february, {**new_receiver, "amount": "x"}],
    )
    tables = make_tables(spark, **DICTIONARIES, **batches)
    new_accounts_df = make_dataframe(spark, "accounts", [{"code": "NEW"}])
    assert rows_of(
        deliveries.retry_rejected_batches(
            get_staged_verdicts(tables), tables, new_accounts_df
        )
    ) == [
        (1, 9, None, "superseded"),
        (3, 9, None, "loadable"),
        (4, 9, 10, "rejected"),
    ]


def test_counterparty_mismatches(run):
    lines = make_rows(
        "counterparty_tax_id", "111", "de111 ", "222", "", "PL333", "333", "PL"
    )
    lines.append({"counterparty_tax_id": "444", "statement_no": "lost"})
    headers = make_rows("tax_id", "PL111", "PL111", "Č-222")
    assert run(
        queries.counterparty_mismatches, raw_headers=headers, raw_lines=lines
    ) == [
        (1, "E1", "202403", "W1", "333", 2),
        (1, "E1", "202403", "W1", "PL", 1),
    ]
