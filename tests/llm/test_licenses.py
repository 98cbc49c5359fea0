"""Test license detection against brute-force substring and phrase search."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.license_texts import NOTICES, PHRASES
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
)


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", min_size=1), min_size=1, max_size=4), st.text("abcd"))
def test_matching_statistics_return_longest_match_lengths(templates, text):
    automaton = SuffixAutomaton(template.encode() for template in templates)
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in template for template in templates)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for length, _ in automaton.matching_statistics(text.encode())
    ] == expected


def test_finds_all_phrase_occurrences(spark):
    fragments = (
        "Under the",
        "MIT-License",
        "the",
        "CC_BY",
        "NC",
        "sa",
        "apache license,\nversion",
    )
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices([*fragments, "2.0", "ncé", "20"], k=80)))
        for n in range(200)
    ]
    rows += [
        (300, "cc by"),
        (301, "nc"),
        (302, NOTICES["apache-2"]),
        *make_edge_case_documents(),
    ]
    actual = Counter(
        (
            *row[:2],
            *(
                (match.start, match.template)
                for match in row.licenses
                if match.template in PHRASES
            ),
        )
        for row in scan_licenses(
            documents(spark, rows).coalesce(1).sort("doc_id")
        ).collect()
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_license_words(text)
        occurrences = [
            (start, phrase)
            for start, word in enumerate(words)
            for phrase in PHRASES
            if phrase.startswith(word)
            and phrase.split() == words[start:][: phrase.count(" ") + 1]
        ]
        expected[doc_id, len(words), *occurrences] += 1
    assert actual == expected


def test_chains_matches_in_edited_notices_and_ignores_fragments(spark):
    mit_words = split_license_words(NOTICES["mit"])
    cases = [(text, [(label, 1.0)]) for label, text in NOTICES.items()] + [
        (
            " ".join([*mit_words[:30], "Made Up", *mit_words[34:60], *mit_words[66:]]),
            [("mit", 1 - 10 / len(mit_words))],
        ),
        (
            NOTICES["bsd-3"].replace("the copyright holder", "Made Up Ltd"),
            [("bsd-3", 93 / 96)],
        ),
        (
            f"{NOTICES['isc']} {generate_text(50, 1)} {NOTICES['isc']}",
            [("isc", 1.0), ("isc", 1.0)],
        ),
        (" ".join([*mit_words[:45], generate_text(31, 1), *mit_words[45:]]), []),
        (" ".join([*mit_words[45:], *mit_words[:45]]), []),
        (" ".join(mit_words[:20] * 9), []),
    ]
    for row in scan_licenses(
        documents(spark, enumerate(text for text, _ in cases))
    ).collect():
        actual = [
            (match.label, match.coverage)
            for match in row.licenses
            if match.template in NOTICES
        ]
        expected = cases[row.doc_id][1]
        assert [(label, round(coverage, 2)) for label, coverage in actual] == [
            (label, round(coverage, 2)) for label, coverage in expected
        ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
