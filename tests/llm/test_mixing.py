"""Test source mixing against hand-computed targets and the knapsack solver against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.mixing import cyclic_weights, fit_budget, mix_sources, named_weights
from tests.llm.support import (
    collect_multiset,
    make_edge_case_documents,
    table,
    split_words,
)


def make_docs_with_source(spark, rows):
    return table(spark, rows, doc_id="int64", text="string", source="string")


def get_sampled_by_source(mix_rows):
    sampled_sizes = Counter()
    for row in mix_rows:
        sampled_sizes[row.source] += row.size * row.copies
    return sampled_sizes


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, data):
    sizes = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    quotas = fit_budget(sizes, counts, budget, seed=0)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*map(range, counts + 1))
    )
    assert ((quotas >= 0) & (quotas <= counts)).all()
    assert abs(sizes @ quotas - budget) == min_error


def test_large_budget_is_met_exactly_and_preserves_size_distribution():
    sizes = np.arange(1, 3000)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) // 3
    quotas = fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ quotas == budget
    assert quotas / counts == pytest.approx(1 / 3, abs=0.001)


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    # With 3000 words and weights 5, 2, 1, 5, "B" is capped at 200 first, then null at 1400.
    sizes = {"B": 100, "a": 600, "é": 600, None: 700}
    rows = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    mix_rows = mix_sources(
        make_docs_with_source(spark, rows), cyclic_weights((5, 2, 1)), 1.5, 2
    ).collect()
    targets = {row.source: row.target for row in mix_rows}
    assert targets == pytest.approx(
        {"B": 200, "a": 2800 / 3, "é": 1400 / 3, None: 1400}
    )
    assert get_sampled_by_source(mix_rows) == {"B": 200, "a": 930, "é": 470, None: 1400}
    assert {row.source: row.source_size for row in mix_rows} == sizes
    assert {row.copies for row in mix_rows if row.source == "a"} == {1, 2}


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skewed_sizes(spark):
    rng = random.Random(0)
    rows = [
        (n, "x\ty\n" * rng.randint(1, 90) + "z" * (n % 2), "web") for n in range(200)
    ]
    rows += [(n, "the same seven words in every copy", "web") for n in range(200, 500)]
    rows += [(*row, None) for row in make_edge_case_documents()] + [(700, "", "blank")]
    weight_fn = named_weights({"web": 1, "blank": 9}, default=2)
    mix_df = mix_sources(make_docs_with_source(spark, rows), weight_fn)
    repartitioned_mix_df = mix_sources(
        make_docs_with_source(spark, rows[::-1]).repartition(5), weight_fn, lanes=3
    )
    assert collect_multiset(mix_df) == collect_multiset(repartitioned_mix_df)
    assert collect_multiset(mix_df, "doc_id", "size") == Counter(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    web_rows = mix_df.filter("source = 'web'").collect()
    assert get_sampled_by_source(web_rows)["web"] == round(web_rows[0].target)
    assert collect_multiset(
        mix_sources(make_docs_with_source(spark, rows), weight_fn, seed=1)
    ) != collect_multiset(mix_df)


def test_quota_can_select_subset_of_identical_rows(spark):
    rows = [(None, "two words", "web")] * 100
    mix_df = mix_sources(
        make_docs_with_source(spark, rows), named_weights({"web": 1}), budget_share=1.3
    )
    assert collect_multiset(mix_df, "copies") == {(2,): 30, (1,): 70}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_docs_with_source(spark, []), cyclic_weights((5, 2, 1))
        ).collect()
        == []
    )
