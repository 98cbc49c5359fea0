"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import queries
from tallyhouse.analytics.categories import categorize_lines
from tallyhouse.analytics.forecast import forecast_monthly_debits
from tallyhouse.analytics.segments import segment_entities
from tallyhouse.analytics.sketches import approx_frequent_receivers
from tallyhouse.analytics.suspicion import learn_suspicious_payments
from tallyhouse.sources.tables import TableFolder
from tests.support import make_dataframe, with_sequential_ids, rows_of, make_tables

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(params=["awkward", "generated"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_ledger(folder):
    lines = pd.read_parquet(f"{folder}/posted_lines.parquet")
    return lines.merge(pd.read_parquet(f"{folder}/posted_statements.parquet"))


def test_approx_distinct_receivers_are_within_three_percent(spark, folder):
    ledger = read_ledger(folder).assign(all="").rename(columns={"entity_id": "entity"})
    exact_counts = {
        (grain, key): (len(group), group.receiver_code.nunique())
        for grain in ("entity", "period", "all")
        for key, group in ledger.groupby(grain)
    }
    estimates = rows_of(queries.approx_distinct_receivers(spark, folder))
    assert [row[:2] for row in estimates] == sorted(exact_counts)
    for grain, key, line_count, estimate in estimates:
        expected_lines, expected_receivers = exact_counts[grain, key]
        assert (line_count, estimate) == (
            expected_lines,
            pytest.approx(expected_receivers, rel=0.03),
        )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, folder):
    ledger = read_ledger(folder)
    groups = dict(
        list(ledger[ledger.amount > 0].groupby(["period", "currency"]).amount)
    )
    quantiles = rows_of(queries.approx_amount_quantiles(spark, folder))
    assert [row[:2] for row in quantiles] == sorted(groups)
    for period, currency, count, *values in quantiles:
        amounts = sorted(groups[period, currency])
        assert count == len(amounts)
        for probability, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((probability - 0.001) * count), 1)
            assert (
                value
                in amounts[min_rank - 1 : math.ceil((probability + 0.001) * count)]
            )


def test_finds_frequent_receivers_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"hot": 70_000, "": 4_000, "just in": 400, "just out": 199}
    lines_df = spark.range(200_000 - sum(counts.values())).selectExpr(
        "string(id) AS receiver_code"
    )
    for code, count in counts.items():
        lines_df = lines_df.union(spark.range(count).select(F.lit(code)))
    actual = dict(approx_frequent_receivers(lines_df.repartition(4)).collect())
    assert actual == {
        code: pytest.approx(counts[code], abs=100) for code in ("hot", "", "just in")
    }


def test_category_accuracy_on_held_out_lines(spark, generated):
    lines = pd.read_parquet(f"{generated}/posted_lines.parquet")
    predictions = queries.categorize_lines(spark, generated).toPandas().merge(lines)
    held_out, training = (
        predictions[predictions.data_role == split] for split in ("test", "train")
    )
    assert len(held_out) > 500
    assert (held_out.predicted_category == held_out.booked_category).mean() > 0.8
    assert set(predictions.predicted_category) <= set(training.booked_category)
    assert predictions.confidence.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward):
    lines_df = TableFolder(spark, awkward)["posted_lines"]
    label = F.when(
        F.col("operation_date") < NEW_YEAR, F.col("booked_category")
    ).otherwise("leak")
    columns = ("line_id", "predicted_category", "confidence")
    before = rows_of(categorize_lines(lines_df, NEW_YEAR), *columns)
    after = rows_of(
        categorize_lines(lines_df.withColumn("booked_category", label), NEW_YEAR),
        *columns,
    )
    assert before == after
    assert {category for _, category, _ in before} <= {"rent", "fees", ""}


@pytest.mark.parametrize(("label", "confidence"), [("rent", 1.0), (None, None)])
def test_categorize_lines_with_single_class_or_no_labels(spark, label, confidence):
    lines = [
        {"booked_category": label, "operation_date": date(2023, 5, 1)},
        {"description": ""},
    ]
    predictions_df = categorize_lines(
        make_dataframe(spark, "posted_lines", with_sequential_ids("line_id", lines)),
        NEW_YEAR,
    )
    assert (
        rows_of(predictions_df, "predicted_category", "confidence")
        == [(label, confidence)] * 2
    )


def test_forecast_outperforms_naive_last_month_baseline(spark, generated):
    ledger = read_ledger(generated)
    forecasts = queries.forecast_monthly_debits(spark, generated).toPandas().dropna()
    is_history = ledger.period.str.fullmatch(r"\d{6}") & (
        ledger.period < forecasts.period.max()
    )
    debits = ledger[is_history & (ledger.amount > 0) & (ledger.currency == "PLN")]
    baseline = (
        debits.groupby(["entity_id", "period"]).amount.sum().groupby("entity_id").last()
    )

    def mean_abs_log_error(predicted):
        actual = forecasts.actual_debits.astype(float)
        return np.abs(np.log1p(predicted.astype(float)) - np.log1p(actual)).mean()

    assert len(forecasts) >= 40
    assert mean_abs_log_error(forecasts.forecast_debits) < mean_abs_log_error(
        forecasts.entity_id.map(baseline)
    )


def test_latest_month_does_not_leak_into_forecast(spark):
    periods = ["202311", "202312", "202402", "202413"]
    statements = with_sequential_ids(
        "statement_id", [{"period": period} for period in periods]
    )
    lines = with_sequential_ids(
        "statement_id", [{"amount": amount} for amount in (100, 100, 9e9, 5)]
    )
    tables = make_tables(
        spark,
        posted_statements=statements,
        posted_lines=with_sequential_ids("line_id", lines),
    )
    forecast_df = forecast_monthly_debits(
        tables["posted_lines"], tables["posted_statements"]
    )
    assert rows_of(forecast_df) == [("E1", "202402", 2, 9e9, pytest.approx(100))]


def test_segments_explain_over_40_percent_of_variance(spark, folder):
    entities = queries.segment_entities(spark, folder).toPandas().set_index("entity_id")
    segments = entities.pop("segment")
    scaled = (entities - entities.mean()) / entities.std()
    residuals = scaled - scaled.groupby(segments).transform("mean")
    assert set(segments) <= set(range(5))
    assert (residuals**2).sum().sum() < 0.6 * (scaled**2).sum().sum()


@pytest.mark.parametrize("entity_count", [1, 3])
def test_identical_entities_share_a_segment(spark, entity_count):
    statements = with_sequential_ids(
        "statement_id", [{"entity_id": f"E{n}"} for n in range(entity_count)]
    )
    lines = with_sequential_ids(
        "line_id", with_sequential_ids("statement_id", [{}] * entity_count)
    )
    tables = make_tables(spark, posted_statements=statements, posted_lines=lines)
    segments_df = segment_entities(tables["posted_lines"], tables["posted_statements"])
    assert rows_of(segments_df, "segment") == [(0,)] * entity_count


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = Random(8)
    normal_lines = [
        {
            "receiver_code": f"R{base_amount}",
            "amount": round(base_amount * rng.uniform(0.7, 1.4), 2),
            "description": f"invoice {invoice_no}",
        }
        for base_amount in (50, 400, 9000)
        for invoice_no in range(120)
    ]
    # Synthetic anomalies. The first amount would be normal for a different payee.
    anomalies = {
        "amount": {"amount": 9000},
        "receiver": {"receiver_code": "STRANGER"},
        "currency": {"currency": "CHF"},
        "sender": {"sender_code": "DORMANT"},
        "weekday": {"operation_date": date(2024, 3, 10)},
    }
    lines = [
        {"receiver_code": "R50", "amount": 50, **overrides}
        for overrides in anomalies.values()
    ]
    lines = with_sequential_ids("line_id", lines + normal_lines + normal_lines[:1])
    ledger_df = make_tables(spark, posted_statements=[{}], posted_lines=lines).ledger()
    top_ranked_df = learn_suspicious_payments(ledger_df).where(
        F.col("entity_rank") <= len(anomalies) + 1
    )
    assert rows_of(top_ranked_df, "line_id", "main_reason") == [
        *enumerate(anomalies, 1),
        (366, "repeat"),
    ]


def test_decimal_separator_errors_rank_in_top_decile_per_entity(spark, generated):
    is_misread = F.col("line_id") % 211 == 0
    amount = F.when(is_misread, F.col("amount") * 100).otherwise(F.col("amount"))
    ledger_df = TableFolder(spark, generated).ledger().withColumn("amount", amount)
    ranked = (
        learn_suspicious_payments(ledger_df)
        .withColumn("is_misread", is_misread)
        .toPandas()
    )
    relative_rank = ranked.entity_rank / ranked.groupby(
        "entity_id"
    ).entity_rank.transform("max")
    assert (relative_rank[ranked.is_misread] <= 0.1).mean() > 0.8


def test_duplicate_payments_rank_in_top_decile_per_entity(spark, generated):
    ranked = queries.learn_suspicious_payments(spark, generated).toPandas()
    relative_rank = ranked.entity_rank / ranked.groupby(
        "entity_id"
    ).entity_rank.transform("max")
    duplicates = queries.duplicate_payments(spark, generated).toPandas()
    assert (relative_rank[ranked.line_id.isin(duplicates.line_id)] <= 0.1).mean() > 0.95


def test_every_debit_gets_a_finite_score_and_a_rank(spark, awkward):
    ledger = read_ledger(awkward)
    ranked = queries.learn_suspicious_payments(spark, awkward).toPandas()
    assert sorted(ranked.line_id) == sorted(ledger[ledger.amount > 0].line_id)
    assert np.isfinite(ranked.score).all()
    for _, lines in ranked.sort_values("entity_rank").groupby("entity_id"):
        assert list(lines.entity_rank) == list(range(1, len(lines) + 1))
        assert lines.score.is_monotonic_decreasing
