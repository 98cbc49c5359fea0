"""Predefined reports. `data_path` is a warehouse or a directory of exported tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    categories,
    coverage,
    deliveries,
    filing_risks,
    forecast,
    network,
    payments,
    segments,
    sketches,
    suspicion,
    transfers,
    turnover,
)
from tallyhouse.operators.requests import get_requested_filings
from tallyhouse.sources.warehouse import open_tables


def reload_differences(spark: SparkSession, data_path: str) -> DataFrame:
    """List the lines that staged corrections would add to or remove from stored months.

    Use this to review changes before posting. An updated line appears as a delete and an insert.
    """
    return deliveries.reload_differences(open_tables(spark, data_path))


def filings_to_resubmit(spark: SparkSession, data_path: str) -> DataFrame:
    """List the requested filings that staged batches would make stale.

    A filing is stale if its month is reloaded, or a prior month's reload alters its opening balance.
    """
    tables = open_tables(spark, data_path)
    filings = get_requested_filings(tables["report_requests"], tables["entities"])
    return deliveries.filings_to_resubmit(filings, tables)


def unfiled_months(spark: SparkSession, data_path: str) -> DataFrame:
    """List stored or staged months that have not been filed, with their processing state.

    For a warehouse, filings in its `filed_months` table count as well as those in `sent_filings`.
    """
    tables = open_tables(spark, data_path)
    filed_months = tables["sent_filings"]
    if tables.has_table("filed_months"):
        filed_months = filed_months.unionByName(
            tables["filed_months"], allowMissingColumns=True
        )
    return deliveries.unfiled_months(filed_months, tables)


def resent_batches(spark: SparkSession, data_path: str) -> DataFrame:
    """Find staged batches that are exact duplicates of an earlier batch.

    Row order is ignored. Each duplicate is paired with the first batch that had the same content.
    """
    tables = open_tables(spark, data_path)
    return deliveries.resent_batches(tables["raw_headers"], tables["raw_lines"])


def rejection_rates(spark: SparkSession, data_path: str) -> DataFrame:
    """Compute each sender's monthly batch rejection rate.

    Includes the most common fault, to show which senders need support and why.
    """
    return deliveries.rejection_rates(open_tables(spark, data_path))


def counterparty_mismatches(spark: SparkSession, data_path: str) -> DataFrame:
    """Count staged lines that a filing would report under the wrong client.

    A filing uses the statement's client for every line, regardless of the line's counterparty.
    """
    tables = open_tables(spark, data_path)
    return deliveries.counterparty_mismatches(
        tables["raw_lines"], tables["raw_headers"]
    )


def missing_months(spark: SparkSession, data_path: str) -> DataFrame:
    """Find month ranges for which a company has no statements.

    `is_ongoing` flags a gap that extends to the latest stored month: deliveries have stopped.
    """
    tables = open_tables(spark, data_path)
    return coverage.missing_months(tables["posted_statements"], tables["entities"])


def statement_reconciliation(spark: SparkSession, data_path: str) -> DataFrame:
    """Report totals and data quality issues for each stored statement.

    Identifies empty statements, lines outside the date range and duplicate statement numbers.
    """
    tables = open_tables(spark, data_path)
    return coverage.statement_reconciliation(
        tables["posted_lines"], tables["posted_statements"]
    )


def statement_coverage_gaps(spark: SparkSession, data_path: str) -> DataFrame:
    """Find date ranges that none of a company's statements cover.

    A month can be stored and still lack a statement; payments on those days would be unreported.
    """
    return coverage.statement_coverage_gaps(
        open_tables(spark, data_path)["posted_statements"]
    )


def turnover_summary(spark: SparkSession, data_path: str) -> DataFrame:
    """Sum debits and credits per currency, with subtotals by company and by month."""
    tables = open_tables(spark, data_path)
    return turnover.turnover_summary(
        tables["posted_lines"], tables["posted_statements"]
    )


def top_clients(spark: SparkSession, data_path: str) -> DataFrame:
    """List each company's top five clients by amount paid.

    Includes each client's share of the company's home-currency spending, to show concentration.
    """
    tables = open_tables(spark, data_path)
    return turnover.top_clients(
        tables["posted_lines"], tables["posted_statements"], tables["client_register"]
    )


def duplicate_payments(spark: SparkSession, data_path: str) -> DataFrame:
    """Find likely duplicate payments.

    Each duplicate is a potentially recoverable overpayment and is listed with its original line.
    """
    return payments.duplicate_payments(open_tables(spark, data_path).ledger())


def recurring_payments(spark: SparkSession, data_path: str) -> DataFrame:
    """Find payments that recur for at least three consecutive months.

    Matches the same amount paid to the same account, as with rent, leases and subscriptions.
    """
    return payments.recurring_payments(open_tables(spark, data_path).ledger())


def unusual_amounts(spark: SparkSession, data_path: str) -> DataFrame:
    """Find payments above ten times the company's median payment to the same account.

    These may indicate a misparsed decimal separator. Requires at least eight payments per account.
    """
    return payments.unusual_amounts(open_tables(spark, data_path).ledger())


def audit_sample(spark: SparkSession, data_path: str) -> DataFrame:
    """Select a deterministic sample of each company's lines, weighted by amount.

    Auditors verify these lines manually. Every line of 100,000 or more is included.
    """
    return payments.audit_sample(open_tables(spark, data_path).ledger())


def match_intercompany_transfers(spark: SparkSession, data_path: str) -> DataFrame:
    """Match each payment to another reporting company with the corresponding credit.

    A `mirror_count` of 0 means no other company's statements contain a matching credit.
    """
    tables = open_tables(spark, data_path)
    return transfers.match_intercompany_transfers(
        tables.ledger(), lines=tables["posted_lines"]
    )


def group_client_identities(spark: SparkSession, data_path: str) -> DataFrame:
    """Resolve all client records for the same firm to a single identity.

    Renames, takeovers and tax ID prefixes split a firm into records that share a name or an ID.
    """
    return network.group_client_identities(
        open_tables(spark, data_path)["client_register"]
    )


def trace_payment_hops(spark: SparkSession, data_path: str) -> DataFrame:
    """Find the accounts reachable from the sender with the most payments.

    Follow `via_code` back from any account to reconstruct a shortest path for an investigation.
    """
    return network.trace_payment_hops(open_tables(spark, data_path)["posted_lines"])


def circular_payment_groups(spark: SparkSession, data_path: str) -> DataFrame:
    """Find groups of accounts connected by payment cycles.

    Round-tripping funds through these accounts may be inflating turnover.
    """
    return network.circular_payment_groups(
        open_tables(spark, data_path)["posted_lines"]
    )


def approx_distinct_receivers(spark: SparkSession, data_path: str) -> DataFrame:
    """Estimate the number of distinct receiving accounts per company, per month and overall.

    Distinct counts are not additive, but sketches can be merged, so one pass gives all three levels.
    """
    return sketches.approx_distinct_receivers(open_tables(spark, data_path).ledger())


def approx_amount_quantiles(spark: SparkSession, data_path: str) -> DataFrame:
    """Estimate payment amount quantiles per month and currency.

    Returns the median and the 90th and 99th percentiles, which are used to set audit thresholds.
    """
    return sketches.approx_amount_quantiles(open_tables(spark, data_path).ledger())


def approx_frequent_receivers(spark: SparkSession, data_path: str) -> DataFrame:
    """Find the most frequent receiving accounts (heavy hitters).

    Returns accounts that appear on at least one line in 500, without counting every account.
    """
    return sketches.approx_frequent_receivers(
        open_tables(spark, data_path)["posted_lines"]
    )


def categorize_lines(
    spark: SparkSession, data_path: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict a bookkeeping category for every line.

    Bookkeepers label only some lines. Labels from `train_before` onward are held out for testing.
    """
    return categories.categorize_lines(
        open_tables(spark, data_path)["posted_lines"], train_before
    )


def forecast_monthly_debits(spark: SparkSession, data_path: str) -> DataFrame:
    """Compare each company's actual and forecast spending for the latest month.

    A large deviation suggests that the month's filing is incomplete or inflated.
    """
    tables = open_tables(spark, data_path)
    return forecast.forecast_monthly_debits(
        tables["posted_lines"], tables["posted_statements"]
    )


def segment_entities(spark: SparkSession, data_path: str) -> DataFrame:
    """Cluster companies into five peer groups.

    Uses line counts, amounts and the shares of credit and foreign-currency lines, so that auditors
    can compare similar companies.
    """
    tables = open_tables(spark, data_path)
    return segments.segment_entities(
        tables["posted_lines"], tables["posted_statements"]
    )


def learn_suspicious_payments(spark: SparkSession, data_path: str) -> DataFrame:
    """Rank each company's payments by audit risk."""
    return suspicion.learn_suspicious_payments(open_tables(spark, data_path).ledger())


def check_identifiers(spark: SparkSession, data_path: str) -> DataFrame:
    """Find tax IDs and account numbers with an invalid format or checksum, to fix before filing."""
    tables = open_tables(spark, data_path)
    return filing_risks.check_identifiers(tables["entities"], tables["accounts"])


def foreign_currency_lines(spark: SparkSession, data_path: str) -> DataFrame:
    """Summarize the foreign amounts each requested filing would misreport as home currency."""
    tables = open_tables(spark, data_path)
    filings = get_requested_filings(tables["report_requests"], tables["entities"])
    return filing_risks.foreign_currency_lines(filings, tables)


def split_payments(spark: SparkSession, data_path: str) -> DataFrame:
    """Find payments that appear to have been split to stay under an approval limit."""
    return payments.split_payments(open_tables(spark, data_path).ledger())


def first_digit_test(spark: SparkSession, data_path: str) -> DataFrame:
    """Test each company's amounts against Benford's law to detect fabricated values."""
    return payments.first_digit_test(open_tables(spark, data_path).ledger())
