"""Reporting entry point: resolves the effective version for each request and runs its handler.

A handler receives all of its requests as one DataFrame and processes them together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filings.figures import Scope
from tallyhouse.filings.tabular import write_reports
from tallyhouse.filings.writer import write_filings
from tallyhouse.functions.dates import is_period
from tallyhouse.functions.text import fold, normalize_columns
from tallyhouse.operators.dictionaries import get_key_spellings
from tallyhouse.operators.requests import STATEMENT_REPORT, resolve_versions
from tallyhouse.operators.skew import join_summary
from tallyhouse.operators.views import detail_rows, header_rows
from tallyhouse.schemas import MONTH_KEY, REPORT_REQUESTS
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources import paths
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import open_tables

_TABULAR_REPORTS = {"headers": header_rows, "details": detail_rows}


@dataclass(frozen=True)
class ReportContext:
    """Input tables and output settings passed to report handlers."""

    tables: Tables
    output_path: str
    created_at: datetime
    scope: Scope = Scope.CUMULATIVE


# Takes requests and returns a `request_id` and `status` for each, optionally with `result_kind`,
# `row_count` and `result_path`. A request that cannot be fulfilled gets a status, not an exception.
Handler = Callable[[DataFrame, ReportContext], DataFrame]


def dispatch_reports(
    requests: DataFrame,
    context: ReportContext,
    handlers: Mapping[str, Handler] | None = None,
) -> DataFrame:
    """Route each distinct request to its handler and return the results.

    `handlers` is keyed by `report_versions.handler_name`. A version with no registered handler uses
    `handle_statement_report` if it is the latest statement report, and `echo_period` otherwise.
    """
    handlers = handlers or {}
    resolved = materialize(
        resolve_versions(requests, context.tables["report_versions"])
    )
    has_version = F.col("from_period").isNotNull()
    unregistered = resolved.filter(
        has_version & ~F.col("handler_name").isin(list(handlers))
    )
    is_latest_statement_report = F.col("is_newest") & (
        F.col("report_type") == STATEMENT_REPORT
    )
    handler_results = [
        handle_statement_report(
            unregistered.filter(is_latest_statement_report), context
        ),
        echo_period(unregistered.filter(~is_latest_statement_report), context),
        resolved.filter(~has_version).select(
            "request_id", F.lit("no_version").alias("status")
        ),
        *(
            handler(resolved.filter(F.col("handler_name") == name), context)
            for name, handler in handlers.items()
        ),
    ]
    results = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), handler_results
    )
    return resolved.select("request_id", "period", "handler_name").join(
        results, "request_id"
    )


def run_report(
    spark: SparkSession,
    warehouse_path: str,
    output_path: str,
    entity_id: str,
    period: str,
    report_type: str = STATEMENT_REPORT,
    output_kind: str = "xml",
    scope: Scope = Scope.CUMULATIVE,
    handlers: Mapping[str, Handler] | None = None,
) -> DataFrame:
    """Run `dispatch_reports` for a single request with the current timestamp."""
    now = datetime.now()
    request = [(1, now, report_type, entity_id, period, output_kind)]
    context = ReportContext(open_tables(spark, warehouse_path), output_path, now, scope)
    return dispatch_reports(
        spark.createDataFrame(request, REPORT_REQUESTS.ddl), context, handlers
    )


def export_reports(
    spark: SparkSession, warehouse_path: str, requests: DataFrame, output_path: str
) -> DataFrame:
    """Run `dispatch_reports` for the header and detail requests only."""
    context = ReportContext(
        open_tables(spark, warehouse_path), output_path, datetime.now()
    )
    return dispatch_reports(requests.filter(_result_kind() != "xml"), context)


def echo_period(requests: DataFrame, context: ReportContext) -> DataFrame:
    """Handle versions whose layout is not implemented. The result only echoes the period."""
    return requests.select("request_id", F.lit("echoed").alias("status"))


def handle_statement_report(requests: DataFrame, context: ReportContext) -> DataFrame:
    """Write the requested statement filings as `headers`, `details` or `xml` (the default).

    Each output file contains one filing, so it can be shared on its own. It is written once
    regardless of how many requests ask for it, and overwrites the output of an earlier run.
    """
    status = (
        F.when(~is_period("period"), "bad_period")
        .when(F.col("entity_id").isNull(), "unknown_entity")
        .otherwise("done")
    )
    validated = (
        requests.select(
            "request_id", "period", "output_kind", *normalize_columns("entity_id")
        )
        .join(
            get_key_spellings(context.tables["entities"], "entity_id"),
            "entity_id",
            "left",
        )
        .withColumn("entity_id", F.col("spelling"))
        .withColumn("status", status)
    )
    validated = materialize(
        validated.withColumn(
            "result_kind", F.when(F.col("status") == "done", _result_kind())
        )
    )

    def write_output(kind: str) -> DataFrame:
        targets = (
            validated.filter(F.col("result_kind") == kind).select(*MONTH_KEY).distinct()
        )
        folder = f"{context.output_path}/{kind}"
        if targets.isEmpty():
            files = targets.selectExpr("*", "0L AS row_count", "'' AS file_path")
        elif kind in _TABULAR_REPORTS:
            files = write_reports(
                targets,
                _TABULAR_REPORTS[kind](context.tables.of_months(targets)),
                folder,
            )
        else:
            files = write_filings(
                targets, context.tables, context.created_at, folder, context.scope
            )
        path = F.col("file_path").alias("result_path")
        return files.select(
            *MONTH_KEY, F.lit(kind).alias("result_kind"), "row_count", path
        )

    spark = requests.sparkSession
    paths.make_folder(spark, context.output_path)
    results = run_concurrently(
        spark, *(partial(write_output, kind) for kind in (*_TABULAR_REPORTS, "xml"))
    )
    output_files = reduce(DataFrame.unionByName, results)
    return join_summary(
        validated, output_files, [*MONTH_KEY, "result_kind"], "left"
    ).select(
        "request_id", "status", "entity_id", "result_kind", "row_count", "result_path"
    )


def _result_kind() -> Column:
    kind = fold("output_kind")
    return F.when(
        kind.isin(*map(str.upper, _TABULAR_REPORTS)), F.lower(kind)
    ).otherwise("xml")
