"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import describe_queries, discover_queries
from tallyhouse.filings.figures import Scope
from tallyhouse.filings.layout import BUNDLED_SCHEMA
from tallyhouse.filings.schema_check import validate_filings
from tallyhouse.operators.error_log import read_log
from tallyhouse.operators.requests import STATEMENT_REPORT
from tallyhouse.plans import filing, importing, posting, reporting, setup
from tallyhouse.session import build_session
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Warehouse, open_tables
from tallyhouse.streaming.inbox_watch import watch_inbox
from tallyhouse.streaming.live_table import run_available_now

# Exit code for a job that completed but rejected some of its input.
EXIT_SOME_REJECTED = 3

_PATH_ARG_HELP = {
    "warehouse": "the warehouse folder",
    "export": "a folder with a <table>.parquet for each table",
    "tables": "a warehouse or an export",
    "inbox": "the folder into which batches are delivered",
    "output": "the folder for filings and reports",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, print or save its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        print(describe_queries())
        return 0
    result = args.job(spark or build_session(), args)
    if result is None:
        return 0
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0 if result.filter(args.rejected).isEmpty() else EXIT_SOME_REJECTED


def _set_up(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, or add missing rows to its reference tables."""
    setup.set_up(spark, args.warehouse, open_tables(spark, args.tables))


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from existing statements, or compact one into a new folder."""
    setup.copy_tables(
        spark, open_tables(spark, args.tables), args.warehouse, args.with_staging
    )


def _add_accounts(spark: SparkSession, args: Namespace) -> None:
    """Add accounts with new codes to a warehouse without changing its staging tables."""
    setup.add_accounts(
        spark, args.warehouse, open_tables(spark, args.tables)["accounts"]
    )


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Extract pending uploads from a `batches` table into an inbox."""
    Inbox(spark, args.inbox).deliver(
        TableFolder(spark, args.export)["batches"].filter("NOT staged")
    )


def _load_headers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage and validate the inbox's header files."""
    return importing.load_headers(spark, args.inbox, args.warehouse)


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage, validate and post the inbox's new batches."""
    return importing.import_inbox(spark, args.inbox, args.warehouse)


def _post(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and post staged batches, for example after adding missing reference data."""
    return posting.post_staged(spark, args.warehouse)


def _batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show row lineage for each accepted or rejected batch, newest first."""
    return posting.get_batch_lineage(Warehouse(spark, args.warehouse)).orderBy(
        F.desc("batch_id")
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Import batches that have arrived since the last checkpoint."""
    writer = watch_inbox(
        spark,
        args.inbox,
        args.warehouse,
        args.checkpoint,
        archive_loaded=args.archive_loaded,
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the error log, newest first."""
    return read_log(Warehouse(spark, args.warehouse)).orderBy(
        F.desc("logged_at"), "detail"
    )


def _file(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the filings due for a period, for all entities or only those specified."""
    entities = Warehouse(spark, args.warehouse)["entities"]
    if args.entity:
        entities = spark.createDataFrame(
            [(entity,) for entity in args.entity], "entity_id string"
        )
    months = entities.withColumn("period", F.lit(args.period))
    job = filing.file_months if args.draft else filing.file_on_record
    return job(spark, args.warehouse, months, datetime.now(), args.output, args.scope)


def _month_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import the inbox and write filings for every month loaded."""
    return filing.run_month_end(
        spark, args.inbox, args.warehouse, args.output, datetime.now(), args.scope
    )


def _correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write corrections for the filed months that have been reloaded."""
    return filing.file_corrections(
        spark, args.warehouse, datetime.now(), args.output, args.scope
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a folder of filings against the XML schema."""
    return validate_filings(spark, args.output, args.schema)


def _request(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the effective report version for one entity and period."""
    request = (args.entity, args.period, args.type, args.kind)
    return reporting.run_report(spark, args.tables, args.output, *request, args.scope)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query without modifying the tables."""
    return discover_queries()[args.name](spark, args.tables)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Load, check and file bank statements."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *paths: str, reject_if: str = "false"
    ) -> ArgumentParser:
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job, rejected=reject_if)
        for path in paths:
            subparser.add_argument(path, help=_PATH_ARG_HELP[path])
        if inspect.signature(job).return_annotation != "None":
            subparser.add_argument(
                "--save", metavar="PATH", help="write the result as a new table"
            )
            subparser.add_argument(
                "--show", metavar="N", type=int, default=50, help="rows to print"
            )
        return subparser

    has_error = "fault IS NOT NULL"
    add_command("set-up", _set_up, "tables", "warehouse")
    copy = add_command("copy", _copy, "tables", "warehouse")
    copy.add_argument(
        "--with-staging", action="store_true", help="copy the staged batches too"
    )
    add_command("add-accounts", _add_accounts, "tables", "warehouse")
    add_command("deliver", _deliver, "export", "inbox")
    add_command(
        "load-headers", _load_headers, "inbox", "warehouse", reject_if=has_error
    )
    add_command("import", _import, "inbox", "warehouse", reject_if=has_error)
    add_command("post", _post, "warehouse", reject_if=has_error)
    add_command("batches", _batches, "warehouse")
    watch = add_command("watch", _watch, "inbox", "warehouse")
    watch.add_argument("checkpoint", help="the folder in which progress is kept")
    watch.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    watch.add_argument(
        "--archive-loaded", action="store_true", help="move loaded files aside"
    )
    add_command("errors", _errors, "warehouse")
    file = add_command("file", _file, "warehouse", "output")
    file.add_argument("period", help="the month, as yyyyMM")
    file.add_argument("entity", nargs="*")
    file.add_argument(
        "--draft", action="store_true", help="write all of them, and record nothing"
    )
    month_end = add_command("month-end", _month_end, "inbox", "warehouse", "output")
    correct = add_command("correct", _correct, "warehouse", "output")
    validate = add_command("validate", _validate, "output", reject_if="NOT is_valid")
    validate.add_argument(
        "--schema",
        metavar="XSD",
        nargs="+",
        default=BUNDLED_SCHEMA,
        help="another schema than the bundled one, and then the files that it imports",
    )
    is_unfulfilled = "status NOT IN ('done', 'echoed')"
    request = add_command(
        "request", _request, "tables", "output", reject_if=is_unfulfilled
    )
    request.add_argument("period", help="the month, as yyyyMM")
    request.add_argument("entity")
    request.add_argument("--type", default=STATEMENT_REPORT, help="the report type")
    request.add_argument("--kind", default="xml", choices=["xml", "headers", "details"])
    for subparser in (file, month_end, correct, request):
        scopes = " or ".join(scope.value for scope in Scope)
        subparser.add_argument(
            "--scope", type=Scope, default=Scope.CUMULATIVE, help=scopes
        )
    query = add_command("query", _query, "tables")
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        job=None
    )
    return parser
