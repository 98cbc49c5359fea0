"""Summary tables maintained incrementally from streams of lines and headers.

Each function returns a stream writer: set a trigger and start it, or pass it to
`run_available_now`. None sets a watermark, because late bookings must always be counted. State is
one row per summary row, and rows are pre-aggregated before the shuffle, so hot keys are not a
bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.amounts import balance_after, total, turnover_aggregates
from tallyhouse.operators.balances import get_opening_balances
from tallyhouse.operators.ledger import join_statements
from tallyhouse.operators.statements import with_normalized_key
from tallyhouse.schemas import MONEY_TOTAL, STATEMENT_KEY, Field, Table
from tallyhouse.scratch import materialize, temporary_steps
from tallyhouse.streaming.live_table import LiveTable

CLOSING_BALANCES = Table(
    "closing_balances",
    (
        Field("entity_id"),
        Field("line_count", "bigint"),
        Field("total_amount", MONEY_TOTAL),
        Field("last_operation_date", "date"),
        Field("closing", MONEY_TOTAL, nullable=True),
    ),
    key=("entity_id",),
)

WEEKLY_TURNOVER = Table(
    "weekly_turnover",
    (
        Field("sender_code"),
        Field("currency"),
        Field("week_start", "date"),
        Field("line_count", "bigint"),
        Field("debits", MONEY_TOTAL),
        Field("credits", MONEY_TOTAL),
    ),
    key=("sender_code", "currency", "week_start"),
)

STATEMENT_STATUS = Table(
    "statement_status",
    (
        Field("batch_id", "bigint"),
        Field("entity_id"),
        Field("period"),
        Field("statement_no"),
        Field("header_count", "bigint"),
        Field("line_count", "bigint"),
        Field("status"),
    ),
    key=tuple(STATEMENT_KEY),
)


def keep_closing_balances(
    lines: DataFrame,
    statements: DataFrame,
    balances: DataFrame,
    table_path: str,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Maintain a `CLOSING_BALANCES` table from a stream of posted lines.

    The table acts as its own state store: each micro-batch adds to the rows from before its epoch,
    so replays are idempotent. The work therefore runs as a batch plan, which, unlike a streaming
    plan, can pre-aggregate lines by statement before the join. Only the range of statement ids
    referenced by the new lines is scanned, and only the affected entities are looked up.
    """
    spark = lines.sparkSession
    table = LiveTable(spark, table_path, CLOSING_BALANCES)
    agg_exprs = [
        F.sum("line_count").alias("line_count"),
        total("total_amount").alias("total_amount"),
        F.max("last_operation_date").alias("last_operation_date"),
    ]

    @temporary_steps(spark)
    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        per_statement = materialize(
            micro_batch.groupBy("statement_id").agg(*agg_exprs), spark
        )
        min_id, max_id = per_statement.agg(
            F.min("statement_id"), F.max("statement_id")
        ).first()
        statements_in_range = statements.filter(
            F.col("statement_id").between(F.lit(min_id), F.lit(max_id))
        )
        increments = materialize(
            join_statements(per_statement, statements_in_range)
            .groupBy("entity_id")
            .agg(*agg_exprs)
        )
        opening_balances = get_opening_balances(
            balances.join(increments, "entity_id", "left_semi")
        )
        totals = table.accumulated(increments, agg_exprs, epoch_id).join(
            opening_balances, "entity_id", "left"
        )
        table.update(
            totals.withColumn("closing", balance_after("opening", "total_amount")),
            epoch_id,
        )

    line_metrics = lines.selectExpr(
        "statement_id",
        "1 AS line_count",
        "amount AS total_amount",
        "operation_date AS last_operation_date",
    )
    return line_metrics.writeStream.foreachBatch(process_micro_batch).option(
        "checkpointLocation", checkpoint_path
    )


def keep_weekly_turnover(
    lines: DataFrame, table_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Maintain a `WEEKLY_TURNOVER` table from a stream of posted lines. Weeks start on Monday."""
    week_start = F.trunc("operation_date", "week").alias("week_start")
    weekly_turnover = lines.groupBy("sender_code", "currency", week_start).agg(
        *turnover_aggregates()
    )
    return LiveTable(lines.sparkSession, table_path, WEEKLY_TURNOVER).fed_by(
        weekly_turnover, checkpoint_path
    )


def keep_statement_status(
    headers: DataFrame, lines: DataFrame, table_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Maintain a `STATEMENT_STATUS` table from separate streams of staged headers and lines.

    The streams are unioned and counted rather than joined, so no records are buffered in state.
    """

    def tag_record_type(staged: DataFrame, is_header: bool) -> DataFrame:
        return with_normalized_key(staged).select(
            *STATEMENT_KEY, F.lit(is_header).alias("is_header")
        )

    status = (
        F.when(F.col("header_count") == 0, "no_header")
        .when(F.col("header_count") > 1, "repeated_header")
        .when(F.col("line_count") == 0, "no_lines")
        .otherwise("complete")
    )
    statuses = (
        tag_record_type(headers, True)
        .union(tag_record_type(lines, False))
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.count_if("is_header").alias("header_count"),
            F.count_if(~F.col("is_header")).alias("line_count"),
        )
        .withColumn("status", status)
    )
    table = LiveTable(lines.sparkSession, table_path, STATEMENT_STATUS)
    return table.fed_by(statuses, checkpoint_path)
