"""Posting: validate staged batches, then move the valid ones into the warehouse tables.

Nothing is stored until every check has run. A valid batch is removed from staging in the same load
that stores its month and records its validation result; a rejected batch stays staged for a retry.
The other steps are idempotent, so a run that failed at any point can simply be rerun.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import net_amount
from tallyhouse.functions.text import fold, normalize_columns
from tallyhouse.operators import error_log, ledger, statements, validation
from tallyhouse.operators.balances import closing_balances
from tallyhouse.operators.clients import add_new_clients
from tallyhouse.operators.dictionaries import get_key_spellings
from tallyhouse.operators.skew import assign_surrogate_keys, hint_hash_join
from tallyhouse.operators.validation import StagedBatches
from tallyhouse.schemas import MONTH_KEY, STATEMENT_KEY
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.loads import Load
from tallyhouse.sources.warehouse import Warehouse, to_replacement_entries


def post_staged(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Post all staged batches and return their statuses (see `get_batch_statuses`)."""
    warehouse = Warehouse(spark, warehouse_path)
    attempt = PostingAttempt(warehouse, StagedBatches.of(warehouse))
    attempt.run()
    return get_batch_statuses(attempt.judgement.verdicts, warehouse)


def get_batch_statuses(verdicts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each batch's status: `rejected` with its fault, or `loaded`/`superseded` with totals.

    A batch is `loaded` only if its stored month came from the same delivery (`batch_id`, `drop`).
    """
    delivery = F.struct("batch_id", "drop").alias("delivery")
    stored_months = warehouse.month_totals().filter(F.isnotnull("batch_id"))
    is_valid = F.isnull("fault")
    status = F.when(is_valid, F.coalesce("status", F.lit("superseded"))).otherwise(
        "rejected"
    )
    metric_names = ["statement_count", "line_count", "dropped_lines", "total_amount"]
    metrics = [F.when(is_valid, F.col(name)).alias(name) for name in metric_names]
    return (
        verdicts.select("*", delivery, net_amount().alias("total_amount"))
        .join(
            stored_months.select(delivery, F.lit("loaded").alias("status")),
            "delivery",
            "left",
        )
        .select("batch_id", status.alias("status"), "fault", *MONTH_KEY, *metrics)
    )


def get_batch_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each validated batch's latest `fault`, the load that recorded it, and its row counts.

    `staged_headers` and `staged_lines` count rows in staging; `stored_lines` counts ledger rows.
    """
    line_counts = warehouse["posted_lines"].groupBy("statement_id").count()
    stored_counts = ledger.join_statements(line_counts, warehouse["posted_statements"])
    counts = {
        "staged_headers": warehouse["raw_headers"].groupBy("batch_id").count(),
        "staged_lines": warehouse["raw_lines"].groupBy("batch_id").count(),
        "stored_lines": stored_counts.groupBy("batch_id").sum("count"),
    }
    batches = warehouse["verdicts"].select("batch_id", "fault", "judged_by")
    for name, batch_counts in counts.items():
        batches = batches.join(batch_counts.toDF("batch_id", name), "batch_id", "left")
    return batches.fillna(0, list(counts))


class PostingAttempt:
    """One attempt to post staged batches. The constructor validates them but modifies no tables."""

    def __init__(self, warehouse: Warehouse, staging: StagedBatches) -> None:
        self.warehouse = warehouse
        self.staging = staging
        self.judgement = validation.validate_batches(staging, warehouse)

    def run(self) -> None:
        """Run all posting steps. The error log is written even if the other steps fail.

        The load commits only after logging, as a delivery with a recorded verdict is not reimported.
        """
        write_load = partial(self._write_load, self.judgement.verdicts)
        _, load = run_concurrently(self.warehouse.spark, self.log_errors, write_load)
        self.warehouse.finish(load)
        self.warehouse.merge_small_loads()

    def log_errors(self) -> None:
        error_log.log_errors(self.warehouse, self.judgement)

    def store(self, verdicts: DataFrame) -> None:
        """Write and commit a load for only the batches in `verdicts`."""
        self.warehouse.finish(self._write_load(verdicts))

    def _write_load(self, verdicts: DataFrame) -> Load:
        """Register new clients, and write the batches' remaining changes as a single load."""
        warehouse = self.warehouse
        load = self.warehouse.begin()
        pending = materialize(self._winners(verdicts))
        count_sums = (
            F.zeroifnull(F.sum(name)) for name in ("statement_count", "line_count")
        )
        (statement_count, line_count), headers, code_spellings, _ = run_concurrently(
            warehouse.spark,
            pending.agg(*count_sums).first,
            partial(self._numbered_headers, pending, load),
            self._codes_not_spelled_folded,
            self._add_clients,
        )
        writes = [
            partial(self._write_totals, pending, load),
            partial(self._settle, verdicts, load),
        ]
        if statement_count:
            writes.append(partial(self._write_statements, headers, load))
            writes.append(partial(self._write_lines, headers, code_spellings, load))
        run_concurrently(warehouse.spark, *writes)
        return replace(
            load,
            balances_written_by=load.load_id,
            last_statement_id=load.last_statement_id + statement_count,
            last_line_id=load.last_line_id + line_count,
        )

    def _winners(self, verdicts: DataFrame) -> DataFrame:
        """Return each month's latest valid batch, unless it or a later one is already posted.

        A batch redelivered in a different drop counts as unposted, even with the same id.
        """
        posted = self.warehouse.month_totals().filter(F.isnotnull("batch_id"))
        posted = posted.select(
            *normalize_columns(*MONTH_KEY), F.struct("batch_id", "drop").alias("posted")
        )
        is_new_delivery = (F.col("posted.batch_id") <= F.col("batch_id")) & (
            F.col("posted") != F.struct("batch_id", "drop")
        )
        latest = validation.get_latest_valid_batches(verdicts).join(
            posted, MONTH_KEY, "left"
        )
        return latest.filter(F.isnull("posted") | is_new_delivery)

    def _settle(self, verdicts: DataFrame, load: Load) -> None:
        """Record the validation results and remove the valid batches from staging."""
        valid = verdicts.filter(F.isnull("fault"))
        cleared_files = self.warehouse.in_force("staged_files").join(
            valid, "batch_id", "left_semi"
        )
        self.warehouse.write(
            load,
            verdicts=verdicts.withColumn("judged_by", F.lit(load.load_id)),
            replaced_files=to_replacement_entries(cleared_files),
        )

    def _add_clients(self) -> None:
        """Register new clients from all valid batches, including superseded ones."""
        warehouse = self.warehouse
        valid = self.judgement.verdicts.filter(F.isnull("fault"))
        new_clients = add_new_clients(
            self.staging.headers.join(valid, "batch_id", "left_semi"),
            warehouse["addresses"],
            warehouse["client_register"],
            warehouse.last_load.last_client_id,
        )
        warehouse.append("client_register", new_clients)

    def _numbered_headers(self, pending: DataFrame, load: Load) -> DataFrame:
        batches = pending.select("batch_id", "entity_spelling")
        headers = self.staging.headers.join(batches, "batch_id")
        sort_columns = [fold("period"), "entity_spelling", "statement_no"]
        return assign_surrogate_keys(
            headers, "statement_id", load.last_statement_id, sort_columns
        )

    def _codes_not_spelled_folded(self) -> DataFrame:
        """Return the account codes whose stored spelling differs from the normalized form.

        There are usually only a few, so restoring their spelling does not shuffle the lines.
        """
        codes = get_key_spellings(self.warehouse["accounts"], "code")
        return materialize(codes.filter(F.col("spelling") != F.col("code")))

    def _write_statements(self, headers: DataFrame, load: Load) -> None:
        with_spelling = headers.withColumn("spelled_no", F.col("statement_no"))
        new_statements = statements.build_statements(
            with_spelling, self.warehouse["client_register"]
        )
        spellings = {
            "entity_id": F.col("entity_spelling"),
            "statement_no": F.col("spelled_no"),
        }
        self.warehouse.write(
            load, posted_statements=new_statements.withColumns(spellings)
        )

    def _write_lines(
        self, headers: DataFrame, code_spellings: DataFrame, load: Load
    ) -> None:
        """Write the lines with ids in file order.

        Range partitioning on that order also colocates each month's lines.
        """
        parents = statements.with_normalized_key(
            headers.withColumn("spelled_no", F.col("statement_no"))
        )
        parents = parents.select(
            *STATEMENT_KEY, "statement_id", "entity_spelling", "spelled_no"
        )
        lines = statements.with_normalized_key(self.staging.lines)
        lines = lines.join(hint_hash_join(parents), STATEMENT_KEY)
        lines = statements.parse_lines(lines).withColumn(
            "entity_id", F.col("entity_spelling")
        )
        for column in ("sender_code", "receiver_code"):
            lines = lines.join(
                code_spellings.withColumnRenamed("code", column), column, "left"
            )
            lines = lines.withColumn(column, F.coalesce("spelling", column)).drop(
                "spelling"
            )
        labels = [*MONTH_KEY, F.col("spelled_no").alias("statement_no"), "batch_id"]
        lines = lines.select(
            "statement_id", *labels, "line_no", *statements.LINE_VALUES
        )
        sort_columns = ["statement_id", *statements.line_sort_columns()]
        lines_with_ids = assign_surrogate_keys(
            lines, "line_id", load.last_line_id, sort_columns
        )
        self.warehouse.write(
            load,
            posted_lines=lines_with_ids.withColumn("booked_category", F.lit(None)),
            month_senders=lines_with_ids.select(*MONTH_KEY, "sender_code").distinct(),
        )

    def _write_totals(self, pending: DataFrame, load: Load) -> None:
        """Upsert monthly totals and derive balances from them to avoid rescanning stored lines."""
        month_key = F.struct(*normalize_columns(*MONTH_KEY)).alias("folded_month")
        stored = self.warehouse.in_force("posted_months").select("*", month_key)
        updates = pending.select("*", month_key).withColumn(
            "entity_id", F.col("entity_spelling")
        )
        unchanged = stored.join(updates, "folded_month", "left_anti")
        merged = unchanged.unionByName(updates, allowMissingColumns=True)
        self.warehouse.write(
            load,
            posted_months=updates,
            replaced_months=to_replacement_entries(
                stored.join(updates, "folded_month", "left_semi")
            ),
            balances=closing_balances(self.warehouse["balances"], merged),
        )
