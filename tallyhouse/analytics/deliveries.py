"""Reports on staged deliveries: change previews, duplicate batches and validation failures."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import net_amount, zero_if_null, total
from tallyhouse.functions.dates import is_period, to_period
from tallyhouse.functions.text import bare_tax_id, fold, normalize_columns
from tallyhouse.operators import checks, statements, validation
from tallyhouse.operators.dictionaries import insert_missing_keys, get_key_spellings
from tallyhouse.operators.ledger import join_statements
from tallyhouse.operators.skew import join_summary
from tallyhouse.operators.validation import Fault
from tallyhouse.schemas import MONTH_KEY, RAW_HEADERS, RAW_LINES, STATEMENT_KEY
from tallyhouse.scratch import materialize, materialize_counting
from tallyhouse.sources.tables import Tables

_NORMALIZED_MATCH_COLUMNS = ["statement_no", "sender_code", "receiver_code"]
_EXACT_MATCH_COLUMNS = ["operation_date", "amount", "currency", "description"]
_ACCOUNT_FAULTS = [Fault.UNKNOWN_SENDER.value, Fault.UNKNOWN_RECEIVER.value]


def reload_differences(tables: Tables) -> DataFrame:
    """Preview reloads by listing lines whose occurrence count a staged correction would change."""
    latest_batches = validation.get_latest_valid_batches(
        validation.get_staged_verdicts(tables)
    )
    stored_statements = statements.with_normalized_key(
        tables["posted_statements"].drop("batch_id")
    )
    replaced_statements = materialize(
        join_summary(stored_statements, latest_batches, MONTH_KEY).select(
            "statement_id", *STATEMENT_KEY
        )
    )
    reload_ids = replaced_statements.select("batch_id").distinct()
    keys = join_summary(
        statements.get_statement_keys(tables["raw_headers"]), reload_ids, "batch_id"
    )
    staged = statements.with_normalized_key(tables["raw_lines"]).join(
        keys, STATEMENT_KEY, "left_semi"
    )
    new_lines = statements.parse_lines(staged)
    stored_lines = join_statements(tables["posted_lines"], replaced_statements)
    match_columns = [
        "batch_id",
        *MONTH_KEY,
        *normalize_columns(*_NORMALIZED_MATCH_COLUMNS),
        *_EXACT_MATCH_COLUMNS,
    ]
    return (
        stored_lines.select(*match_columns, F.lit(False).alias("is_new"))
        .unionByName(new_lines.select(*match_columns, F.lit(True).alias("is_new")))
        .groupBy(
            "batch_id", *MONTH_KEY, *_NORMALIZED_MATCH_COLUMNS, *_EXACT_MATCH_COLUMNS
        )
        .agg(
            F.count_if(~F.col("is_new")).alias("stored_count"),
            F.count_if("is_new").alias("new_count"),
        )
        .filter(F.col("stored_count") != F.col("new_count"))
    )


def filings_to_resubmit(filings: DataFrame, tables: Tables) -> DataFrame:
    """Find filings that staged batches would reload or whose opening balance they would change."""
    latest_batches = validation.get_latest_valid_batches(
        validation.get_staged_verdicts(tables)
    )
    join_key = F.struct(*normalize_columns(*MONTH_KEY)).alias("month")
    stored = (
        tables.month_totals()
        .groupBy(join_key)
        .agg(total(net_amount()).alias("stored_total"))
    )
    balance_deltas = (
        latest_batches.select("*", join_key)
        .join(stored, "month", "left")
        .select(
            F.col("entity_spelling").alias("entity_id"),
            "period",
            "batch_id",
            (zero_if_null("stored_total") - net_amount()).alias("shift"),
        )
    )
    cumulative_delta = zero_if_null(
        F.sum("shift").over(Window.partitionBy("entity_id").orderBy("period"))
    )
    return (
        filings.withColumn("is_target", F.lit(True))
        .join(balance_deltas, MONTH_KEY, "full")
        .withColumn("closing_change", cumulative_delta)
        .withColumn(
            "opening_change",
            zero_if_null(F.col("closing_change") - zero_if_null("shift")),
        )
        .filter(
            F.col("is_target")
            & (F.isnotnull("batch_id") | (F.col("opening_change") != 0))
        )
        .select(*MONTH_KEY, "batch_id", "opening_change", "closing_change")
    )


def unfiled_months(filed_months: DataFrame, tables: Tables) -> DataFrame:
    """Return the stored or staged months of known entities that are not in `filed_months`.

    `state` is `to_post` if the month has a valid staged batch, otherwise `to_file` if it is stored,
    otherwise `blocked`. Reports the latest valid batch, or the latest batch if none is valid.
    """
    entities = tables["entities"]
    validation_results = validation.get_staged_verdicts(tables).select(
        "batch_id", "fault"
    )
    staged_months = (
        tables["raw_headers"]
        .select("batch_id", *normalize_columns(*MONTH_KEY))
        .distinct()
        .join(validation_results, "batch_id")
        .join(get_key_spellings(entities, "entity_id"), "entity_id")
        .select(
            F.col("spelling").alias("entity_id"),
            "period",
            F.struct(F.isnull("fault").alias("is_sound"), "batch_id", "fault").alias(
                "batch"
            ),
        )
    )
    stored_months = tables["posted_statements"].select(*MONTH_KEY)
    months = (
        staged_months.unionByName(stored_months, allowMissingColumns=True)
        .filter(is_period("period"))
        .groupBy(*MONTH_KEY)
        .agg(
            F.max("batch").alias("best"),
            F.count_if(F.isnull("batch")).alias("stored_statements"),
        )
    )
    state = (
        F.when(F.col("best.is_sound"), "to_post")
        .when(F.col("stored_statements") > 0, "to_file")
        .otherwise("blocked")
    )
    return (
        months.join(filed_months, MONTH_KEY, "left_anti")
        .join(entities, "entity_id", "left_semi")
        .withColumn("state", state)
        .select(*MONTH_KEY, "state", "best.batch_id", "best.fault", "stored_statements")
    )


def resent_batches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find exact duplicate batches, ignoring row order, and pair each with its original.

    Batches are grouped by the sum of their row hashes, then compared row by row with only the first
    batch in their group. Hash collisions are regrouped using a different seed.
    """
    rows = _select_batch_contents(headers, RAW_HEADERS.columns, True).union(
        _select_batch_contents(lines, RAW_LINES.columns, False)
    )
    duplicates = []
    for seed in count():
        candidates = materialize(_find_duplicate_candidates(rows, seed))
        collisions = _find_hash_collisions(rows, candidates).withColumn(
            "differs", F.lit(True)
        )
        checked_candidates, collision_count = materialize_counting(
            candidates.join(collisions, "batch_id", "left"), F.count("differs")
        )
        duplicates.append(
            checked_candidates.filter(F.isnull("differs")).drop("differs")
        )
        if not collision_count:
            break
        rows = rows.join(checked_candidates.filter("differs"), "batch_id", "left_semi")
    return reduce(DataFrame.unionByName, duplicates)


def blocked_by_accounts(validation_results: DataFrame) -> DataFrame:
    """Return batches whose first validation fault is an unknown account code."""
    return validation_results.filter(F.col("fault").isin(_ACCOUNT_FAULTS)).select(
        "batch_id", "fault"
    )


def missing_account_codes(validation_results: DataFrame, tables: Tables) -> DataFrame:
    """Return each `code` that must be added before batches blocked by unknown accounts can pass."""
    lines = tables["raw_lines"].join(
        blocked_by_accounts(validation_results), "batch_id", "left_semi"
    )
    return (
        checks.check_account_codes(lines, tables["accounts"]).select("code").distinct()
    )


def retry_rejected_batches(
    validation_results: DataFrame, tables: Tables, new_accounts: DataFrame
) -> DataFrame:
    """Revalidate batches blocked by unknown accounts as if `new_accounts` had been added.

    Each batch is marked `rejected`, `superseded` (by a later valid delivery) or `loadable`. Adding
    accounts cannot change the result for any other batch, so only the blocked ones are reread.
    """
    blocked_batches = blocked_by_accounts(validation_results)
    accounts = tables["accounts"]
    retry_tables = tables.replacing(
        accounts=materialize(
            accounts.unionByName(insert_missing_keys(accounts, new_accounts, "code"))
        ),
        **{
            name: materialize(
                tables[name].join(blocked_batches, "batch_id", "left_semi")
            )
            for name in ("batches", "raw_headers", "raw_lines")
        },
    )
    retry_results = validation.get_staged_verdicts(retry_tables)
    latest_batches = validation.get_latest_valid_batches(
        validation_results.unionByName(retry_results)
    )
    return (
        validation.with_status(retry_results, latest_batches, "loadable")
        .join(blocked_batches.withColumnRenamed("fault", "old_fault"), "batch_id")
        .select("batch_id", "old_fault", F.col("fault").alias("new_fault"), "status")
    )


def rejection_rates(tables: Tables) -> DataFrame:
    """Compute the staged batch rejection rate and most common fault by sender and receipt month."""
    group_keys = ["user_name", "received_month"]
    total_lines = F.col("line_count") + F.col("dropped_lines")
    fault_counts = (
        validation.get_staged_verdicts(tables)
        .withColumn("received_month", to_period("received_at"))
        .groupBy(*group_keys, "fault")
        .agg(F.count("*").alias("batches"), F.sum(total_lines).alias("lines"))
    )
    is_rejected = F.col("fault").isNotNull()
    fault_sort_key = F.when(is_rejected, F.struct(-F.col("batches"), "fault"))
    rejected_count = F.sum(F.when(is_rejected, F.col("batches")).otherwise(0))
    return fault_counts.groupBy(*group_keys).agg(
        F.sum("batches").alias("batch_count"),
        rejected_count.alias("rejected_count"),
        (rejected_count / F.sum("batches")).alias("rejected_share"),
        F.min(fault_sort_key)["fault"].alias("commonest_fault"),
        F.sum(F.when(is_rejected, F.col("lines")).otherwise(0)).alias("rejected_lines"),
    )


def counterparty_mismatches(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count staged lines whose counterparty tax ID differs from the statement's client tax ID."""
    tax_id_column = "counterparty_tax_id"
    counterparties = (
        statements.with_normalized_key(lines)
        .withColumn(tax_id_column, bare_tax_id(fold(tax_id_column)))
        .groupBy(*STATEMENT_KEY, tax_id_column)
        .agg(F.count("*").alias("line_count"))
    )
    clients = (
        statements.with_normalized_key(headers)
        .select(*STATEMENT_KEY, bare_tax_id(fold("tax_id")).alias(tax_id_column))
        .distinct()
    )
    mismatches = counterparties.filter(F.col(tax_id_column) != "").join(
        clients, [*STATEMENT_KEY, tax_id_column], "left_anti"
    )
    return join_summary(
        mismatches, statements.get_statement_keys(headers), STATEMENT_KEY, "left_semi"
    )


def _select_batch_contents(
    staged: DataFrame, columns: list[str], is_header: bool
) -> DataFrame:
    fields = F.array(*(name for name in columns if name != "batch_id"))
    return staged.select(
        "batch_id", F.lit(is_header).alias("is_header"), fields.alias("fields")
    )


def _find_duplicate_candidates(rows: DataFrame, seed: int) -> DataFrame:
    signature_columns = ["header_count", "line_count", "hash_sum"]
    batches = rows.groupBy("batch_id").agg(
        F.count_if("is_header").alias("header_count"),
        F.count_if(~F.col("is_header")).alias("line_count"),
        F.sum(F.xxhash64(F.lit(seed), "fields").cast("decimal(28,0)")).alias(
            "hash_sum"
        ),
    )
    batches = materialize(batches)
    originals = batches.groupBy(*signature_columns).agg(
        F.min("batch_id").alias("first_batch_id")
    )
    return (
        join_summary(batches, originals, signature_columns)
        .filter(F.col("batch_id") > F.col("first_batch_id"))
        .select("batch_id", "first_batch_id", "header_count", "line_count")
    )


def _find_hash_collisions(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find candidates that differ from their original. Row counts match, so one anti join suffices."""
    batch_ids = candidates.select(
        F.explode(F.array("batch_id", "first_batch_id")).alias("batch_id")
    )
    # Group by a single struct so the count does not reuse the join's skewed batch partitioning.
    row_counts = materialize(
        join_summary(rows, batch_ids.distinct(), "batch_id", "left_semi")
        .groupBy(F.struct("batch_id", "fields").alias("row"))
        .count()
        .select("row.*", "count")
    )
    originals = row_counts.withColumnRenamed("batch_id", "first_batch_id")
    unmatched = row_counts.join(candidates, "batch_id").join(
        originals, originals.columns, "left_anti"
    )
    return unmatched.select("batch_id").distinct()
