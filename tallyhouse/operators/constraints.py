"""Audit the not-null, length, unique and foreign key constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.skew import join_lookup, join_summary
from tallyhouse.schemas import Field, Table
from tallyhouse.sources.tables import Tables

STORED_TABLES = (
    schemas.ENTITIES,
    schemas.ACCOUNTS,
    schemas.ADDRESSES,
    schemas.BALANCES,
    schemas.CLIENT_REGISTER,
    schemas.POSTED_STATEMENTS,
    schemas.POSTED_LINES,
    schemas.REPORT_VERSIONS,
)


def audit_tables(
    tables: Tables, tables_to_audit: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Run `check_constraints` on each of `tables_to_audit` and union the violations."""
    return reduce(
        DataFrame.unionByName,
        (check_constraints(tables, table) for table in tables_to_audit),
    )


def check_constraints(tables: Tables, table: Table) -> DataFrame:
    """Return one violation per row, column and failed constraint. Values are compared exactly.

    `problem` is `null`, `too_wide`, `repeated_key` or `no_parent`, and `row_key` is the row's first
    column cast to a string.
    """
    df = tables[table.name].withColumn(
        "row_key", F.col(table.columns[0]).cast("string")
    )
    violations = [_find_invalid_values(df, table)]
    if table.key:
        violations.append(_find_duplicate_keys(df, list(table.key)))
    foreign_keys = [field for field in table.fields if field.parent]
    violations += [
        _find_orphan_rows(df, field, tables[field.parent]) for field in foreign_keys
    ]
    return reduce(DataFrame.unionByName, violations).select(
        F.lit(table.name).alias("table_name"), "row_key", "finding.*"
    )


def _find_invalid_values(df: DataFrame, table: Table) -> DataFrame:
    rules = []
    for field in table.fields:
        if not field.nullable:
            rules.append((f"{field.name} IS NULL", field.name, "null"))
        if field.width:
            rules.append(
                (f"length({field.name}) > {field.width}", field.name, "too_wide")
            )
    violations = [
        F.when(F.expr(predicate), _build_violation(name, problem))
        for predicate, name, problem in rules
    ]
    return (
        df.filter(" OR ".join(predicate for predicate, _, _ in rules))
        .select("row_key", F.explode(F.array(*violations)).alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def _find_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    duplicate_keys = df.groupBy(*key).count().filter(F.col("count") > 1)
    duplicate_rows = join_summary(df, duplicate_keys, key, "left_semi")
    return duplicate_rows.select(
        "row_key", _build_violation(key[0], "repeated_key").alias("finding")
    )


def _find_orphan_rows(df: DataFrame, field: Field, parent: DataFrame) -> DataFrame:
    parent_keys = parent.select(F.col(parent.columns[0]).alias(field.name))
    child_rows = df.dropna(subset=field.name)
    orphan_rows = join_lookup(
        child_rows, parent_keys, field.name, "row_key", "left_anti"
    )
    return orphan_rows.select(
        "row_key", _build_violation(field.name, "no_parent").alias("finding")
    )


def _build_violation(column_name: str, problem: str) -> Column:
    return F.struct(
        F.lit(column_name).alias("column_name"), F.lit(problem).alias("problem")
    )
