"""Populate and query lookup tables. Existing rows are never updated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold


def seed_if_empty(
    existing: DataFrame, seed: DataFrame, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the rows to insert: all of `seed` if `existing` is empty, otherwise none.

    Columns that are missing or null in the seed are filled from `defaults`.
    """
    defaults = dict(defaults or {})
    missing_columns = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in seed.columns
    }
    with_defaults = (
        seed.withColumns(missing_columns).fillna(defaults) if defaults else seed
    )
    return with_defaults.select(*existing.columns).filter(~existing.exists())


def insert_missing_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the rows to insert: one incoming row per normalized key missing from `existing`.

    Incoming rows are deduplicated by taking the maximum per key, so the result is deterministic.
    """
    return (
        incoming.groupBy(fold(key).alias("folded_key"))
        .agg(F.max(F.struct(*existing.columns)).alias("offer"))
        .join(
            get_normalized_keys(existing, key, "folded_key").distinct(),
            "folded_key",
            "left_anti",
        )
        .select("offer.*")
    )


def get_normalized_keys(
    lookup: DataFrame, key: str, alias: str | None = None
) -> DataFrame:
    """Return a lookup table's normalized keys in a column named `alias`, or `key` by default."""
    return lookup.select(fold(key).alias(alias or key))


def get_key_spellings(lookup: DataFrame, key: str) -> DataFrame:
    """Return each normalized `key` of a lookup table with its original value in `spelling`."""
    return lookup.select(fold(key).alias(key), F.col(key).alias("spelling"))
