"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return a `Column` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Force `expr` to be evaluated once, in the `select` or `withColumn` where it appears.

    The optimizer inlines a plain expression into every downstream filter or aggregate that uses
    it. Wrapping the expression in a generator prevents this.
    """
    return F.explode(F.array(expr))
