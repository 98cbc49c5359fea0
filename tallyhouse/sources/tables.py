"""Collections of named tables. All jobs read through this interface, regardless of storage."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import ledger
from tallyhouse.operators.skew import join_summary
from tallyhouse.schemas import MONTH_KEY, TABLES, Table
from tallyhouse.sources import paths


class Tables(ABC):
    """Name-based access to the tables declared in `schemas`."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def has_table(self, name: str) -> bool:
        """Return whether the table exists."""

    def ledger(self) -> DataFrame:
        """Return the posted lines that have a statement, with its `entity_id` and `period`."""
        statements = self["posted_statements"].select("statement_id", *MONTH_KEY)
        return ledger.join_statements(self["posted_lines"], statements)

    def month_totals(self) -> DataFrame:
        """Return the statement count, line count, debits and credits for each stored month."""
        return ledger.month_totals(self["posted_lines"], self["posted_statements"])

    def sender_codes(self) -> DataFrame:
        """Return the distinct `sender_code` values of all stored lines, including orphan lines."""
        return self["posted_lines"].select("sender_code").distinct()

    def of_months(self, months: DataFrame) -> Tables:
        """Return a view with statements filtered to the (`entity_id`, `period`) pairs in `months`.

        The pairs must be distinct. Any other columns of `months` are added to the statements.
        """
        statements = join_summary(self["posted_statements"], months, MONTH_KEY)
        return self.replacing(posted_statements=statements)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a view with the given tables overridden. Nothing is written."""
        return DataFrameTables(overrides, fallback=self)


class DataFrameTables(Tables):
    """Tables backed by DataFrames."""

    def __init__(
        self, frames: Mapping[str, DataFrame], fallback: Tables | None = None
    ) -> None:
        self._frames = frames
        self._fallback = fallback

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames or self._fallback is None:
            return self._frames[name]
        return self._fallback[name]

    def has_table(self, name: str) -> bool:
        return name in self._frames or bool(
            self._fallback and self._fallback.has_table(name)
        )


class TableFolder(Tables):
    """A read-only export: a folder with a `<table>.parquet` file or dataset for each table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].ddl).parquet(
            f"{self.path}/{name}.parquet"
        )

    def has_table(self, name: str) -> bool:
        return name in TABLES and paths.exists(
            self.spark, f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_trigger: int = 256 << 30) -> DataFrame:
        """Read the table as a file stream, including files added later."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)
        # Do not skip files that were copied in with an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        # A glob pattern lets the path match either a single file or a folder.
        return reader.schema(TABLES[name].ddl).parquet(f"{self.path}/{name}[.]parquet")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select exactly the columns of `table`, in schema order and cast to their declared types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of `table`."""
    null_columns = (
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.range(0).selectExpr(*null_columns).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table to `path` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
