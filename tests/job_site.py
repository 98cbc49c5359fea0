"""Environment for end-to-end job tests: an inbox, a warehouse and an output directory."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.plans.importing import import_inbox
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse
from tests.support import make_dataframe, rows_of


class JobEnvironment:
    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.inbox_path = str(folder / "inbox")
        self.warehouse_path = str(folder / "warehouse")
        self.output_path = str(folder / "output")

    @property
    def warehouse(self) -> Warehouse:
        """The current state of the warehouse."""
        return Warehouse(self.spark, self.warehouse_path)

    def deliver(self, *batches: Mapping[str, object]) -> None:
        Inbox(self.spark, self.inbox_path).deliver(
            make_dataframe(self.spark, "batches", batches)
        )

    def run_import(self) -> dict[int, str]:
        """Import the inbox and return each batch's status."""
        statuses = import_inbox(self.spark, self.inbox_path, self.warehouse_path)
        return dict(statuses.select("batch_id", "status").collect())

    def amounts(self) -> list[tuple]:
        return rows_of(self.warehouse.ledger(), "entity_id", "period", "amount")

    def closings(self) -> dict[str, object]:
        return dict(rows_of(self.warehouse["balances"], "entity_id", "closing"))

    def contents(self, *table_names: str) -> dict[str, list[tuple]]:
        warehouse = self.warehouse
        return {name: rows_of(warehouse[name]) for name in table_names}
