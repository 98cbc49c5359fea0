"""Commit log of warehouse loads. The latest commit holds all the state readers and writers need.

loads/<number div 100>/<number>.json
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tallyhouse.sources import paths

_COMMITS_PER_FOLDER = 100


@dataclass(frozen=True)
class ActiveLoad:
    """A load whose folders are still read.

    `replaced` counts its months and staged files that later loads have superseded.
    `touched_months` lists the affected month partitions, and `touched_staging` indicates whether
    any staged file was superseded.
    """

    load_id: int
    replaced: int = 0
    touched_months: tuple[int, ...] = ()
    touched_staging: bool = False


@dataclass(frozen=True)
class Load:
    """A load's commit metadata. The `last_` ids are the highest stored or referenced by any row."""

    number: int = 0
    load_id: int = 0
    live: tuple[ActiveLoad, ...] = (ActiveLoad(0),)
    balances_written_by: int = 0
    staging_emptied_by: int = 0
    last_client_id: int = 0
    last_statement_id: int = 0
    last_line_id: int = 0


def read_latest_load(spark: SparkSession, warehouse_path: str) -> Load | None:
    """Return the most recently committed load, or None if there is none."""
    root = f"{warehouse_path}/loads"
    folders = paths.list_children(spark, root) if paths.exists(spark, root) else []
    for folder in sorted(filter(str.isdigit, folders), key=int, reverse=True):
        names = (
            name.removesuffix(".json")
            for name in paths.list_children(spark, f"{root}/{folder}")
        )
        if number := max(map(int, filter(str.isdigit, names)), default=0):
            commit = json.loads(
                paths.read_text(spark, _commit_path(warehouse_path, number))
            )
            return Load(
                **commit
                | {"live": tuple(ActiveLoad(**load) for load in commit["live"])}
            )
    return None


def is_committed(spark: SparkSession, warehouse_path: str, number: int) -> bool:
    return paths.exists(spark, _commit_path(warehouse_path, number))


def commit_load(spark: SparkSession, warehouse_path: str, load: Load) -> None:
    paths.write_text(
        spark, _commit_path(warehouse_path, load.number), json.dumps(asdict(load))
    )


def worth_merging(sizes: Mapping[int, int]) -> set[int]:
    """Return the ids of the loads to compact.

    Selects the smaller half of the loads, then keeps adding the next smallest while it is no larger
    than the total selected. A large load is therefore not compacted until a similar amount of data
    has been added, which limits write amplification to a few rewrites per row.
    """
    selected_ids, total_size = set(), 0
    for load_id in sorted(sizes, key=sizes.get):
        if 2 * len(selected_ids) >= len(sizes) and sizes[load_id] > total_size:
            break
        selected_ids.add(load_id)
        total_size += sizes[load_id]
    return selected_ids


def _commit_path(warehouse_path: str, number: int) -> str:
    return f"{warehouse_path}/loads/{number // _COMMITS_PER_FOLDER}/{number}.json"
