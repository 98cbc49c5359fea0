"""The client register. Clients are keyed by name and tax id, so a renamed firm is a new client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold
from tallyhouse.operators.normalize import add_client_address
from tallyhouse.operators.skew import assign_surrogate_keys, join_summary

_CLIENT_KEY = ["name_key", "tax_key"]


def add_new_clients(
    headers: DataFrame, addresses: DataFrame, clients: DataFrame, last_used_id: int = 0
) -> DataFrame:
    """Return the rows to insert for unregistered clients in `headers` that have an address.

    New ids start after both the register's maximum id and `last_used_id`, which lets a caller skip
    ids that are referenced by stored statements but missing from the register.
    """
    header_clients = headers.groupBy(*_client_key_columns()).agg(
        F.min("client_name").alias("client_name")
    )
    existing_keys = clients.select(*_client_key_columns()).distinct()
    address_lookup = add_client_address(addresses).withColumn("tax_key", fold("tax_id"))
    new_clients = (
        header_clients.join(existing_keys, _CLIENT_KEY, "left_anti")
        .join(address_lookup, "tax_key")
        .select("client_name", "tax_id", "address")
    )
    last_id = clients.agg(F.greatest(F.max("client_id"), F.lit(last_used_id))).scalar()
    with_ids = assign_surrogate_keys(
        new_clients, "client_id", last_id, ["tax_id", "client_name"]
    )
    return with_ids.select("client_id", *new_clients.columns)


def resolve_clients(headers: DataFrame, clients: DataFrame) -> DataFrame:
    """Match headers to clients on name and tax id; add the latest `client_id` and `match_count`."""
    latest_clients = clients.groupBy(*_client_key_columns()).agg(
        F.max("client_id").alias("client_id"), F.count("*").alias("match_count")
    )
    resolved = join_summary(
        headers.select("*", *_client_key_columns()), latest_clients, _CLIENT_KEY, "left"
    )
    return resolved.drop(*_CLIENT_KEY).fillna(0, "match_count")


def _client_key_columns() -> list[Column]:
    return [fold("client_name").alias("name_key"), fold("tax_id").alias("tax_key")]
