"""Graph analytics for client identity resolution and payment flows between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import total
from tallyhouse.functions.text import bare_tax_id, fold
from tallyhouse.operators import graphs
from tallyhouse.operators.skew import join_summary
from tallyhouse.scratch import materialize


def group_client_identities(clients: DataFrame) -> DataFrame:
    """Assign one `identity_id` to clients transitively linked by normalized name or tax ID.

    Each client is linked only to the latest client with the same value, avoiding all-pairs edges.
    """
    match_columns = {"name": fold("client_name"), "tax": bare_tax_id(fold("tax_id"))}
    match_keys = (
        clients.withColumns(match_columns)
        .unpivot(
            F.col("client_id").alias("source"), list(match_columns), "kind", "value"
        )
        .filter(F.col("value") != "")
    )
    shared_keys = (
        match_keys.groupBy("kind", "value")
        .agg(F.max("source").alias("target"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    components = graphs.connected_components(
        join_summary(match_keys, shared_keys, ["kind", "value"])
    )
    linked_clients = components.toDF("client_id", "identity_id")
    sizes = linked_clients.groupBy("identity_id").agg(
        (F.count("*") + 1).alias("identity_size")
    )
    identities = clients.join(linked_clients, "client_id", "left").select(
        "client_id", F.coalesce("identity_id", "client_id").alias("identity_id")
    )
    with_sizes = join_summary(identities, sizes, "identity_id", "left").fillna(
        1, "identity_size"
    )
    return with_sizes.select("client_id", "identity_id", "identity_size")


def build_payment_edges(lines: DataFrame) -> DataFrame:
    """Aggregate debits into one edge per sender and receiver, with their count and total `paid`."""
    return materialize(
        lines.filter(F.col("amount") > 0)
        .groupBy(
            F.col("sender_code").alias("source"), F.col("receiver_code").alias("target")
        )
        .agg(F.count("*").alias("payments"), total("amount").alias("paid"))
    )


def trace_payment_hops(lines: DataFrame) -> DataFrame:
    """Find shortest paths from the sender with the most payments to every reachable account."""
    edges = build_payment_edges(lines)
    top_sender = (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("payments").alias("payments"))
        .orderBy(F.desc("payments"), "node")
        .limit(1)
    )
    return graphs.shortest_paths(edges, top_sender).toDF("code", "hops", "via_code")


def circular_payment_groups(lines: DataFrame) -> DataFrame:
    """Find strongly connected groups of accounts and the total each pays within its group."""
    edges = build_payment_edges(lines).filter(F.col("source") != F.col("target"))
    members = materialize(graphs.strong_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_code"), F.count("*").alias("group_size")
    )
    intragroup_totals = (
        edges.join(members.toDF("source", "component"), "source")
        .join(members.toDF("target", "component"), ["target", "component"])
        .groupBy(F.col("source").alias("code"), "component")
        .agg(total("paid").alias("paid_inside"))
    )
    return join_summary(intragroup_totals, groups, "component").select(
        "code", "group_code", "group_size", "paid_inside"
    )
