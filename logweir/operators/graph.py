"""Iterative graph algorithms on edge list DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.session import materialize, materialize_with_metrics


def connected_components(
    nodes_df: DataFrame, undirected_edges_df: DataFrame
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``component``, labelled by the component's smallest node.

    ``undirected_edges_df`` has two columns and lists each edge once. In each iteration a node takes the minimum
    label among its neighbours and its parent (the node its label points to), and propagates that label to the
    parent. This pointer jumping makes the number of iterations logarithmic in the length of a chain.
    """
    edges_df = materialize(_to_bidirectional_edges(undirected_edges_df))
    node_stats_df = edges_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    labels_df = materialize(
        nodes_df.join(node_stats_df, "node", "left").select(
            "node",
            F.coalesce("degree", F.lit(0)).alias("degree"),
            F.least("node", "smallest").alias("component"),
        )
    )
    while True:
        propagated_df, metrics = materialize_with_metrics(
            labels_df.join(_propagate_min_labels(labels_df, edges_df), "node"),
            changed=F.count_if(F.col("offer") < F.col("component")),
        )
        labels_df = propagated_df.select(
            "node", "degree", F.col("offer").alias("component")
        )
        if not metrics["changed"]:
            return labels_df


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest path length in ``hops`` for each pair of distinct nodes connected by a directed path.

    ``edges_df`` has two columns, source and destination, and no self-loops; the result keeps their names. Each iteration
    doubles the length up to which all paths are known. Longer paths have a prefix of that length, so only those are extended.
    """
    src, dst = edges_df.columns
    hops = F.col("hops")
    paths_df = edges_df.withColumn("hops", F.lit(1))
    known_length = 1
    while True:
        frontier_df = paths_df.filter(hops == known_length).select(
            src, F.col(dst).alias("_via")
        )
        suffixes_df = paths_df.select(
            F.col(src).alias("_via"), dst, (hops + known_length).alias("hops")
        )
        extended_df = (
            frontier_df.join(suffixes_df, "_via")
            .filter(F.col(src) != F.col(dst))
            .drop("_via")
        )
        known_length *= 2
        paths_df, metrics = materialize_with_metrics(
            paths_df.unionByName(extended_df)
            .groupBy(src, dst)
            .agg(F.min(hops).alias("hops")),
            extensible=F.count_if(hops == known_length),
        )
        if not metrics["extensible"]:
            return paths_df


def _to_bidirectional_edges(undirected_edges_df: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges from ``node`` to ``neighbour``."""
    src, dst = undirected_edges_df.columns
    edge_structs = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    )
    return undirected_edges_df.select(F.inline(F.array(*edge_structs)))


def _propagate_min_labels(labels_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the minimum label each node receives from its neighbours and parent, or forwarded by its children."""
    min_label = F.min("offer").alias("offer")
    parent_edges_df = labels_df.select("node", F.col("component").alias("neighbour"))
    messages_df = labels_df.select(
        F.col("node").alias("neighbour"), F.col("component").alias("offer")
    )
    received_df = (
        edges_df.unionByName(parent_edges_df)
        .join(messages_df, "neighbour")
        .groupBy("node")
        .agg(min_label)
    )
    forwarded_df = received_df.join(labels_df, "node").select(
        F.explode(F.array("node", "component")).alias("node"), "offer"
    )
    return forwarded_df.groupBy("node").agg(min_label)
