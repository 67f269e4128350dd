"""Service dependencies inferred from service names mentioned in log messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.fields import log_counts
from logweir.functions.text import distinct_words
from logweir.operators.graph import shortest_paths
from logweir.operators.joins import as_lookup
from logweir.session import materialize

_EDGE_KEYS = ["service", "dependency"]


def find_direct_dependencies(logs: DataFrame) -> DataFrame:
    """Count the ``logs`` and ``errors`` in which a service mentions another (its ``dependency``) as a whole word.

    Only non-empty names from the ``service`` column are matched. A log counts once for each service it mentions.
    """
    service_logs = logs.filter(F.col("service") != "")
    known_services_df = as_lookup(
        service_logs.select(F.col("service").alias("dependency")).distinct()
    )
    return (
        service_logs.select(
            "service",
            "level",
            F.explode(distinct_words(F.col("message"))).alias("dependency"),
        )
        .filter(F.col("service") != F.col("dependency"))
        .join(known_services_df, "dependency", "left_semi")
        .groupBy(*_EDGE_KEYS)
        .agg(*log_counts())
    )


def build_dependency_map(logs: DataFrame) -> DataFrame:
    """Return every direct or transitive (``service``, ``dependency``) pair, excluding self-dependencies.

    ``hops`` is the shortest path length. ``logs`` and ``errors`` are 0 for indirect dependencies. A pair is
    ``mutual`` if a path also exists in the opposite direction.
    """
    edges_df = materialize(find_direct_dependencies(logs))
    undirected_pair_window = Window.partitionBy(
        F.least(*_EDGE_KEYS), F.greatest(*_EDGE_KEYS)
    )
    return (
        shortest_paths(edges_df.select(*_EDGE_KEYS))
        .join(edges_df, _EDGE_KEYS, "left")
        .fillna(0, ["logs", "errors"])
        .withColumn("mutual", F.count("*").over(undirected_pair_window) == 2)
    )
