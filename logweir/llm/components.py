"""Connected components of the near-duplicate graph, computed by graph contraction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.kernels.forests import label_components
from logweir.llm.workspace import Workspace

# Session config for the maximum number of edges per task. Each edge uses about 100 bytes of task memory.
TASK_LINKS_SETTING = "spark.logweir.taskLinks"
_TASK_LINKS = 1_000_000


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of that component's node IDs.

    ``edges`` has two columns of type long and may contain duplicates. Each iteration merges every node into the
    neighbour with the smallest hash, which collapses a cluster of near-duplicates in one step and halves a chain.
    It uses only aggregations and joins, so no task has to hold a node's adjacency list. Iteration stops once the
    remaining edge count fits in a single task.
    """
    max_edges_per_task = int(
        edges.sparkSession.conf.get(TASK_LINKS_SETTING, str(_TASK_LINKS))
    )
    edges, num_edges = work.store_counted(edges.toDF("one", "other").distinct())
    leaders_by_iteration = []
    while num_edges > max_edges_per_task:
        leaders = work.store(_elect_leaders(edges, seed=len(leaders_by_iteration)))
        edges, num_edges = work.store_counted(_contract_edges(edges, leaders))
        leaders_by_iteration.append(leaders)
    components = work.store(
        edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
    )
    for leaders in reversed(leaders_by_iteration):
        joined_df = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = work.store(
            joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node forms its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(c, F.lit(seed)).alias("rank"), F.col(c).alias("leader"))
        for c in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.leader", "offer.rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = (
            edges.join(leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    canonical_edges = edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return canonical_edges.filter("one != other").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            list(label_components(src, dst)), names=["node", "component"]
        )
