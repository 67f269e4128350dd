"""Exact top-k inner product search that scales to query sets as large as the corpus."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from logweir.llm.batches import repartition_for_compute
from logweir.llm.kernels.block_max import BlockMaxIndex, select_exact_dtype
from logweir.operators.ranking import get_top_n_per_group
from logweir.session import materialize_with_metrics

_INT64_LIMITS = np.iinfo(np.int64)
_RUNS_PER_PARTITION = 512


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    *,
    skip_own_id: bool = True,
    block_rows: int = 8,
    segment_rows: int = 16_384,
    batch_queries: int = 4_096,
) -> DataFrame:
    """Return the ``k`` corpus rows with the highest inner product for each query, breaking ties by smaller id.

    Both inputs need a ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``. With ``skip_own_id``, the corpus row with the same id as the query is excluded.

    The corpus is partitioned into segments of about ``segment_rows`` and the queries into batches of about
    ``batch_queries``. Each task indexes one segment in blocks of ``block_rows`` and searches it for one batch, so
    memory is bounded and nothing is broadcast. Pruning is most effective when vectors are sparse or nearby ids have
    similar vectors; with unordered dense vectors, few blocks can be skipped.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other columns are ignored. The result
    is empty if either input is empty.
    """
    if min(k, block_rows, segment_rows, batch_queries) < 1:
        raise ValueError("The number of results and all sizes must be positive.")
    corpus_df, num_segments = _partition_vectors(corpus_df, segment_rows, "segment")
    queries_df, num_batches = _partition_vectors(queries_df, batch_queries, "batch")

    def group_by_tile(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return repartition_for_compute(
            replicated, "segment", "batch", at_least=num_segments
        ).groupBy("segment", "batch")

    def search(segment: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(segment, batch, k, skip_own_id, block_rows)

    tiles = group_by_tile(corpus_df, "batch", num_batches).cogroup(
        group_by_tile(queries_df, "segment", num_segments)
    )
    candidates_df = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    top_k_df = get_top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _partition_vectors(
    df: DataFrame, target_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a partition id in ``partition_col``, and the partition count."""
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    deduped_df, metrics = materialize_with_metrics(deduped_df, rows=F.count("*"))
    num_parts = max(ceil(metrics["rows"] / target_rows), 1)
    # Co-locate runs of consecutive ids: their vectors tend to be similar, which gives tight block bounds.
    run_id = F.shiftright("vec_id", (target_rows // _RUNS_PER_PARTITION).bit_length())
    return (
        deduped_df.withColumn(
            partition_col, F.pmod(F.xxhash64(run_id), F.lit(num_parts)).cast("int")
        ),
        num_parts,
    )


def _search_tile(
    segment: pa.Table, batch: pa.Table, k: int, skip_own_id: bool, block_rows: int
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if segment.num_rows and batch.num_rows:
        vectors = _pad_vectors(
            pa.concat_arrays(segment["vector"].chunks + batch["vector"].chunks)
        )
        vectors = vectors.astype(select_exact_dtype(vectors))
        index = BlockMaxIndex(
            segment["vec_id"].to_numpy(), vectors[: segment.num_rows], block_rows
        )
        for query_id, query in zip(
            batch["vec_id"].to_pylist(), vectors[segment.num_rows :], strict=True
        ):
            ids, scores = index.search(query, k, query_id if skip_own_id else None)
            results["query_id"] += [query_id] * len(ids)
            results["vec_id"] += ids.tolist()
            results["score"] += [
                min(max(int(score), _INT64_LIMITS.min), _INT64_LIMITS.max)
                for score in scores
            ]
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
