"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 1,300 tokens is split into sequences of 1,024, 256, 16 and 4 tokens. Sequences are bucketed by length,
and each batch is drawn from a single bucket. This avoids both padding and cross-document attention.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts
from logweir.llm.kernels.byte_pairs import TextEncoder
from logweir.llm.kernels.texts import (
    TextBatch,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from logweir.llm.kernels.word_cache import CACHE_BYTES
from logweir.operators.joins import broadcast_if_small
from logweir.session import materialize_with_metrics, create_scratch_folder
from logweir.sources import filesystem

_CHUNKS_SCHEMA = (
    "start long, length long, doc_tokens long, ids binary, task int, rank long"
)

# Small row groups limit the memory usage of tasks that write and read the token ids.
_ROW_GROUP_BYTES = 32 * 2**20

# Estimated broadcast size of each task's row, excluding its per-bucket offsets.
_TASK_ROW_BYTES = 64


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and split the token ids into sequences of power-of-two lengths.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. Returns one row per sequence: ``doc_id``, its ``start`` offset
    within the document's ``doc_tokens`` tokens, ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``batch``. Sequence ids are consecutive from 0, ordered by descending length and then by input
    order. Batches are numbered from 0 within each bucket, and all but the last contain ``batch_tokens`` tokens.

    Token ids are written once to the shared folder. Sequence ids are assigned by joining to a table with one row of
    counts per task. That table is broadcast for up to about 440,000 tasks, which avoids shuffling the token ids.

    Null and empty texts produce one sequence containing only ``end_id``. Rows are packed independently, so duplicate
    rows and null ids are preserved. Other columns are ignored. Empty input produces empty output.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it."
        )
    spark = documents.sparkSession
    splitter = _SequenceSplitter(
        filesystem.read_text(spark, tokenizer_path), max_length, end_id
    )
    chunks = map_texts(documents, splitter.cut, _CHUNKS_SCHEMA, batch_bytes=CACHE_BYTES)
    path = f"{create_scratch_folder(spark, 'packing')}/pieces"
    chunks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    sequences = _assign_sequence_ids(
        spark.read.schema(chunks.schema).parquet(path), max_length
    )
    batch = F.floor(F.col("in_bucket") * F.col("length") / batch_tokens).alias("batch")
    return sequences.select(
        "doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", batch
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the output of :func:`pack_sequences` to a new folder as Parquet, partitioned by ``length``."""
    sequences.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "length"
    ).parquet(path)


def _assign_sequence_ids(chunks: DataFrame, max_length: int) -> DataFrame:
    """Convert each chunk's task-local ``rank`` to its ``in_bucket`` position and a global ``sequence_id``."""
    lengths = [2**bit for bit in range(max_length.bit_length())]
    length, count = F.col("length"), F.col("count")
    task_offset = F.sum(count).over(Window.partitionBy(length).orderBy("task")) - count
    counts = chunks.groupBy(length, "task").count().withColumn("first", task_offset)

    def pivot_by_bucket(name: str) -> Column:
        return F.array(
            *(F.max(F.when(length == n, F.col(name))) for n in lengths)
        ).alias(name)

    by_task, totals = materialize_with_metrics(
        counts.groupBy("task").agg(pivot_by_bucket("first"), pivot_by_bucket("count")),
        tasks=F.count("*"),
        **{str(n): F.sum(count[bit]) for bit, n in enumerate(lengths)},
    )
    bucket_offsets = [
        sum(totals[str(longer)] or 0 for longer in lengths if longer > n)
        for n in lengths
    ]
    task_offsets = broadcast_if_small(
        by_task.drop("count"), totals["tasks"] * (_TASK_ROW_BYTES + 8 * len(lengths))
    )
    bucket = F.bit_count(length - 1)
    ranked = chunks.join(task_offsets, "task").withColumn(
        "in_bucket", F.get("first", bucket) + F.col("rank")
    )
    return ranked.withColumn(
        "sequence_id", F.get(F.lit(bucket_offsets), bucket) + F.col("in_bucket")
    )


class _SequenceSplitter:
    """Splits one task's texts into token sequences and ranks them within each length bucket."""

    def __init__(self, tokenizer_json: str, max_length: int, end_id: int):
        self._tokenizer_json = tokenizer_json
        self._end_id = end_id
        self._lengths = max_length >> np.arange(max_length.bit_length())
        self._made = np.zeros_like(self._lengths)

    def cut(self, texts: TextBatch, _: pa.RecordBatch):
        ids, bounds = self._encoder.encode(texts)
        ids = np.insert(ids, bounds[1:], self._end_id).astype("<u4")
        doc_tokens = np.diff(bounds) + 1

        # Sequence counts per document (row) and length (column), from the binary decomposition of the token count.
        counts = doc_tokens[:, None] // self._lengths
        counts[:, 1:] %= 2
        first_ranks = self._made + counts.cumsum(axis=0) - counts
        self._made = self._made + counts.sum(axis=0)

        lengths = np.repeat(np.tile(self._lengths, len(counts)), counts.ravel())
        row_indices = parent_indices(lengths_to_offsets(counts.sum(axis=1)))
        offsets = lengths_to_offsets(lengths)
        return row_indices, {
            "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[row_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[row_indices],
            "ids": TextBatch(ids.tobytes(), offsets * ids.itemsize).to_arrow(),
            "task": np.full(len(lengths), TaskContext.get().partitionId()),
            "rank": concat_ranges(first_ranks.ravel(), counts.ravel()),
        }

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(self._tokenizer_json)
