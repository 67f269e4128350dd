"""Helpers for running NumPy kernels over size-bounded batches of text."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.kernels.texts import TextBatch, change_mask, lengths_to_offsets

# A kernel's arrays use tens of times as much memory as its input text.
BATCH_BYTES = 2**19

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes a batch's texts and its other columns. Returns the input row index of each output row (None for a
# one-to-one mapping) and the output columns by name.
Kernel = Callable[
    [TextBatch, pa.RecordBatch], tuple[np.ndarray | None, Mapping[str, Sequence]]
]


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b""))


def prefer_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size. This does not affect results.

    Spark defaults to 64 MB, and each task holds several off-heap copies of a batch. The setting must not be
    restored, because a lazy DataFrame only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def map_texts(
    df: DataFrame,
    kernel: Kernel,
    result_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    *,
    needs: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a kernel to each complete ``text`` value, without a shuffle.

    The output contains ``passthrough_cols``, copied from each result's input row, followed by the columns declared
    in ``result_ddl``. The columns listed in ``needs`` are also passed to the kernel.
    """
    prefer_small_arrow_batches(df.sparkSession)
    input_df = df.select(*passthrough_cols, *needs, text_bytes().alias("text"))
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            indices, columns = kernel(TextBatch.from_arrow(batch["text"]), batch)
            passthrough = [
                batch[name] if indices is None else batch[name].take(indices)
                for name in passthrough_cols
            ]
            computed = [
                _to_arrow(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                passthrough + computed, names=[*passthrough_cols, *arrow_schema.names]
            )

    return input_df.mapInArrow(
        apply_kernel,
        StructType(
            [*input_df.schema.fields[: len(passthrough_cols)], *result_schema.fields]
        ),
    )


def repartition_for_compute(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE does not coalesce it."""
    return df.repartition(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), at_least),
        *keys,
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``batch_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        # Python workers are reused, so their allocators would otherwise retain the peak memory of earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        starts = np.flatnonzero(change_mask(byte_offsets // batch_bytes))
        for start, num_rows in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, num_rows)


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
