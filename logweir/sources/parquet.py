"""Readers and writers for Parquet datasets that a job overwrites in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.schema import SLICE_KEYS
from logweir.session import PARQUET_TIMESTAMP_CONF, estimate_size_in_bytes, settings
from logweir.sources import filesystem, folder_names
from logweir.sources.listing import batched_listing

# Lets a task that writes to only a few partitions keep a file open for each, which avoids sorting its rows
# by the partition columns.
CONCURRENT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 10}

# Other readers skip directories whose names start with an underscore.
_PARTITION_MAPPING_PATH = "_folder_names/meanings"

_MIN_TASK_BYTES = 2**20
_MAX_TASK_BYTES = 128 * 2**20


class MissingOutputError(FileNotFoundError):
    """Raised when the output of an upstream job does not exist."""

    def __init__(self, path: str):
        super().__init__(
            f"Nothing is stored at {path}. Run the job that writes or exports it first."
        )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows``, and return a DataFrame that reads the written files."""
    with settings(rows.sparkSession, PARQUET_TIMESTAMP_CONF):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by :func:`write_parquet`."""
    _require_output(spark, path)
    return spark.read.parquet(path)


def write_folders(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    *,
    keep_others: bool = False,
    rebalance: bool = True,
) -> None:
    """Write ``rows`` partitioned by ``columns``, in that order.

    Overwrites the whole dataset, or with ``keep_others`` only the partitions that receive rows (dynamic overwrite).
    With ``rebalance``, a small partition is written as one file and a large one is split across tasks.
    """
    output_df = rows.hint("rebalance", columns[0]) if rebalance else rows
    writer = output_df.write.mode("overwrite").partitionBy(*columns)
    with settings(
        rows.sparkSession,
        PARQUET_TIMESTAMP_CONF
        | (_get_rebalance_conf(rows) if rebalance else CONCURRENT_WRITE_CONF),
    ):
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static"
        ).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, columns: Sequence[str] = SLICE_KEYS
) -> None:
    """Overwrite a partitioned export. With no rows, write an empty file so that readers can still infer the schema."""
    spark = rows.sparkSession
    ascii_only = not filesystem.supports_non_ascii_names(spark, path)
    write_folders(
        folder_names.encode_partition_values(rows, columns, ascii_only=ascii_only),
        path,
        columns,
    )
    if not _has_partitions(spark, path, columns):
        write_parquet(rows.limit(0), path)
    elif _has_placeholder_partitions(spark, path, columns):
        write_parquet(
            folder_names.build_surrogate_lookup(rows, columns, ascii_only=ascii_only),
            f"{path}/{_PARTITION_MAPPING_PATH}-draft",
        )
        filesystem.move(
            spark,
            f"{path}/{_PARTITION_MAPPING_PATH}-draft",
            f"{path}/{_PARTITION_MAPPING_PATH}",
        )


def read_partitioned(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = SLICE_KEYS,
    schema: StructType | str | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read a partitioned export, keeping partition values as strings: ``env=042`` is not read as the number 42.

    Empty and null values share a partition, so both read back as null. If ``schema`` is given, it must include
    ``columns``, and it determines the output columns and their order. If ``only`` is given (a DataFrame of any size
    that contains ``columns``), the scan is pruned to the partitions that match its rows.
    """
    _require_output(spark, path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with batched_listing(spark), settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": False}
    ):
        if schema is None:
            df = spark.read.parquet(path)
            # A partition column with only null values has no type, so cast explicitly.
            df = df.select(
                *(F.col(name).cast("string") for name in columns),
                *df.drop(*columns).columns,
            )
        else:
            df = spark.read.schema(schema).parquet(path).select(*schema.names)
        if only is not None and _has_partitions(spark, path, columns):
            df = df.filter(_build_partition_filter(only, path, columns))
    if not _has_placeholder_partitions(spark, path, columns):
        return df
    # Fails if the write stopped before the lookup was published, so surrogates are never returned as real values.
    return folder_names.decode_partition_values(
        df, columns, read_parquet(spark, f"{path}/{_PARTITION_MAPPING_PATH}")
    )


def _build_partition_filter(
    requested_df: DataFrame, path: str, columns: Sequence[str]
) -> Column:
    """Build a partition filter. Only keys of existing partitions are collected, so the file listing bounds its size."""
    partition_key = folder_names.partition_key_from_folder(columns)
    existing_keys = (
        requested_df.sparkSession.read.format("binaryFile")
        .load(path)
        .select(partition_key.alias("key"))
    )
    matched_keys = existing_keys.intersect(
        requested_df.dropna(subset=list(columns)).select(
            folder_names.partition_key_from_values(columns)
        )
    )
    return partition_key.isin([key for (key,) in matched_keys.collect()])


def _has_partitions(spark: SparkSession, path: str, columns: Sequence[str]) -> bool:
    return filesystem.has_match(spark, f"{path}/{columns[0]}=*")


def _has_placeholder_partitions(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> bool:
    patterns = (
        f"{path}/{'*/' * depth}*={folder_names.SURROGATE_PREFIX}*"
        for depth in range(len(columns))
    )
    return any(filesystem.has_match(spark, pattern) for pattern in patterns)


def _get_rebalance_conf(rows: DataFrame) -> dict[str, int]:
    """Return AQE settings that make a rebalance split skewed partitions and coalesce small ones to use every core."""
    bytes_per_core = (
        estimate_size_in_bytes(rows)
        // rows.sparkSession.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES
        ),
        # Opening a file costs more than writing a few rows to it, so even a tiny result is written in parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }


def _require_output(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise MissingOutputError(path)
