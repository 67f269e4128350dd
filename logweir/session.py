"""Spark session utilities: shared storage for intermediate data and scoped configuration overrides."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.sources.filesystem import ManagedFolder

# Session config for Parquet writes. Spark writes timestamps as legacy INT96 by default, which has no statistics,
# so timestamp filters would not be able to skip row groups.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = ManagedFolder(spark, shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder.path


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty folder in shared storage and delete it when the ``with`` block exits."""
    folder = ManagedFolder(spark, shared_folder(spark), purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in shared storage and yield a DataFrame that is valid inside the ``with`` block."""
    with staging_folder(rows.sparkSession, "staged") as folder:
        with settings(rows.sparkSession, PARQUET_TIMESTAMP_CONF):
            rows.write.mode("append").parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate metrics over all rows in the same pass."""
    observed_df, observation = observed(rows, **metrics)
    return materialize(observed_df), observation.get


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` and return both. The named metrics are available after an action runs."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a plain file scan, it is based on file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python worker and the optimizer knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session config for actions inside the ``with`` block, then restore the previous values."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
