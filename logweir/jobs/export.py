"""Export results partitioned by service and environment, and read them back for a dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.schema import SLICE_KEYS
from logweir.sources.parquet import read_parquet, read_partitioned, write_partitioned

METRICS_SCHEMA = "service string, env string, totalLogs bigint, avgResponseTime double, errorCount bigint, errorRate double"


def export_results(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    datasets: Sequence[str] = ("metrics", "anomalies"),
) -> None:
    """Export each dataset to a subdirectory of the same name, fully overwriting its previous export."""
    dfs_by_name = {
        name: read_parquet(spark, f"{input_path}/{name}") for name in datasets
    }
    for name, df in dfs_by_name.items():
        write_partitioned(df, f"{output_path}/{name}")


def exported_metrics(
    spark: SparkSession, export_path: str, picks: DataFrame | None = None
) -> DataFrame:
    """Read the metrics export, or only the partitions in ``picks``. Raises ``MissingOutputError`` if it is missing."""
    return read_partitioned(
        spark, f"{export_path}/metrics", schema=METRICS_SCHEMA, only=picks
    )


def exported_anomalies(
    spark: SparkSession, export_path: str, picks: DataFrame | None = None
) -> DataFrame:
    """Like :func:`exported_metrics`, but read the exported anomalies with the schema they were written with."""
    return read_partitioned(spark, f"{export_path}/anomalies", only=picks)


def summarise_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Return the metric row count, log and error totals, and anomaly count for each exported partition."""
    anomalies_df = exported_anomalies(spark, export_path).select(
        *SLICE_KEYS, F.lit(True).alias("is_anomaly")
    )
    return (
        exported_metrics(spark, export_path)
        .unionByName(anomalies_df, allowMissingColumns=True)
        .groupBy(*SLICE_KEYS)
        .agg(
            F.count("totalLogs").alias("metric_rows"),
            F.sum("totalLogs").alias("totalLogs"),
            F.sum("errorCount").alias("errorCount"),
            F.count("is_anomaly").alias("anomaly_rows"),
        )
    )
