"""Analysis jobs over raw log files: service metrics, and anomaly and spike detection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.anomalies import (
    DEFAULT_RULE,
    RollingRule,
    is_anomaly,
    score_logs,
)
from logweir.operators.metrics import service_metrics, worst_first
from logweir.schema import SLICE_KEYS, project_log_schema
from logweir.session import staged
from logweir.sources.json_lines import read_logs
from logweir.sources.parquet import write_parquet

SCORING_FIELDS = (*SLICE_KEYS, "responseTime", "timestamp", "level")


@dataclass(frozen=True)
class DetectionResult:
    """The outputs written by :func:`detect_anomalies`: all scored records, and the subset flagged as anomalies."""

    enriched: DataFrame
    anomalies: DataFrame


def compute_metrics(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write service metrics for raw log files to ``output_path/metrics``, and return them highest error rate first."""
    logs_df = read_logs(
        spark, input_path, project_log_schema(*SLICE_KEYS, "level", "responseTime")
    )
    return worst_first(
        write_parquet(service_metrics(logs_df), f"{output_path}/metrics")
    )


def detect_anomalies(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    time_col: str = "timestamp",
    metric_col: str = "responseTime",
    rule: RollingRule = DEFAULT_RULE,
) -> DetectionResult:
    """Score raw log files and write the results to ``output_path/enriched`` and ``output_path/anomalies``.

    Raw timestamps are sorted as strings. Ties are broken by response time, then by level.
    """
    fields = dict.fromkeys([*SCORING_FIELDS, time_col, metric_col])
    tie_breakers = [name for name in fields if name not in (*SLICE_KEYS, time_col)]
    # Scoring samples its input before shuffling it, so stage the input to parse the JSON only once.
    with staged(read_logs(spark, input_path, project_log_schema(*fields))) as logs_df:
        scored_df = score_stored_records(
            logs_df, tie_breakers, time_col, metric_col, rule
        )
        enriched_df = write_parquet(scored_df, f"{output_path}/enriched")
    return DetectionResult(
        enriched_df,
        write_parquet(enriched_df.filter(is_anomaly()), f"{output_path}/anomalies"),
    )


def score_stored_records(
    df: DataFrame,
    tie_breakers: Sequence[str],
    time_col: str = "timestamp",
    metric_col: str = "responseTime",
    rule: RollingRule = DEFAULT_RULE,
) -> DataFrame:
    """Score records that are read directly from Parquet files and have no id.

    A hash of file name and row index acts as a surrogate key, so even a large run of duplicates is split into chunks.
    """
    keyed_df = df.withColumn(
        "_place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    return score_logs(
        keyed_df,
        time_col,
        metric_col,
        tie_breakers=[*tie_breakers, "_place"],
        rule=rule,
    ).drop("_place")
