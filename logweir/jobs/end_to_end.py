"""End-to-end pipeline: read log files, clean, score, aggregate and export."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs.analysis import SCORING_FIELDS, score_stored_records
from logweir.operators.anomalies import DEFAULT_RULE, RollingRule, is_anomaly, is_spike
from logweir.operators.cleaning import clean_logs
from logweir.operators.metrics import metric_columns, aggregate_totals
from logweir.schema import ALLOWED_ENVS, SLICE_KEYS
from logweir.session import materialize, observed
from logweir.sources.json_lines import read_logs
from logweir.sources.parquet import write_parquet, write_partitioned

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineReport:
    """Per-slice metrics with anomaly and spike counts, and the number of records read, dropped and kept."""

    summary: DataFrame
    read: int
    dropped: int
    kept: int


def run_pipeline(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    allowed_envs: Sequence[str] = ALLOWED_ENVS,
    rule: RollingRule = DEFAULT_RULE,
) -> PipelineReport:
    """Write ``clean`` and ``enriched``, then ``export/metrics``, ``export/anomalies`` and ``export/spikes``.

    Each stage reads the previous stage's output and fully overwrites its own, so the JSON is parsed only once
    and a rerun after a failure at any point is idempotent, with no duplicated rows. Messages are kept only
    in ``clean``: just the columns needed for scoring are shuffled and sorted.
    """
    raw_df, raw_observation = observed(
        read_logs(spark, input_path), records=F.count("*")
    )
    observed_df, clean_observation = observed(
        clean_logs(raw_df, allowed_envs), records=F.count("*")
    )
    clean_df = write_parquet(observed_df, f"{output_path}/clean")
    scored_df = score_stored_records(
        clean_df.select(*SCORING_FIELDS), ["responseTime"], rule=rule
    )
    enriched_df = write_parquet(scored_df, f"{output_path}/enriched")

    conditions = {"anomalies": is_anomaly(), "spikes": is_spike()}
    totals_df = materialize(
        aggregate_totals(
            enriched_df,
            SLICE_KEYS,
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    write_partitioned(
        totals_df.select(*SLICE_KEYS, *metric_columns()),
        f"{output_path}/export/metrics",
    )
    for name, condition in conditions.items():
        write_partitioned(enriched_df.filter(condition), f"{output_path}/export/{name}")

    report = PipelineReport(
        summary=totals_df.select(*SLICE_KEYS, *metric_columns(), *conditions),
        read=raw_observation.get["records"],
        dropped=raw_observation.get["records"] - clean_observation.get["records"],
        kept=clean_observation.get["records"],
    )
    logger.info(
        "Read %d records, dropped %d and kept %d",
        report.read,
        report.dropped,
        report.kept,
    )
    return report
