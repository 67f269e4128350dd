"""Exports partitioned by service and environment, and the dashboard queries that read them."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.export import (
    summarise_export,
    export_results,
    exported_anomalies,
    exported_metrics,
)
from logweir.operators import dashboard
from logweir.operators.anomalies import is_anomaly, score_logs
from logweir.operators.metrics import service_metrics
from logweir.plans import inputs
from logweir.schema import ARCHIVE_SCHEMA, SLICE_KEYS
from logweir.session import create_scratch_folder, staging_folder
from logweir.sources.json_lines import read_logs, write_logs
from logweir.sources.parquet import read_partitioned, write_parquet, write_partitioned
from logweir.sources.tables import read_table


def export_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored metrics and anomalies, and return a per-slice summary for validating the output.

    An empty service or environment is written to the same partition as a null one, and reads back as null.
    """
    export_dir = create_scratch_folder(spark, "export")
    with staging_folder(spark, "results") as results_dir:
        write_parquet(
            service_metrics(inputs.load_raw_logs(spark, data_dir)),
            f"{results_dir}/metrics",
        )
        write_parquet(
            _detect_raw_anomalies(spark, data_dir), f"{results_dir}/anomalies"
        )
        export_results(spark, results_dir, export_dir)
    return summarise_export(spark, export_dir)


def dashboard_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted services and environments in the exported metrics, as dashboard filter options."""
    return dashboard.build_pick_lists(
        exported_metrics(spark, _export_metrics(spark, data_dir))
    )


def dashboard_slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log count, mean response time and error rate per selected slice, reading only its partition."""
    selected_slices = read_table(spark, data_dir, "dashboard_picks")
    return dashboard.compute_slice_kpis(
        exported_metrics(spark, _export_metrics(spark, data_dir), selected_slices),
        selected_slices,
    )


def dashboard_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly points to plot for each selected slice, reading only its partition."""
    export_dir = create_scratch_folder(spark, "export")
    write_partitioned(_detect_raw_anomalies(spark, data_dir), f"{export_dir}/anomalies")
    selected_slices = read_table(spark, data_dir, "dashboard_picks")
    return dashboard.get_anomaly_trend(
        exported_anomalies(spark, export_dir, selected_slices), selected_slices
    )


def partitioned_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean logs partitioned by slice, for downstream partition pruning, and read them back."""
    clean_logs = inputs.load_clean_logs(spark, data_dir).drop("received_at")
    store_dir = create_scratch_folder(spark, "clean")
    write_partitioned(clean_logs, store_dir)
    return read_partitioned(spark, store_dir, schema=clean_logs.schema)


def json_lines_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw logs through a JSON Lines archive, preserving every value."""
    archive_dir = create_scratch_folder(spark, "archive")
    write_logs(
        inputs.load_raw_logs(spark, data_dir).select(*ARCHIVE_SCHEMA.names), archive_dir
    )
    return read_logs(spark, archive_dir, ARCHIVE_SCHEMA)


def _detect_raw_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = inputs.load_raw_logs(spark, data_dir).select(
        "log_id", *SLICE_KEYS, "responseTime", "timestamp", "level"
    )
    return score_logs(logs).filter(is_anomaly())


def _export_metrics(spark: SparkSession, data_dir: str) -> str:
    export_dir = create_scratch_folder(spark, "export")
    write_partitioned(
        service_metrics(inputs.load_raw_logs(spark, data_dir)), f"{export_dir}/metrics"
    )
    return export_dir
