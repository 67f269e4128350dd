"""Entry points for the JSON Lines jobs, run on files materialised from the ``log_lines`` table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import analysis, ingest
from logweir.jobs.end_to_end import run_pipeline
from logweir.jobs.resumable_ingest import ResumableIngest
from logweir.jobs.tuning import benchmark_strategies, run_tuning
from logweir.operators.conforming import conform_to_schema
from logweir.session import (
    create_local_df,
    create_scratch_folder,
    settings,
    staging_folder,
)
from logweir.sources import filesystem
from logweir.sources.json_lines import (
    BALANCED_READ_CONF,
    LOG_FILE_GLOB,
    filter_record_lines,
    write_line_files,
)
from logweir.sources.tables import read_table


def ingest_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``*.json`` files with the declared schema, returning one record per non-blank line.

    Parsing is permissive and nothing is cleaned: a mistyped number becomes null, a malformed line an all-null row.
    """
    logs_dir = _write_log_files(spark, data_dir, create_scratch_folder(spark, "files"))
    return ingest.load(spark, logs_dir).rows


def ingest_inferred_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files with an inferred schema to preserve quoted numbers, extra fields and malformed lines.

    The job writes a typed column for each inferred field. The result is that output conformed to a fixed schema.
    """
    with _temporary_log_files(spark, data_dir) as logs_dir:
        return conform_to_schema(
            ingest.ingest_with_inferred_schema(
                spark, logs_dir, create_scratch_folder(spark, "inferred")
            ).rows
        )


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields found in the files, with their inferred types and whether they are declared.

    An undeclared field, or a numeric field inferred as a string, indicates schema drift in a service's logs.
    """
    with _temporary_log_files(spark, data_dir) as logs_dir:
        return ingest.discover_schema(spark, logs_dir).rows


def clean_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with parsed timestamp, date and hour, filled numeric nulls and a normalised environment."""
    with _temporary_log_files(spark, data_dir) as logs_dir:
        return ingest.clean(spark, logs_dir, create_scratch_folder(spark, "clean")).rows


def service_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log count, mean response time and error rate per slice of the raw logs, and return them worst first.

    Malformed lines are counted under a null service and environment so that totals reconcile with the input.
    """
    with _temporary_log_files(spark, data_dir) as logs_dir:
        return analysis.compute_metrics(
            spark, logs_dir, create_scratch_folder(spark, "results")
        )


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw record with its rolling baseline and anomaly and spike flags.

    The job writes all enriched records, plus a separate output containing only the anomalies.
    """
    with _temporary_log_files(spark, data_dir) as logs_dir:
        return analysis.detect_anomalies(
            spark, logs_dir, create_scratch_folder(spark, "results")
        ).enriched


def layout_join_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tuning workflow and return per-service counts of all records and of those with a known status.

    The workflow caches, repartitions, coalesces, joins and salts the records; no step may change the counts.
    """
    with _temporary_log_files(spark, data_dir) as logs_dir:
        return run_tuning(
            spark, logs_dir, read_table(spark, data_dir, "status_lookup")
        ).services


def tuning_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count and duration for nine trials: two layouts, two storage levels read twice, two joins and salting."""
    with _temporary_log_files(spark, data_dir) as logs_dir:
        trials = benchmark_strategies(
            spark, logs_dir, read_table(spark, data_dir, "status_lookup")
        )
    summary = [(name, *trial) for name, trial in trials.items()]
    return create_local_df(
        spark, summary, "trial string, counted bigint, seconds double"
    )


def logs_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from ingest to export and return metrics, anomaly counts and spike counts per cleaned slice."""
    with _temporary_log_files(spark, data_dir) as logs_dir:
        return run_pipeline(
            spark, logs_dir, create_scratch_folder(spark, "results")
        ).summary


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cleaning would silently drop, with rejection reasons so they can be fixed upstream."""
    lines = filter_record_lines(read_table(spark, data_dir, "log_lines"))
    return ingest.quarantine(lines, create_scratch_folder(spark, "screened")).rejected


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from lines that are truncated or have a day-first or epoch timestamp.

    The job writes the recovered records and the unrecoverable lines separately.
    """
    lines = filter_record_lines(read_table(spark, data_dir, "log_lines"))
    return ingest.repair(lines, create_scratch_folder(spark, "repaired")).accepted.drop(
        "file_name"
    )


def resumable_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery for the exactly-once ingest and return the per-file ledger.

    The first run loads a backlog, then the remaining files arrive. The second run stops at the worst-case
    failure point, after writing the data but before updating the ledger, and is then restarted.
    """
    with _temporary_log_files(spark, data_dir) as pending_dir, staging_folder(
        spark, "landing"
    ) as landing_dir:
        job = ResumableIngest(
            spark, landing_dir, create_scratch_folder(spark, "ingest")
        )

        def move_to_landing(file_names: list[str]) -> None:
            for name in file_names:
                filesystem.move(spark, f"{pending_dir}/{name}", f"{landing_dir}/{name}")

        log_files = filesystem.list_matching_names(
            spark, f"{pending_dir}/{LOG_FILE_GLOB}"
        )
        move_to_landing(log_files[: len(log_files) * 3 // 4])
        job.run()
        move_to_landing(filesystem.list_matching_names(spark, f"{pending_dir}/[^_.]*"))
        job.load(job.next_run())
        job.run()
        return job.ledger()


def _write_log_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the ``log_lines`` table as log files under ``folder`` and return their directory."""
    write_line_files(read_table(spark, data_dir, "log_lines"), f"{folder}/logs")
    return f"{folder}/logs"


@contextmanager
def _temporary_log_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory of log files, which must be fully read before the ``with`` block exits."""
    with staging_folder(spark, "files") as folder, settings(spark, BALANCED_READ_CONF):
        yield _write_log_files(spark, data_dir, folder)
