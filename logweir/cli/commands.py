"""CLI command handlers. Each handler's docstring is used as its help text.

Saved results are shown as a short preview. Other results are printed in full, or written to ``--output``.
"""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import analysis, export, ingest, log_store
from logweir.jobs.end_to_end import run_pipeline
from logweir.jobs.resumable_ingest import ResumableIngest
from logweir.jobs.tuning import benchmark_strategies, run_tuning
from logweir.operators import dashboard
from logweir.operators.anomalies import RollingRule, is_spike
from logweir.operators.layout import count_rows_per_partition
from logweir.operators.metrics import worst_first
from logweir.plans.catalog import all_queries, summary
from logweir.schema import COLLECTED_SCHEMA, LOG_SCHEMA, SLICE_KEYS
from logweir.session import create_local_df
from logweir.sources.json_lines import (
    read_lines_with_file_name,
    stream_lines_with_file_name,
)
from logweir.sources.parquet import read_parquet, write_parquet
from logweir.sources.tables import TABLE_SCHEMAS
from logweir.sources.versioned import VersionedTable, list_tables
from logweir.streaming import counts, detection
from logweir.streaming.ingest import ingest_clean, suppress_resends

STREAM_JOBS = {
    "clean": ingest_clean,
    "deduplicate": suppress_resends,
    "metrics": counts.track_metrics,
    "alerts": counts.alert_on_error_rate,
    "statuses": counts.count_statuses,
    "anomalies": detection.flag_arrivals,
    "bursts": detection.track_bursts,
}

_MAX_SHOW_ROWS = 20


def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Read log files with the declared or an inferred schema, and report record counts per partition."""
    result = ingest.load(
        spark, args.logs, args.partitions, None if args.infer_schema else LOG_SCHEMA
    )
    result.rows.printSchema()
    if args.output:
        write_parquet(result.rows, args.output)
    _show(
        f"{result.records} records",
        count_rows_per_partition(result.rows).orderBy("partition"),
    )


def store_all_fields(spark: SparkSession, args: Namespace) -> None:
    """Write log files to Parquet with an inferred schema, keeping every field and the raw text of malformed lines."""
    result = ingest.ingest_with_inferred_schema(
        spark, args.logs, args.output, args.partitions
    )
    result.rows.printSchema()
    print(f"{result.records} records")


def show_schema(spark: SparkSession, args: Namespace) -> None:
    """List the fields and types inferred from log files."""
    result = ingest.discover_schema(spark, args.logs)
    _write_result(
        f"Fields of {result.records} records",
        result.rows.orderBy(F.desc("filled"), "field"),
        args.output,
    )


def clean_files(spark: SparkSession, args: Namespace) -> None:
    """Clean log files and report the number of valid records."""
    result = ingest.clean(spark, args.logs, args.output, args.envs)
    _show(f"{result.records} clean records", result.rows)


def quarantine_lines(spark: SparkSession, args: Namespace) -> None:
    """Write valid records, quarantine invalid lines, and report counts by rejection reason."""
    for outcome, count in ingest.quarantine(
        read_lines_with_file_name(spark, args.inbox), args.output
    ).counts.items():
        print(f"{outcome}: {count}")


def repair_rejected(spark: SparkSession, args: Namespace) -> None:
    """Repair lines that are truncated or have a day-first or epoch timestamp, and report counts by repair type."""
    for outcome, count in ingest.repair(
        read_lines_with_file_name(spark, args.inbox), args.output
    ).counts.items():
        print(f"{outcome}: {count}")


def load_new_files(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load unprocessed log files into a store of cleaned records."""
    print(f"{ResumableIngest(spark, args.inbox, args.output).run()} new files")


def store_metrics(spark: SparkSession, args: Namespace) -> None:
    """Write log count, mean response time and error rate per service and environment."""
    _show(
        "Highest error rates", analysis.compute_metrics(spark, args.logs, args.output)
    )


def store_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Score each record against a rolling baseline, and write the scored records and the anomalies."""
    result = analysis.detect_anomalies(
        spark, args.logs, args.output, args.time_col, args.metric_col, _rule(args)
    )
    display_cols = [*SLICE_KEYS, "timestamp", args.metric_col]
    _show(
        "Strongest anomalies",
        result.anomalies.orderBy(F.abs("z_score").desc()).select(
            *display_cols, "z_score"
        ),
    )
    spikes_df = result.enriched.filter(is_spike()).orderBy(F.desc("delta"))
    _show("Steepest spikes", spikes_df.select(*display_cols, "prev_rt", "delta"))


def export_stored(spark: SparkSession, args: Namespace) -> None:
    """Export saved metrics and anomalies, partitioned by service and environment."""
    export.export_results(spark, args.results, args.export)
    _show(
        "Largest slices",
        export.summarise_export(spark, args.export).orderBy(F.desc("totalLogs")),
    )


def show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """List the exported services and environments, or show the metrics and anomalies of one slice."""
    if not args.pick:
        options_df = dashboard.build_pick_lists(
            export.exported_metrics(spark, args.export)
        )
        _write_result(
            "Choices", options_df.orderBy("list_name", "position"), args.output
        )
        return
    selection_df = create_local_df(
        spark, [(1, *args.pick)], TABLE_SCHEMAS["dashboard_picks"]
    )
    _show(
        "Metrics",
        dashboard.compute_slice_kpis(
            export.exported_metrics(spark, args.export, selection_df), selection_df
        ).drop("pick_id"),
    )
    trend_df = dashboard.get_anomaly_trend(
        export.exported_anomalies(spark, args.export, selection_df), selection_df
    ).drop("pick_id")
    _write_result(
        "This slice has no anomalies." if trend_df.isEmpty() else "Anomalies",
        trend_df.sort("timestamp"),
        args.output,
    )


def run_whole_chain(spark: SparkSession, args: Namespace) -> None:
    """Read, clean and score log files, and export metrics, anomalies and spikes."""
    report = run_pipeline(spark, args.logs, args.output, args.envs, _rule(args))
    _show(
        f"Read {report.read}, dropped {report.dropped}, kept {report.kept}",
        worst_first(report.summary),
    )


def time_layouts(spark: SparkSession, args: Namespace) -> None:
    """Benchmark caching, repartitioning, the status join and a salted count on log files."""
    report = run_tuning(
        spark,
        args.logs,
        None,
        args.partitions,
        args.salts,
        args.storage_levels,
        args.joins,
    )
    _show(f"{report.records} records", report.services.orderBy(F.desc("logs")))
    for step, seconds in report.seconds.items():
        print(f"{step}: {seconds:.2f} s")


def compare_tuning(spark: SparkSession, args: Namespace) -> None:
    """Benchmark both alternatives for each tuning option in isolation, starting from the log files."""
    for name, trial in benchmark_strategies(
        spark, args.logs, None, args.partitions, args.salts
    ).items():
        print(f"{name}: {trial.counted} records in {trial.seconds:.2f} s")


def upsert_delivery(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of logs into the log store, creating the store if it does not exist."""
    table = VersionedTable(spark, args.store)
    print(
        f"{len(log_store.upsert(table, read_parquet(spark, args.delivery)))} dates changed"
    )
    _print_superseded(table)


def compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each date partition of the log store."""
    table = VersionedTable(spark, args.store)
    _show("Files", log_store.compact(table, args.max_rows).orderBy(F.desc("date")))
    _print_superseded(table)


def retain_recent(spark: SparkSession, args: Namespace) -> None:
    """Replace the log store's expired date partitions with hourly aggregates."""
    table = VersionedTable(spark, args.store)
    print(
        f"{len(log_store.apply_retention(table, VersionedTable(spark, args.summaries), args.days))} dates expired"
    )
    _print_superseded(table)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over new files: JSON Lines for the clean job, collected logs as Parquet for the others."""
    if args.job == "clean":
        source_df = stream_lines_with_file_name(spark, args.inbox)
    else:
        source_df = spark.readStream.schema(COLLECTED_SCHEMA).parquet(args.inbox)
    STREAM_JOBS[args.job](source_df, args.output, every=args.every).awaitTermination()
    for table in list_tables(spark, args.output):
        _print_superseded(table)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {summary(query)}")


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a warehouse."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    _show(
        args.name, write_parquet(result_df, args.output) if args.output else result_df
    )


def _rule(args: Namespace) -> RollingRule:
    return RollingRule(args.preceding, args.threshold, args.spike_rise)


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_MAX_SHOW_ROWS, truncate=60)


def _write_result(title: str, df: DataFrame, output_path: str | None) -> None:
    """Write the full result to Parquet, or print it as JSON Lines, fetching one partition at a time."""
    if output_path:
        _show(title, write_parquet(df, output_path))
        return
    print(title)
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _print_superseded(table: VersionedTable) -> None:
    for folder in table.superseded():
        print(f"No longer used: {folder}")
