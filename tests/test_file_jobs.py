"""Tests for file-based jobs: outputs, reports and failure recovery."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from logweir.jobs import analysis, end_to_end, ingest, tuning
from logweir.jobs.resumable_ingest import ResumableIngest
from logweir.jobs.tuning import benchmark_strategies, run_tuning
from logweir.session import settings
from logweir.sources.json_lines import read_lines, read_logs
from logweir.sources.parquet import read_partitioned
from tests.support.faults import corrupt_data_files, stop_at
from tests.support.logs import timestamp_at, log, make_log_series, write_log_file
from tests.support.results import list_data_files, collect_sorted_tuples

# Synthetic lines that are deliberately malformed or incomplete.
BAD_LINES = [
    "{broken",
    log(timestamp=None, service="x"),
    log(timestamp="noon", service=None),
    log(service=None),
    " ",
]


@pytest.fixture
def logs(tmp_path) -> str:
    """Create a directory with 12 valid records (the last is both an anomaly and a spike) and 4 invalid ones."""
    write_log_file(tmp_path / "logs/a.json", make_log_series([10.0] * 11 + [100.0]))
    write_log_file(tmp_path / "logs/b.json", BAD_LINES)
    return str(tmp_path / "logs")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_load_counts_and_repartitions_records(spark, logs):
    result = ingest.load(spark, logs, partitions=3)
    assert result.records == result.rows.count() == 16
    assert result.rows.rdd.getNumPartitions() == 3


def test_clean_reports_same_count_with_and_without_output(spark, logs, output):
    assert ingest.clean(spark, logs).records == 12
    assert ingest.clean(spark, logs, output, allowed_envs=["dev"]).records == 12
    assert (
        collect_sorted_tuples(spark.read.parquet(output), "env") == [("unknown",)] * 12
    )


def test_quarantine_counts_each_line_by_first_failed_check(spark, logs, output):
    result = ingest.quarantine(read_lines(spark, logs), output)
    assert result.counts == {
        "accepted": 12,
        "not_json": 1,
        "no_timestamp": 1,
        "bad_timestamp": 1,
        "no_service": 1,
    }
    assert (
        spark.read.parquet(f"{output}/verdict=accepted").count()
        == result.accepted.count()
        == 12
    )
    assert ("{broken", "not_json") in collect_sorted_tuples(
        spark.read.parquet(f"{output}/verdict=quarantined"), "line_text", "reason"
    )


def test_rerun_overwrites_outputs_even_without_anomalies(spark, logs, output, tmp_path):
    analysis.compute_metrics(spark, logs, output)
    assert collect_sorted_tuples(
        analysis.detect_anomalies(spark, logs, output).anomalies, "responseTime"
    ) == [(100.0,)]
    write_log_file(tmp_path / "quiet.json", [log()])
    analysis.compute_metrics(spark, f"{tmp_path}/quiet.json", output)
    analysis.detect_anomalies(spark, f"{tmp_path}/quiet.json", output)
    row_counts = {
        name: spark.read.parquet(f"{output}/{name}").count()
        for name in ("metrics", "enriched", "anomalies")
    }
    assert row_counts == {"metrics": 1, "enriched": 1, "anomalies": 0}


def test_tuning_counts_labels_and_releases_cache(spark, logs):
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    report = run_tuning(spark, logs, partitions=3)
    assert report.records == 16
    assert collect_sorted_tuples(
        report.services, "service", "logs", "labelled_logs"
    ) == [("shop", 12, 12), ("x", 1, 1), (None, 3, 2)]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_benchmark_trials_count_all_records_and_release_cache(spark, logs):
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    trials = benchmark_strategies(spark, logs, partitions=3, salt_buckets=2)
    cache_trials = [
        f"{level}_{run}"
        for level in ("memory", "memory_disk")
        for run in ("first", "second")
    ]
    expected = dict.fromkeys(["spread", "narrowed", *cache_trials, "salted"], 16) | {
        "lookup_plain": 15,
        "lookup_copied": 15,
    }
    assert {name: trial.counted for name, trial in trials.items()} == expected
    assert all(trial.seconds > 0 for trial in trials.values())
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_benchmark_trials_preserve_scan_parallelism(spark, tmp_path, monkeypatch):
    for i in range(6):
        write_log_file(tmp_path / f"logs/{i}.json", [log()])

    def write_task_marker(batches):
        task = TaskContext.get()
        (tmp_path / f"task-{task.partitionId()}.{task.stageId()}").touch()
        yield from batches

    def read_logs_with_markers(*args):
        df = read_logs(*args)
        return df.mapInArrow(write_task_marker, df.schema)

    monkeypatch.setattr(tuning, "read_logs", read_logs_with_markers)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        trials = benchmark_strategies(spark, f"{tmp_path}/logs", partitions=4)
    assert trials["narrowed"].counted == 6
    assert (
        list(Counter(marker.suffix for marker in tmp_path.glob("task-*")).values())
        == [6] * 7
    )


def test_only_one_trial_broadcasts_and_count_mismatch_fails_job(
    spark, logs, monkeypatch
):
    label_status = tuning.label_status
    used_broadcast = []

    def label_and_drop_rows(*args, **kwargs):
        labelled_df = label_status(*args, **kwargs)
        labelled_df.collect()
        used_broadcast.append(
            "Broadcast" in labelled_df._jdf.queryExecution().executedPlan().toString()
        )
        return labelled_df.limit(len(used_broadcast))

    monkeypatch.setattr(tuning, "label_status", label_and_drop_rows)
    with pytest.raises(RuntimeError, match="disagree"):
        benchmark_strategies(spark, logs)
    assert used_broadcast == [False, True]


@pytest.mark.parametrize("step", ["write_parquet", "write_partitioned"])
def test_pipeline_restarts_after_failure_without_duplicates(spark, logs, output, step):
    with stop_at(end_to_end, step, after=True):
        end_to_end.run_pipeline(spark, logs, output)
    report = end_to_end.run_pipeline(spark, logs, output)
    assert (report.read, report.dropped, report.kept) == (16, 4, 12)
    assert collect_sorted_tuples(
        report.summary, "totalLogs", "anomalies", "spikes"
    ) == [(12, 1, 1)]
    assert [
        spark.read.parquet(f"{output}/{name}").count() for name in ("clean", "enriched")
    ] == [12, 12]
    for name in ("metrics", "anomalies", "spikes"):
        assert collect_sorted_tuples(
            read_partitioned(spark, f"{output}/export/{name}"), "service", "env"
        ) == [("shop", "prod")]


def test_ledger_lists_every_file_and_run_without_new_files_is_noop(spark, logs, output):
    job = ResumableIngest(spark, logs, output)
    assert job.run() == 2
    write_log_file(Path(logs) / "c [d]+%20.json", [log(50)])
    write_log_file(Path(logs) / "empty.json", [])
    assert job.run() == 2
    files = list_data_files(output)
    assert ResumableIngest(spark, logs, output).run() == 0
    assert list_data_files(output) == files
    assert collect_sorted_tuples(job.ledger(), *job.ledger().columns) == [
        ("a.json", 12, 12, 0, timestamp_at(0), timestamp_at(11)),
        ("b.json", 4, 0, 4, None, None),
        ("c [d]+%20.json", 1, 1, 0, timestamp_at(50), timestamp_at(50)),
        ("empty.json", 0, 0, 0, None, None),
    ]


def test_failure_before_ledger_commit_does_not_duplicate_records(spark, logs, output):
    job = ResumableIngest(spark, logs, output)
    with stop_at(ResumableIngest, "finish"):
        job.run()
    assert job.records().isEmpty()
    write_log_file(Path(logs) / "c.json", [log(50)])
    assert ResumableIngest(spark, logs, output).run() == 3
    assert spark.read.parquet(job.store_path).count() == job.records().count() == 13


def test_backlog_loads_in_batches_without_reading_earlier_records(spark, logs, output):
    ResumableIngest(spark, logs, output).run()
    corrupt_data_files(Path(output) / "store")
    for i in range(3):
        write_log_file(Path(logs) / f"late-{i}.json", [log(i)])
    job = ResumableIngest(spark, logs, output, files_per_run=2)
    assert list(job.next_run().files) == ["late-0.json", "late-1.json"]
    assert job.run() == 3
    assert job.ledger().count() == 5


def test_pipeline_excludes_message_from_enriched_output(spark, logs, output):
    end_to_end.run_pipeline(spark, logs, output)
    assert "message" in spark.read.parquet(f"{output}/clean").columns
    assert "message" not in spark.read.parquet(f"{output}/enriched").columns
