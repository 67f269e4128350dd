"""End-to-end tests for the command-line interface."""

import json

import pytest

from logweir.cli.main import main
from logweir.streaming.counts import read_metrics
from logweir.streaming.ingest import read_clean_logs
from tests.support.logs import (
    DAY_SECONDS,
    log,
    make_raw_df,
    make_log_series,
    write_log_file,
)
from tests.support.results import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured output."""
    # The malformed line is synthetic test data.
    write_log_file(
        tmp_path / "logs/a.json",
        [*make_log_series([10.0] * 11 + [123.45]), log(env="staging"), "{broken"],
    )

    def run_command(command_line: str, status: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_inspection_and_ingestion_commands(run):
    assert "14 records" in run("ingest ~/logs --partitions 2")
    assert "responseTime" in run("schema ~/logs")
    assert "staging" in run("clean ~/logs --envs prod staging")
    assert "not_json: 1" in run("quarantine ~/logs ~/screened")
    assert [run("load-new ~/logs ~/store") for _ in range(2)] == [
        "1 new files\n",
        "0 new files\n",
    ]
    assert "narrowed" in run("tune ~/logs --storage-levels MEMORY_ONLY --joins plain")


def test_ingest_all_repair_and_compare_commands(run):
    output = run("ingest-all ~/logs ~/everything --partitions 2")
    assert "14 records" in output and "corrupt_record" in output
    assert "unusable: 1" in run("repair ~/logs ~/repaired")
    assert run("compare ~/logs --partitions 4 --salts 2").count("14 records") == 7


def test_tune_benchmarks_both_storage_levels_and_join_strategies(run):
    output = run("tune ~/logs")
    assert all(
        step in output
        for step in (
            "in MEMORY_ONLY",
            "in MEMORY_AND_DISK",
            "plain join",
            "broadcast join",
        )
    )


def test_schema_inference_and_dashboard_outputs_are_not_truncated(spark, run, tmp_path):
    indices = range(600)
    unique_field_lines = [
        json.dumps({"service": f"s{i}", "env": "dev", f"extra{i}": 1}) for i in indices
    ]
    write_log_file(tmp_path / "wide/a.json", unique_field_lines)
    assert run("schema ~/wide").count('"extra') == 600
    run("ingest ~/logs --infer-schema --output ~/records")
    assert (
        dict(spark.read.parquet(f"{tmp_path}/records").dtypes)["statusCode"] == "bigint"
    )

    write_log_file(
        tmp_path / "busy/a.json",
        [*make_log_series(([10.0] * 20 + [123.45]) * 30), *unique_field_lines[:30]],
    )
    for step in (
        "metrics ~/busy ~/results",
        "anomalies ~/busy ~/results",
        "export ~/results ~/export",
    ):
        run(step)
    assert run("dashboard ~/export").count('"service"') == 31
    assert run("dashboard ~/export --pick shop prod").count("123.45") == 30
    run("dashboard ~/export --pick shop prod --output ~/points")
    assert spark.read.parquet(f"{tmp_path}/points").count() == 30


def test_builds_dashboard_with_individual_commands(run):
    assert "Run the job that writes or exports it first" in run(
        "dashboard ~/export", status=1
    )
    run("metrics ~/logs ~/results")
    assert "123.45" in run("anomalies ~/logs ~/results")
    run("export ~/results ~/export")
    assert "staging" in run("dashboard ~/export")
    assert "123.45" in run("dashboard ~/export --pick shop prod")
    assert "no anomalies" in run("dashboard ~/export --pick shop staging")


def test_builds_dashboard_with_run_command(run):
    assert "Read 14, dropped 1, kept 13" in run("run ~/logs ~/out")
    assert "123.45" in run("dashboard ~/out/export --pick shop prod")


def test_invalid_arguments_exit_nonzero_with_error_message(run):
    assert "no log files" in run("metrics ~/missing ~/out", status=1)
    assert "threshold must be" in run("run ~/logs ~/out --threshold 5", status=1)
    assert "at least the latest date" in run("retain ~/store ~/sums --days 0", status=1)


def test_upsert_compact_and_retain_commands(spark, run, tmp_path):
    make_raw_df(spark, [log(day * DAY_SECONDS) for day in (0, 1, 2, 2)]).write.parquet(
        f"{tmp_path}/delivery"
    )
    assert "3 dates changed" in run("upsert ~/delivery ~/store")
    assert "2024-02-29" in run("compact ~/store")
    output = run("retain ~/store ~/sums")
    assert "1 dates expired" in output and "day=2024-02-27" in output


def test_stream_runs_clean_and_metrics_jobs(spark, run, tmp_path):
    run("stream ~/logs ~/cleaned --job clean")
    assert read_clean_logs(spark, f"{tmp_path}/cleaned").count() == 13
    make_raw_df(spark, [log()] * 2).write.parquet(f"{tmp_path}/collected")
    run("stream ~/collected ~/live --job metrics")
    assert collect_sorted_tuples(
        read_metrics(spark, f"{tmp_path}/live"), "totalLogs"
    ) == [(2,)]


def test_restarted_stream_lists_stale_directories(spark, run, tmp_path):
    for previous_runs in range(2):
        make_raw_df(spark, [log(previous_runs)]).write.mode("append").parquet(
            f"{tmp_path}/collected"
        )
        assert (
            run("stream ~/collected ~/flags --job anomalies").count("No longer used")
            == previous_runs
        )


def test_lists_and_runs_built_in_queries(spark, run, sample_tables, tmp_path):
    assert "service_totals" in run("queries")
    run(f"query service_totals {sample_tables} --output ~/totals")
    assert "errorRate" in spark.read.parquet(f"{tmp_path}/totals").columns
