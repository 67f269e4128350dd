"""Tests for partitioned exports and the dashboard that reads them."""

import pyarrow.parquet as pq
import pytest

from logweir.jobs.export import export_results, exported_anomalies, exported_metrics
from logweir.operators import dashboard
from logweir.operators.metrics import service_metrics
from logweir.session import create_local_df
from logweir.sources import filesystem, folder_names, parquet
from logweir.sources.parquet import (
    MissingOutputError,
    read_partitioned,
    write_parquet,
    write_partitioned,
)
from logweir.sources.tables import TABLE_SCHEMAS
from tests.support.faults import stop_at
from tests.support.logs import timestamp_at, log, make_raw_df
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    collect_sorted_tuples,
)


def make_service_metrics_df(spark, *pairs):
    return service_metrics(
        make_raw_df(spark, [log(service=service, env=env) for service, env in pairs])
    )


def test_partition_values_round_trip_as_strings(spark, tmp_path):
    df = make_service_metrics_df(
        spark,
        ("a/b", "042"),
        ("x=y:z", "1"),
        ("a%2Fb", "007"),
        (" shop ", "2"),
        ("..", "3"),
    )
    write_partitioned(df, str(tmp_path))
    assert_same_rows(read_partitioned(spark, str(tmp_path)), df)


def test_path_unsafe_partition_values_round_trip(spark, tmp_path):
    unsafe = [
        "x" * 5000,
        "/" * 100,
        "nul\0",
        "größe",
        "__HIVE_DEFAULT_PARTITION__",
        folder_names.SURROGATE_PREFIX,
    ]
    df = make_service_metrics_df(
        spark,
        ("shop", "prod"),
        *((value, "prod") for value in unsafe),
        ("shop", unsafe[0]),
    )
    write_partitioned(df, str(tmp_path))
    assert_same_rows(read_partitioned(spark, str(tmp_path)), df)
    assert_same_rows(read_partitioned(spark, str(tmp_path), schema=df.schema), df)
    assert spark.read.parquet(str(tmp_path)).count() == df.count()
    assert (tmp_path / "service=shop/env=prod").is_dir()


def test_path_safe_partition_values_are_readable_by_external_readers(spark, tmp_path):
    names = ["x" * 100, "y" * (255 - len("service=")), "/" * 82]
    if filesystem.supports_non_ascii_names(spark, str(tmp_path)):
        names += ["café", "cafe\N{COMBINING ACUTE ACCENT}", "倉庫\N{NO-BREAK SPACE}📦"]
    write_partitioned(
        make_service_metrics_df(spark, *((name, "prod") for name in names)),
        str(tmp_path),
    )
    assert sorted(pq.read_table(tmp_path)["service"].to_pylist()) == sorted(names)
    assert collect_sorted_tuples(read_partitioned(spark, str(tmp_path)), "service") == [
        (name,) for name in sorted(names)
    ]


def test_read_fails_when_interrupted_write_leaves_no_surrogate_mapping(spark, tmp_path):
    with stop_at(parquet, "write_parquet", after=True):
        write_partitioned(
            make_service_metrics_df(spark, ("x" * 248, "prod")), str(tmp_path)
        )
    with pytest.raises(MissingOutputError, match="meanings"):
        read_partitioned(spark, str(tmp_path))


def test_empty_and_null_partition_values_read_back_as_null_strings(spark, tmp_path):
    write_partitioned(
        make_service_metrics_df(spark, ("", None), (None, "")), str(tmp_path)
    )
    stored_df = read_partitioned(spark, str(tmp_path)).select("service", "env")
    assert stored_df.dtypes == [("service", "string"), ("env", "string")]
    assert collect_sorted_tuples(stored_df, "service", "env") == [(None, None)] * 2


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    write_partitioned(make_service_metrics_df(spark, ("old", "prod")), str(tmp_path))
    write_partitioned(make_service_metrics_df(spark, ("new", "dev")), str(tmp_path))
    assert [
        file.parent.relative_to(tmp_path).as_posix()
        for file in list_data_files(tmp_path)
    ] == ["service=new/env=dev"]


def test_empty_export_is_readable_as_plain_parquet(spark, tmp_path):
    write_partitioned(make_service_metrics_df(spark), str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path)).columns
        == make_service_metrics_df(spark).columns
    )
    assert_same_rows(
        read_partitioned(spark, str(tmp_path)), make_service_metrics_df(spark)
    )


def test_timestamps_have_min_max_statistics_for_data_skipping(spark, tmp_path):
    write_partitioned(
        make_raw_df(spark, [log(5), log(9)]).select("received_at", "service", "env"),
        str(tmp_path),
    )
    (file,) = list_data_files(tmp_path)
    statistics = pq.read_metadata(file).row_group(0).column(0).statistics
    assert (statistics.min, statistics.max) == (timestamp_at(5), timestamp_at(9))


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "'hot' AS service", "'prod' AS env", "md5(string(id)) AS m"
    )
    write_partitioned(df, str(tmp_path))
    assert len(list_data_files(tmp_path)) > 1


@pytest.mark.parametrize("reader", [exported_metrics, exported_anomalies])
def test_missing_export_error_includes_path(spark, tmp_path, reader):
    with pytest.raises(MissingOutputError, match=f"Nothing is stored at {tmp_path}"):
        reader(spark, str(tmp_path))


def test_export_writes_nothing_if_any_result_is_missing(spark, tmp_path):
    write_parquet(
        make_service_metrics_df(spark, ("shop", "prod")), f"{tmp_path}/results/metrics"
    )
    with pytest.raises(MissingOutputError, match="anomalies"):
        export_results(spark, f"{tmp_path}/results", f"{tmp_path}/export")
    assert not (tmp_path / "export").exists()


@pytest.mark.parametrize(
    "other", ["café", "x" * 70_000], ids=["plain names", "stand-ins"]
)
def test_dashboard_prunes_partitions_with_many_selections(spark, tmp_path, other):
    write_partitioned(
        make_service_metrics_df(
            spark, ("shop", "prod"), (other, "dev"), ("shop", "dev")
        ),
        f"{tmp_path}/metrics",
    )
    # Corrupt the unselected partition so that the read fails unless it is pruned.
    for file in list_data_files(tmp_path / "metrics/service=shop/env=dev"):
        file.write_text("no longer Parquet")
    unmatched_ids = range(4, 1004)
    selections = [
        (1, "shop", "prod"),
        (2, other, "dev"),
        (3, None, ""),
        *((n, f"absent {n}", "dev") for n in unmatched_ids),
    ]
    selections_df = create_local_df(spark, selections, TABLE_SCHEMAS["dashboard_picks"])
    kpis_df = dashboard.compute_slice_kpis(
        exported_metrics(spark, str(tmp_path), selections_df), selections_df
    )
    expected = [
        (1, 1, 10.0),
        (2, 1, 10.0),
        *((n, 0, None) for n in (3, *unmatched_ids)),
    ]
    assert (
        collect_sorted_tuples(kpis_df, "pick_id", "totalLogs", "avgResponseTime")
        == expected
    )
