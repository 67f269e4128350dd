"""Tests for idempotency and failure recovery of upserts, compaction, retention and incremental refreshes."""

import pytest

from logweir.jobs import log_store, refresh
from logweir.operators.anomalies import is_anomaly, score_logs
from logweir.operators.deliveries import deduplicate
from logweir.sources import versioned
from logweir.sources.versioned import VersionedTable
from tests.support.faults import corrupt_data_files, stop_at
from tests.support.logs import (
    DAY_SECONDS,
    HOUR_SECONDS,
    timestamp_at,
    make_clean_df,
    log,
    make_raw_df,
)
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    records,
    collect_sorted_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a fresh VersionedTable instance by name, simulating a new job run."""
    return lambda name="store": VersionedTable(spark, str(tmp_path / name))


def test_deduplicate_matches_on_all_fields_and_keeps_earliest_arrival(spark):
    logs = [
        log(host=None, received_at=timestamp_at(9)),
        log(host=None),
        log(host=None),
        log(host=""),
        log(level="x", message=None),
        log(level=None, message="x"),
    ]
    assert collect_sorted_tuples(
        deduplicate(make_raw_df(spark, logs)), "log_id", "copies"
    ) == [(2, 3), (4, 1), (5, 1), (6, 1)]


def test_deduplicate_orders_by_arrival_time_then_log_id(spark):
    logs = [
        log(log_id=-(2**63), received_at=timestamp_at(0.000001)),
        log(log_id=2**63 - 1),
        log(log_id=2**63 - 2),
    ]
    assert collect_sorted_tuples(
        deduplicate(make_raw_df(spark, logs)), "log_id", "received_at"
    ) == [(2**63 - 2, timestamp_at(0))]


def test_upsert_recovers_from_failure_and_is_idempotent(spark, table):
    log_store.load(table(), make_raw_df(spark, [log(), log(), log(DAY_SECONDS)]))
    unchanged_folder = table().folder_of("2024-02-28")
    later_ts = timestamp_at(2 * DAY_SECONDS)
    updates_df = make_raw_df(
        spark,
        [
            log(host=None, received_at=later_ts),
            log(host="tied"),
            log(log_id=9, received_at=later_ts),
        ],
    )
    with stop_at(versioned, "write_folders", after=True):
        log_store.upsert(table(), updates_df)
    assert collect_sorted_tuples(table().read(), "host") == [("h1",)] * 3

    assert log_store.upsert(table(), updates_df) == ["2024-02-27", "2024-02-29"]
    assert log_store.upsert(table(), updates_df) == []
    assert table().folder_of("2024-02-28") == unchanged_folder
    assert collect_sorted_tuples(table().read(), "log_id", "host", "outcome") == [
        (1, None, "updated"),
        (2, "h1", "unchanged"),
        (3, "h1", "unchanged"),
        (9, "h1", "inserted"),
    ]


def test_compaction_merges_small_files_splits_large_files_and_is_idempotent(
    spark, table
):
    hourly_logs = [log(hour * HOUR_SECONDS) for hour in range(12)]
    logs_df = make_raw_df(spark, hourly_logs + [log(DAY_SECONDS)] * 11)
    log_store.load(table(), logs_df.coalesce(1), hourly=True)
    compaction_stats = records(log_store.compact(table(), max_rows=5), "date")
    assert [row["files_before"] for row in compaction_stats] == [12, 1]
    assert all(3 <= row["files_after"] <= 5 for row in compaction_stats)
    assert max(
        collect_sorted_tuples(
            table().read().groupBy("_metadata.file_path").count(), "count"
        )
    ) <= (5,)
    assert_same_rows(table().read().select(*logs_df.columns), logs_df)

    folders = [table().folder_of(date) for date in table().dates()]
    log_store.compact(table(), max_rows=5)
    assert [table().folder_of(date) for date in table().dates()] == folders


def test_compaction_does_not_commit_on_row_count_mismatch(spark, table, monkeypatch):
    log_store.load(
        table(),
        make_raw_df(spark, [log(hour * HOUR_SECONDS) for hour in range(3)]),
        hourly=True,
    )
    original_write = versioned.write_folders
    monkeypatch.setattr(
        versioned,
        "write_folders",
        lambda df, *args, **kwargs: original_write(df.limit(2), *args, **kwargs),
    )
    with pytest.raises(RuntimeError, match="changed the row counts"):
        log_store.compact(table())
    assert table().read().count() == 3


def test_retention_counts_expired_logs_once_across_failure_and_rerun(spark, table):
    logs = [
        log(0, level="ERROR"),
        log(1, responseTime=None),
        log(DAY_SECONDS),
        log(2 * DAY_SECONDS, responseTime=40.0),
    ]
    log_store.load(table(), make_raw_df(spark, logs))
    with stop_at(VersionedTable, "drop"):
        log_store.apply_retention(table(), table("sums"))
    assert table().read().count() == 4
    assert log_store.apply_retention(table(), table("sums")) == ["2024-02-27"]
    assert log_store.apply_retention(table(), table("sums")) == []
    totals_df = log_store.retained_metrics(table(), table("sums"))
    assert collect_sorted_tuples(
        totals_df, "kept_rows", "summary_rows", "logs", "errors", "mean_rt"
    ) == [(2, 1, 4, 1, 20.0)]


def test_update_aggregates_applies_each_batch_once(spark, table):
    refresh.update_aggregates(table(), make_raw_df(spark, [log()]), "monday")
    for _ in range(2):
        refresh.update_aggregates(
            table(), make_raw_df(spark, [log(), log(service="cart")]), "tuesday"
        )
    assert collect_sorted_tuples(
        table().read(), "service", "totalLogs", "sumResponseTime"
    ) == [("cart", 1, 10.0), ("shop", 2, 20.0)]


def test_retention_deletes_expired_partitions_written_in_same_run(
    spark, table, tmp_path
):
    store = table()
    log_store.load(
        store, make_raw_df(spark, [log(day * DAY_SECONDS) for day in range(4)])
    )
    log_store.apply_retention(store, table("sums"))
    assert {file.parent.name for file in list_data_files(tmp_path / "store")} == {
        "day=2024-02-29",
        "day=2024-03-01",
    }
    assert store.superseded() == []


def test_backfill_skips_unaffected_partitions_and_is_idempotent(spark, table, tmp_path):
    summary_path = tmp_path / "summary"
    refresh.build_daily_summary(
        table(), make_raw_df(spark, [log(0), log(DAY_SECONDS)]), str(summary_path)
    )
    unchanged_files = list_data_files(summary_path / "date=2024-02-27")
    corrupt_data_files(tmp_path / "store" / table().folder_of("2024-02-27"))
    late_df = make_raw_df(
        spark, [log(DAY_SECONDS), log(DAY_SECONDS, host="h2"), log(2 * DAY_SECONDS)]
    )
    with stop_at(refresh, "write_folders"):
        refresh.backfill_daily_summary(table(), late_df, str(summary_path), "late")
    for _ in range(2):
        refresh.backfill_daily_summary(table(), late_df, str(summary_path), "late")
    assert list_data_files(summary_path / "date=2024-02-27") == unchanged_files
    assert collect_sorted_tuples(
        refresh.read_daily_summary(spark, str(summary_path)),
        "date",
        "logs",
        "hosts",
        "rewritten",
    ) == [
        ("2024-02-27", 1, 1, False),
        ("2024-02-28", 3, 2, True),
        ("2024-02-29", 1, 1, True),
    ]


def test_rescoring_late_logs_reclassifies_subsequent_logs_and_is_idempotent(
    spark, tmp_path
):
    def make_hourly_logs(service, response_times):
        return [
            log(hour * HOUR_SECONDS, service=service, responseTime=value)
            for hour, value in enumerate(response_times)
        ]

    history = [
        *make_hourly_logs("cleared", [10.0] * 20 + [100.0]),
        *make_hourly_logs("raised", [10.0] * 9 + [100.0]),
        *make_hourly_logs("standing", [10.0] * 12 + [100.0]),
        *make_hourly_logs("new", [10.0] * 12),
    ]
    incoming_logs = [
        log(1, log_id=101, service="cleared", responseTime=500.0),
        log(1, log_id=102, service="raised"),
        log(DAY_SECONDS, log_id=103, service="new", responseTime=100.0),
    ]
    history_df = make_raw_df(spark, history)
    incoming_df = make_raw_df(spark, incoming_logs)
    refresh.AnomalyStore(spark, str(tmp_path)).build(history_df)
    with stop_at(VersionedTable, "commit"):
        refresh.AnomalyStore(spark, str(tmp_path)).rescore(incoming_df, "monday")
    store = refresh.AnomalyStore(spark, str(tmp_path))
    changes_df = store.rescore(incoming_df, "monday")
    assert collect_sorted_tuples(changes_df, "service", "verdict") == [
        (verdict, verdict) for verdict in ("cleared", "new", "raised")
    ]
    assert store.rescore(incoming_df, "monday").isEmpty()
    expected_df = score_logs(make_clean_df(spark, history + incoming_logs)).filter(
        is_anomaly()
    )
    assert collect_sorted_tuples(
        store.anomalies.read(), "log_id"
    ) == collect_sorted_tuples(expected_df, "log_id")


def test_rescoring_skips_out_of_range_partitions_and_includes_earlier_batches(
    spark, tmp_path
):
    response_times = [10.0] * 15 + [100.0] + [10.0] * 21
    history = [
        log(day * DAY_SECONDS + n, responseTime=value)
        for day in (0, 1)
        for n, value in enumerate(response_times)
    ]
    store = refresh.AnomalyStore(spark, str(tmp_path))
    store.build(make_raw_df(spark, history))
    corrupt_data_files(tmp_path / "series/date=2024-02-27")
    corrupt_data_files(tmp_path / "anomalies" / store.anomalies.folder_of("2024-02-27"))
    slow_df = make_raw_df(
        spark, [log(2 * DAY_SECONDS + 1, log_id=101, responseTime=100.0)]
    )
    assert collect_sorted_tuples(
        store.rescore(slow_df, "first"), "log_id", "verdict"
    ) == [(101, "new")]
    slower_df = make_raw_df(
        spark, [log(2 * DAY_SECONDS, log_id=102, responseTime=900.0)]
    )
    assert collect_sorted_tuples(
        store.rescore(slower_df, "second"), "log_id", "verdict"
    ) == [(101, "cleared"), (102, "new")]
