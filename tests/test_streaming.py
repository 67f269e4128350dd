"""Tests for streaming jobs: micro-batch boundaries, late data and failure recovery."""

from pyspark.sql import functions as F

from logweir.schema import COLLECTED_SCHEMA
from logweir.sources.json_lines import stream_lines_with_file_name
from logweir.streaming import counts, detection, ingest
from logweir.streaming.replay import replay
from logweir.streaming.sinks import BatchTable, start
from tests.support.faults import corrupt_data_files, stop_at
from tests.support.logs import (
    DAY_SECONDS,
    timestamp_at,
    log,
    make_raw_df,
    make_log_series,
    write_log_file,
)
from tests.support.results import column, collect_sorted_tuples


class MicroBatchFeeder:
    """Feeds logs to a streaming job one micro-batch at a time, restarting the job for each batch."""

    def __init__(self, spark, tmp_path, job):
        self.spark, self.job = spark, job
        self.inbox = str(tmp_path / "inbox")
        self.folder = str(tmp_path / "job")
        self.delivered = 0

    def deliver(self, logs):
        batch_df = make_raw_df(self.spark, logs).withColumn(
            "log_id", F.col("log_id") + self.delivered
        )
        batch_df.coalesce(1).write.mode("append").parquet(self.inbox)
        self.delivered += len(logs)

    def start(self, **options):
        return self.job(
            self.spark.readStream.schema(COLLECTED_SCHEMA).parquet(self.inbox),
            self.folder,
            **options,
        )

    def batch(self, logs):
        self.deliver(logs)
        self.start().awaitTermination()

    def interrupted_batch(self, logs):
        """Run a batch three times: fail before its first commit, fail after that commit, then succeed."""
        self.deliver(logs)
        for fail_after_commit in (False, True):
            with stop_at(BatchTable, "commit", after=fail_after_commit):
                self.start().awaitTermination()
        self.start().awaitTermination()


def test_lines_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    # The malformed line is synthetic test data.
    for file_name, lines in {
        "a.json": [log(0), "{broken"],
        "a.json.tmp": [log(1)],
        "b.json": [log(2)],
    }.items():
        write_log_file(tmp_path / "inbox" / file_name, lines)
        ingest.ingest_clean(
            stream_lines_with_file_name(spark, f"{tmp_path}/inbox"), f"{tmp_path}/job"
        ).awaitTermination()
    ingested_df = ingest.read_clean_logs(spark, f"{tmp_path}/job")
    assert collect_sorted_tuples(ingested_df, "file_name", "timestamp") == [
        ("a.json", timestamp_at(0)),
        ("b.json", timestamp_at(2)),
    ]


def test_duplicate_extends_state_ttl_and_expired_state_is_evicted(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, ingest.suppress_resends)
    feeder.batch([log(host=None), log(host=None), log(host="other")])
    feeder.interrupted_batch([log(host=None, received_at=timestamp_at(3600))])
    feeder.batch(
        [
            log(host=None, received_at=timestamp_at(seconds))
            for seconds in (7200, 10_801)
        ]
    )
    assert column(ingest.read_deduplicated_logs(spark, feeder.folder), "log_id") == [
        1,
        3,
        6,
    ]
    assert collect_sorted_tuples(
        BatchTable(spark, f"{feeder.folder}/recent").read(), "received_at"
    ) == [(timestamp_at(10_801),)]


def test_metrics_update_after_each_batch_without_double_counting_retries(
    spark, tmp_path
):
    feeder = MicroBatchFeeder(spark, tmp_path, counts.track_metrics)
    feeder.batch([log(), log(service="cart")])
    feeder.interrupted_batch([log(level="ERROR")])
    assert collect_sorted_tuples(
        counts.read_metrics(spark, feeder.folder), "totalLogs", "errorRate"
    ) == [(1, 0.0), (2, 50.0)]
    feeder.batch([log(-DAY_SECONDS)] * 2)
    assert collect_sorted_tuples(
        counts.read_metrics(spark, feeder.folder), "totalLogs", "errorRate"
    ) == [(1, 0.0), (4, 25.0)]
    assert len(list((tmp_path / "job/checkpoint/state/0").glob("[0-9]*"))) == 4


def test_late_rows_trigger_and_retract_alerts(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, counts.alert_on_error_rate)
    feeder.batch([log(level="ERROR")] * 2 + [log()] * 9 + [log(3 * DAY_SECONDS)])
    assert counts.read_alerts(spark, feeder.folder).isEmpty()
    feeder.interrupted_batch([log(level="ERROR")])
    assert collect_sorted_tuples(
        counts.read_alerts(spark, feeder.folder), "period_start", "error_pct"
    ) == [(timestamp_at(-300), 25), (timestamp_at(0), 25)]
    feeder.batch([log(-1)])
    assert collect_sorted_tuples(
        counts.read_alerts(spark, feeder.folder), "period_start"
    ) == [(timestamp_at(0),)]


def test_logs_over_ten_minutes_late_are_counted_and_stored_separately(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, counts.count_statuses)
    feeder.batch(
        [log(received_at=timestamp_at(600)), log(received_at=timestamp_at(-50))]
    )
    feeder.interrupted_batch([log(received_at=timestamp_at(601)), log(statusCode=None)])
    status_counts = collect_sorted_tuples(
        counts.read_status_counts(spark, feeder.folder),
        "statusLabel",
        "on_time_logs",
        "late_logs",
    )
    assert status_counts == [("ok", 2, 1), (None, 1, 0)]
    assert column(counts.read_late_logs(spark, feeder.folder), "log_id") == [3]


def test_rolling_window_state_persists_across_batches_and_failures(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, detection.flag_arrivals)
    logs = make_log_series([10.0] * 30 + [100.0, 10.0, 16.0])
    feeder.batch(logs[:30])
    feeder.interrupted_batch(logs[30:32])
    feeder.batch(logs[32:])
    assert collect_sorted_tuples(
        detection.read_flagged_logs(spark, feeder.folder), "log_id", "is_anomaly"
    ) == [(31, 1), (33, 0)]
    assert BatchTable(spark, f"{feeder.folder}/recent").read().count() == 20


def test_late_error_merges_two_bursts_across_midnight(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, detection.track_bursts)
    feeder.batch([log(seconds, level="ERROR") for seconds in (-400, -200, 400, 701)])
    assert collect_sorted_tuples(
        detection.read_bursts(spark, feeder.folder), "started_at", "errors"
    ) == [(timestamp_at(-400), 2)]
    feeder.interrupted_batch([log(100, level="ERROR")])
    bursts = collect_sorted_tuples(
        detection.read_bursts(spark, feeder.folder), "started_at", "ended_at", "errors"
    )
    assert bursts == [(timestamp_at(-400), timestamp_at(400), 4)]


def test_burst_tracking_skips_unaffected_date_partitions(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, detection.track_bursts)
    feeder.batch(
        [
            log(seconds, level="ERROR")
            for seconds in (-3 * DAY_SECONDS, -200, 0, 200, 400)
        ]
    )
    corrupt_data_files(
        tmp_path
        / "job/bursts"
        / BatchTable(spark, f"{feeder.folder}/bursts").folder_of("2024-02-24")
    )
    feeder.batch([log(700, level="ERROR")])
    bursts_df = BatchTable(spark, f"{feeder.folder}/bursts").read(
        ["2024-02-26", "2024-02-27"]
    )
    assert collect_sorted_tuples(bursts_df, "started_at", "ended_at", "errors") == [
        (timestamp_at(-200), timestamp_at(700), 5)
    ]


def test_long_running_query_cleans_up_superseded_versions(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, counts.count_statuses)
    feeder.deliver([log()])
    query = feeder.start(every="100 milliseconds")
    try:
        for _ in range(3):
            query.processAllAvailable()
            feeder.deliver([log()])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        counts.read_status_counts(spark, feeder.folder), "on_time_logs"
    ) == [(4,)]
    assert len(BatchTable(spark, f"{feeder.folder}/counts").superseded()) == 1


def test_replay_batches_all_rows_in_arrival_order(spark, tmp_path):
    batches = []

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(column(batch_df, "id", "id"))
        )
        return start(writer, str(tmp_path), None)

    replay(spark.range(9).repartition(2), F.col("id"), start_query)
    assert batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]
