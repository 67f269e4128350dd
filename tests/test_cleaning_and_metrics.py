"""Test cleaning rules, service metrics and status labels on handwritten rows."""

from logweir.operators import metrics
from logweir.operators.cleaning import clean_logs
from logweir.operators.status import label_status
from tests.support.logs import (
    DAY_SECONDS,
    timestamp_at,
    make_clean_df,
    log,
    make_raw_df,
)
from tests.support.results import (
    assert_same_rows,
    column,
    records,
    collect_sorted_tuples,
)


def test_drops_only_records_with_null_service_or_invalid_timestamp(spark):
    logs = [
        log(),
        log(service=None),
        log(timestamp=None),
        log(timestamp="noon"),
        log(service="", level=None),
    ]
    assert column(clean_logs(make_raw_df(spark, logs)), "log_id") == [1, 5]


def test_parses_timestamp_and_derives_utc_date_and_hour(spark):
    clean_df = clean_logs(
        make_raw_df(spark, [log(timestamp="2024-02-28T01:00:00+02:00")])
    )
    assert collect_sorted_tuples(clean_df, "timestamp", "date", "hour") == [
        (timestamp_at(23 * 3600), "2024-02-27", 23)
    ]


def test_fills_numeric_nulls_with_zero_unless_disabled(spark):
    raw_df = make_raw_df(
        spark,
        [
            log(responseTime=None, statusCode=None),
            log(responseTime=-1.5, statusCode=-1),
        ],
    )
    assert collect_sorted_tuples(clean_logs(raw_df), "responseTime", "statusCode") == [
        (-1.5, -1),
        (0.0, 0),
    ]
    assert collect_sorted_tuples(
        clean_logs(raw_df, fill_missing=False), "responseTime", "statusCode"
    ) == [(-1.5, -1), (None, None)]


def test_environments_outside_the_allow_list_become_unknown(spark):
    raw_df = make_raw_df(
        spark, [log(env=env) for env in ("prod", "dev", "staging", "PROD", None)]
    )
    assert column(clean_logs(raw_df), "env") == [
        "prod",
        "dev",
        "unknown",
        "unknown",
        "unknown",
    ]
    assert column(clean_logs(raw_df, ["staging"]), "env") == [
        "unknown",
        "unknown",
        "staging",
        "unknown",
        "unknown",
    ]


def test_error_count_uses_exact_level_and_average_ignores_nulls(spark):
    logs = [
        log(level="ERROR", responseTime=1.0),
        log(level="error", responseTime=2.01, statusCode=500),
        log(level=None, responseTime=None),
    ]
    assert records(metrics.service_metrics(make_raw_df(spark, logs), ["service"])) == [
        {
            "service": "shop",
            "totalLogs": 3,
            "avgResponseTime": 1.51,
            "errorCount": 1,
            "errorRate": 33.33,
        }
    ]


def test_sorts_by_error_rate_descending(spark):
    logs = [
        log(service="a"),
        log(service="b", level="ERROR"),
        log(service="c", level="ERROR"),
        log(service="b"),
    ]
    ranked_df = metrics.worst_first(metrics.service_metrics(make_raw_df(spark, logs)))
    assert [row.service for row in ranked_df.collect()] == ["c", "b", "a"]


def test_merged_batch_totals_match_full_aggregation(spark):
    first_batch = [log(responseTime=None), log(env=None)]
    second_batch = [log(level="ERROR"), log(env="dev"), log(env=None)]
    batch_totals_df = metrics.aggregate_totals(
        make_raw_df(spark, first_batch)
    ).unionByName(metrics.aggregate_totals(make_raw_df(spark, second_batch)))
    assert_same_rows(
        metrics.merge_totals(batch_totals_df),
        metrics.aggregate_totals(make_raw_df(spark, first_batch + second_batch)),
    )


def test_day_over_day_ratio_is_null_when_previous_day_is_missing(spark):
    logs = [log(0), log(DAY_SECONDS), log(DAY_SECONDS + 1), log(3 * DAY_SECONDS)]
    assert column(
        metrics.compare_day_over_day(make_clean_df(spark, logs)), "logs_ratio", "date"
    ) == [None, 2.0, None]


def test_labels_common_status_codes_with_default_lookup(spark):
    raw_df = make_raw_df(
        spark, [log(statusCode=code) for code in (200, 401, 503, None)]
    )
    assert column(label_status(raw_df), "statusLabel") == ["ok", "auth_error"]
    assert column(label_status(raw_df, how="left", broadcast=False), "statusLabel") == [
        "ok",
        "auth_error",
        None,
        None,
    ]
