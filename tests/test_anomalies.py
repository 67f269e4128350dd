"""Test the boundary conditions of rolling anomaly detection and the reports built on it."""

import pytest
from pyspark.sql import functions as F

from logweir.operators import anomaly_reports
from logweir.operators.anomalies import RollingRule, score_logs
from tests.support.logs import timestamp_at, make_clean_df, log, make_log_series
from tests.support.results import column, records, collect_sorted_tuples

# Each case holds a series of response times and the expected values for its last log.
BOUNDARY_CASES = {
    "ten values are too few": (
        [10.0] * 9 + [100.0],
        {"z_score": 2.84605, "is_anomaly": 0},
    ),
    "eleven values suffice": (
        [10.0] * 10 + [100.0],
        {"z_score": 3.01511, "is_anomaly": 1},
    ),
    "fast is anomalous too": (
        [100.0] * 10 + [10.0],
        {"z_score": -3.01511, "is_anomaly": 1, "is_spike": 0},
    ),
    "twenty rows back count": ([220.0] + [10.0] * 20, {"mean_rt": 20.0}),
    "twenty-one rows back do not": (
        [100.0] + [0.1] * 21,
        {"std_rt": 0.0, "z_score": None, "is_anomaly": 0},
    ),
    "a single value": (
        [7.0],
        {
            "std_rt": None,
            "z_score": None,
            "prev_rt": None,
            "is_anomaly": 0,
            "is_spike": 0,
        },
    ),
    "a missing value": (
        [10.0, 20.0, None],
        {"mean_rt": 15.0, "z_score": None, "delta": None, "is_spike": 0},
    ),
    "after a missing value": (
        [10.0, None, 90.0],
        {"mean_rt": 50.0, "prev_rt": None, "is_spike": 0},
    ),
    "a rise of exactly half": ([10.0, 15.0], {"delta": 0.5, "is_spike": 0}),
    "a rise of over half": ([10.0, 15.01], {"delta": 0.501, "is_spike": 1}),
    "a rise from zero": ([0.0, 5.0], {"delta": None, "is_spike": 0}),
    "negative values": ([-10.0, -20.0], {"delta": 1.0, "is_spike": 1}),
}


@pytest.fixture(scope="module")
def last_logs(spark):
    logs = [
        record
        for name, (values, _) in BOUNDARY_CASES.items()
        for record in make_log_series(values, service=name)
    ]
    return {
        row["service"]: row
        for row in records(score_logs(make_clean_df(spark, logs)), "log_id")
    }


@pytest.mark.parametrize("case", BOUNDARY_CASES)
def test_rolling_rule_boundaries(last_logs, case):
    expected = BOUNDARY_CASES[case][1]
    assert {name: last_logs[case][name] for name in expected} == pytest.approx(
        expected, abs=1e-5
    )


def test_orders_logs_by_utc_timestamp_then_id(spark):
    logs = [
        log(responseTime=3.0, timestamp="2024-02-27T08:00:00"),
        log(responseTime=4.0, timestamp="2024-02-27 08:00:00"),
        log(responseTime=1.0, timestamp="2024-02-27T09:00:00+05:00"),
    ]
    assert column(score_logs(make_clean_df(spark, logs)), "prev_rt") == [1.0, 3.0, None]


def test_breaks_timestamp_ties_by_value_without_log_id(spark):
    scored_df = score_logs(
        make_clean_df(
            spark, [log(responseTime=value) for value in (3.0, 1.0, 2.0)]
        ).drop("log_id")
    )
    assert column(scored_df, "prev_rt", "responseTime") == [None, 1.0, 2.0]


def test_supports_custom_columns_and_rule(spark):
    logs = [
        log(-second, statusCode=code, received_at=timestamp_at(second))
        for second, code in enumerate([1, 200, 200, 250])
    ]
    rule = RollingRule(preceding=2, threshold=1.0, spike_rise=0.2)
    scored_df = score_logs(
        make_clean_df(spark, logs), "received_at", "statusCode", rule=rule
    )
    assert collect_sorted_tuples(scored_df, "log_id", "is_anomaly", "is_spike") == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 0),
        (4, 1, 1),
    ]


@pytest.mark.parametrize(
    "options",
    [{"threshold": 4.4}, {"preceding": 9}, {"preceding": -1}, {"threshold": 0}],
)
def test_rejects_rules_that_never_or_always_trigger(options):
    with pytest.raises(ValueError, match="preceding row"):
        RollingRule(**options)


def flag_slow_logs(spark, logs):
    return make_clean_df(spark, logs).withColumn(
        "is_anomaly", (F.col("responseTime") > 10).cast("int")
    )


def test_gap_of_exactly_ten_minutes_extends_episode(spark):
    slow_logs = [
        log(0, host="a"),
        log(600, host=None),
        log(1200, host="a"),
        log(1800.000001, host="b"),
    ]
    scored_df = flag_slow_logs(
        spark, [log(1500), *(record | {"responseTime": 99.0} for record in slow_logs)]
    )
    assert collect_sorted_tuples(
        anomaly_reports.merge_anomaly_episodes(scored_df),
        "started_at",
        "ended_at",
        "anomalies",
        "hosts",
    ) == [
        (timestamp_at(0), timestamp_at(1200), 3, 1),
        (timestamp_at(1800.000001), timestamp_at(1800.000001), 1, 1),
    ]


def test_error_context_includes_strictly_earlier_errors_across_chunks(
    spark, small_chunks
):
    error_logs = [log(100, level="ERROR", message=f"error {i}") for i in range(80)]
    slow_logs = [log(seconds, responseTime=99.0) for seconds in (100, 400, 400.000001)]
    scored_df = flag_slow_logs(spark, [*error_logs, *slow_logs])
    assert collect_sorted_tuples(
        anomaly_reports.add_error_context(scored_df, scored_df),
        "log_id",
        "recent_errors",
        "last_error_message",
    ) == [
        (81, 0, None),
        (82, 80, "error 79"),
        (83, 0, "error 79"),
    ]
