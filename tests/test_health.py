"""Tests for error streaks, concurrency, log gaps, clock skew and dependencies on handcrafted rows."""

import random

import pytest

from logweir.operators import arrivals, traffic
from logweir.operators.dependencies import correlate_overlapping_series
from logweir.operators.graph import connected_components
from logweir.operators.reliability import compare_hosts_to_peers
from logweir.operators.streaks import find_error_streaks
from logweir.session import create_local_df
from tests.support.logs import (
    DAY_SECONDS,
    timestamp_at,
    make_clean_df,
    log,
    make_raw_df,
)
from tests.support.results import assert_same_rows, records, collect_sorted_tuples


def test_error_streak_is_merged_across_chunks(spark, small_chunks):
    levels = "EE." + "E" * 72 + "." + "." * 22 + "EEE" + "." + "EEEE"
    logs = [
        log(second, level="ERROR" if level == "E" else None)
        for second, level in enumerate(levels)
    ]
    assert collect_sorted_tuples(
        find_error_streaks(make_clean_df(spark, logs)),
        "first_log_id",
        "errors",
        "ended_at",
        "recovered_at",
    ) == [
        (4, 72, timestamp_at(74), timestamp_at(75)),
        (99, 3, timestamp_at(100), timestamp_at(101)),
        (103, 4, timestamp_at(105), None),
    ]


def test_back_to_back_requests_do_not_overlap(spark, small_chunks):
    logs = [log(end, responseTime=1000.0) for end in (10, 11, 12) for _ in range(40)]
    ignored_logs = [log(10, responseTime=value) for value in (None, 0.0, -5.0, 1e9)]
    peak_df = traffic.compute_peak_concurrency(
        make_clean_df(spark, logs + ignored_logs)
    )
    assert collect_sorted_tuples(peak_df, "requests", "peak_in_flight", "peak_at") == [
        (120, 40, timestamp_at(9))
    ]


def test_gap_of_exactly_30_minutes_is_not_reported(spark):
    gaps_df = traffic.find_log_gaps(
        make_clean_df(spark, [log(0), log(1800), log(3600.5), log(3600.5)])
    )
    assert collect_sorted_tuples(
        gaps_df, "last_seen", "next_seen", "silent_seconds"
    ) == [(timestamp_at(1800), timestamp_at(3600.5), 1800.5)]


def test_empty_hour_is_traffic_drop_if_another_service_has_logs(spark):
    logs = [
        *(log(day * DAY_SECONDS) for day in range(3)),
        log(3 * DAY_SECONDS, service="other"),
    ]
    result_df = traffic.detect_drops_and_surges(make_clean_df(spark, logs))
    assert collect_sorted_tuples(
        result_df, "service", "hour_start", "logs", "kind"
    ) == [("shop", timestamp_at(3 * DAY_SECONDS), 0, "drop")]


def test_flags_failing_host_but_not_host_without_peers(spark):
    logs = (
        [log(host="bad", level="ERROR")] * 10
        + [log(host="good")] * 19
        + [log(host="good", level="ERROR")]
    )
    comparison_df = compare_hosts_to_peers(
        make_raw_df(spark, [*logs, log(service="solo", host="lone")])
    )
    assert collect_sorted_tuples(
        comparison_df, "host", "peer_error_share", "failing"
    ) == [
        ("bad", 0.05, True),
        ("good", 1.0, False),
        ("lone", None, False),
    ]


def test_clock_skew_is_audited_and_excluded_from_arrival_delays(spark):
    delays = {"prompt": 60, "slow": 3600, "ahead": -61, "behind": 8 * DAY_SECONDS}
    clean_df = make_clean_df(
        spark,
        [
            log(host=host, received_at=timestamp_at(delay))
            for host, delay in delays.items()
        ],
    )
    profile = collect_sorted_tuples(
        arrivals.profile_arrival_delays(clean_df),
        "wrong_clock_logs",
        "within_1m",
        "within_1h",
        "max_delay_seconds",
    )
    assert profile == [(2, 0.5, 1.0, 3600.0)]
    audit = collect_sorted_tuples(
        arrivals.audit_clock_skew(clean_df), "host", "ahead_logs", "behind_logs"
    )
    assert audit == [("ahead", 1, 0), ("behind", 0, 1)]


def test_series_pairs_are_correlated_once_regardless_of_block_size(spark):
    values = {
        "rising": [1, 2, 3, 4],
        "falling": [8, 6, 4, 2],
        "flat": [0.1] * 4,
        "short": [1, 2],
        "zigzag": [1, 3, 1],
    }
    rows = [
        (name, hour, float(value))
        for name, points in values.items()
        for hour, value in enumerate(points)
    ]
    series_df = create_local_df(
        spark, rows, "service string, hour bigint, value double"
    )
    pairs_df = correlate_overlapping_series(series_df, min_hours=3)
    assert {
        (row["service_a"], row["service_b"]): row["correlation"]
        for row in records(pairs_df)
    } == pytest.approx(
        {
            ("falling", "flat"): None,
            ("falling", "rising"): -1.0,
            ("falling", "zigzag"): 0.0,
            ("flat", "rising"): None,
            ("flat", "zigzag"): None,
            ("rising", "zigzag"): 0.0,
        }
    )
    assert_same_rows(
        correlate_overlapping_series(series_df, min_hours=3, block_services=1), pairs_df
    )


def test_long_chain_is_one_connected_component(spark):
    chain = random.Random(4).sample(range(1, 61), 60)
    nodes_df = create_local_df(
        spark, [(node,) for node in (*chain, 0, 70, 71)], "node int"
    )
    edges_df = create_local_df(
        spark, [*zip(chain, chain[1:], strict=False), (71, 70)], "a int, b int"
    )
    actual = {
        row["node"]: (row["component"], row["degree"])
        for row in records(connected_components(nodes_df, edges_df))
    }
    endpoints = {chain[0]: (1, 1), chain[-1]: (1, 1)}
    assert actual == dict.fromkeys(chain, (1, 2)) | endpoints | {
        0: (0, 0),
        70: (70, 1),
        71: (70, 1),
    }


def test_peer_mean_keeps_precision_with_extreme_response_time(spark):
    logs = [
        log(host=host, responseTime=value)
        for host, value in {"a": 1e18, "b": 10.5, "c": 20.5}.items()
    ]
    comparison_df = compare_hosts_to_peers(
        make_raw_df(spark, [*logs, log(service="alone", host="d")])
    )
    assert collect_sorted_tuples(comparison_df, "host", "peer_mean_rt") == [
        ("a", 15.5),
        ("b", 5e17),
        ("c", 5e17),
        ("d", None),
    ]
