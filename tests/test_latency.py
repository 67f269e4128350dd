"""Test the distributed latency statistics against brute-force reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.operators import latency
from logweir.operators.change_points import find_stable_periods
from logweir.operators.clipping import sigma_clip
from logweir.operators.quantiles import nearest_rank, compute_order_statistics
from logweir.operators.smoothing import add_ewma
from logweir.operators.trailing import detect_trailing_anomalies
from logweir.plans import inputs
from logweir.plans import latency as queries
from logweir.session import create_local_df, settings
from tests.support.logs import (
    DAY_SECONDS,
    HOUR_SECONDS,
    timestamp_at,
    make_clean_df,
    log,
    make_log_series,
)
from tests.support.results import column, records, collect_sorted_tuples


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_order_statistics_are_exact_when_large_bins_are_subdivided(spark):
    rng = random.Random(2)
    groups = {
        "narrow": [1000 + rng.random() * 1e-3 for _ in range(500)] + [1001.0],
        "ties": [5.0] * 400 + [rng.gauss(0, 1e6) for _ in range(99)],
        None: [-2.0],
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = create_local_df(spark, pairs, "k string, x double")
    percentiles = (1, 50, 99, 100)
    result_df = compute_order_statistics(
        df,
        ["k"],
        F.col("x"),
        {f"p{p}": nearest_rank(p) for p in percentiles},
        max_sorted=3,
    )
    assert {
        row["k"]: [row[f"p{p}"] for p in percentiles] for row in records(result_df)
    } == {
        key: [sorted(values)[math.ceil(p * len(values) / 100) - 1] for p in percentiles]
        for key, values in groups.items()
    }


def test_slowest_requests_prefilter_keeps_ties_at_threshold(spark):
    logs = make_log_series([float(i % 4) for i in range(2000)])
    assert column(
        latency.get_slowest_requests(make_clean_df(spark, logs), top=3),
        "log_id",
        "position",
    ) == [4, 8, 12]


def test_apdex_counts_errors_as_frustrated_and_tolerated_requests_as_half(spark):
    logs = [
        *make_log_series([500.0, 500.01, 2000.0, 2000.01, None]),
        log(level="ERROR"),
    ]
    assert collect_sorted_tuples(
        latency.compute_apdex(make_clean_df(spark, logs)),
        "requests",
        "satisfied",
        "tolerated",
        "apdex",
    ) == [(5, 1, 2, 0.4)]


def test_drift_is_zero_for_identical_distributions_and_large_after_shift(spark):
    baseline = [20.0, 40.0, 80.0] * 20
    before_df = make_clean_df(
        spark,
        make_log_series(baseline, service="same")
        + make_log_series(baseline, service="slower"),
    )
    after_df = make_clean_df(
        spark,
        make_log_series(baseline, service="same")
        + make_log_series([x * 10 for x in baseline], service="slower"),
    )
    same, slower = collect_sorted_tuples(
        latency.compute_distribution_drift(before_df, after_df),
        "service",
        "psi",
        "max_gap",
    )
    assert same == ("same", 0.0, 0.0)
    assert slower[1] > 0.25 and slower[2] == 1.0


def reference_sigma_clip(values):
    """Iteratively remove values beyond three standard deviations and return summary statistics."""
    inliers, iterations = np.array(values), 0
    while (
        inliers.min() < inliers.max()
        and (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
    stats = {"mean_rt": inliers.mean(), "std_rt": stddev, "max_rt": inliers.max()}
    return {"measured": len(values), "kept": len(inliers), "rounds": iterations} | stats


def assert_clipping_matches_reference(result_df, measured_df):
    groups = group_rows(records(measured_df), "service", "env")
    actual = {(row.pop("service"), row.pop("env")): row for row in records(result_df)}
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        for name, value in reference_sigma_clip(
            [row["responseTime"] for row in rows]
        ).items():
            assert actual[key][name] == (
                None if value is None else pytest.approx(value, rel=1e-9)
            ), (key, name)


def test_sigma_clipped_baseline(spark, tables):
    assert_clipping_matches_reference(
        queries.sigma_clipped_baseline(spark, tables),
        inputs.load_measured_logs(spark, tables),
    )


def test_sigma_clip_handles_constant_single_row_and_heavy_tailed_groups(spark):
    rng = random.Random(3)
    groups = {
        "flat": [0.1] * 30,
        "single": [4.0],
        "flat but for one": [0.1] * 30 + [1e9],
        "both tails": [
            rng.choice([-1, 1]) * rng.paretovariate(0.5) for _ in range(3000)
        ],
        "doubling": [2.0**power for power in range(100)],
        "narrow": [1e6 + rng.paretovariate(1) for _ in range(500)],
    }
    measured_df = make_clean_df(
        spark,
        [
            row
            for name, values in groups.items()
            for row in make_log_series(values, service=name)
        ],
    )
    assert_clipping_matches_reference(sigma_clip(measured_df), measured_df)


def reference_ewma(values, alpha=0.1):
    return list(
        accumulate(
            values, lambda previous, value: alpha * value + (1 - alpha) * previous
        )
    )


def test_smoothed_latency(spark, tables):
    rows = records(queries.smoothed_latency(spark, tables), "timestamp", "log_id")
    assert (
        len(rows)
        == inputs.load_clean_logs(spark, tables, fill_missing=False)
        .dropna(subset="responseTime")
        .count()
    )
    for group in group_rows(rows, "service", "env").values():
        expected = reference_ewma(row["responseTime"] for row in group)
        assert [row["smoothed_rt"] for row in group] == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize("alpha", [0.001, 0.5, 1.0])
def test_ewma_preserves_state_across_chunks_and_arrow_batches(
    spark, small_chunks, alpha
):
    values = [1000.0, *(float(i % 7) for i in range(120))]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = column(
            add_ewma(make_clean_df(spark, make_log_series(values)), alpha),
            "smoothed_rt",
        )
    assert actual == pytest.approx(reference_ewma(values, alpha), rel=1e-9, abs=1e-9)


def brute_force_binary_segmentation(points):
    """Run binary segmentation by evaluating every candidate split point."""

    def sse(segment):
        return np.var(segment) * len(segment)

    gains = {
        split: sse(points) - sse(points[:split]) - sse(points[split:])
        for split in range(6, len(points) - 5)
    }
    best_split = max(gains, key=gains.get, default=None)
    return (
        [points]
        if best_split is None or gains[best_split] <= 3
        else brute_force_binary_segmentation(points[:best_split])
        + brute_force_binary_segmentation(points[best_split:])
    )


def test_latency_change_points(spark, tables):
    logs = records(
        inputs.load_production_logs(spark, tables).filter("responseTime > 0"),
        "timestamp",
    )
    actual = group_rows(
        records(queries.latency_change_points(spark, tables), "first_hour"), "service"
    )
    assert actual.keys() == group_rows(logs, "service").keys()
    assert any(len(periods) > 1 for periods in actual.values())
    for service, rows in group_rows(logs, "service").items():
        hourly_groups = group_rows(rows, "date", "hour").values()
        expected = brute_force_binary_segmentation(
            [
                np.log([row["responseTime"] for row in group]).mean()
                for group in hourly_groups
            ]
        )
        assert [period["hours"] for period in actual[service]] == [
            len(segment) for segment in expected
        ]
        geometric_means = [np.exp(np.mean(segment)) for segment in expected]
        assert [period["typical_rt"] for period in actual[service]] == pytest.approx(
            geometric_means
        )


def test_stable_periods_split_at_sustained_level_shift(spark):
    logs = [
        log(hour * HOUR_SECONDS, responseTime=10.0 if hour < 8 else 100.0)
        for hour in range(20)
    ]
    assert collect_sorted_tuples(
        find_stable_periods(make_clean_df(spark, logs)), "first_hour", "last_hour"
    ) == [
        (timestamp_at(0), timestamp_at(7 * HOUR_SECONDS)),
        (timestamp_at(8 * HOUR_SECONDS), timestamp_at(19 * HOUR_SECONDS)),
    ]


def test_trailing_baseline_window_includes_start_and_excludes_end(spark, small_chunks):
    baseline = [5000.0 + i % 2 / 100 for i in range(60)]
    noon = 12 * HOUR_SECONDS
    logs = [
        log(noon - 0.000001, responseTime=1e15),
        *(log(noon, responseTime=value) for value in baseline),
        *[log(noon + DAY_SECONDS, responseTime=5001.0)] * 60,
    ]
    actual = records(detect_trailing_anomalies(make_clean_df(spark, logs)))
    assert [row["baseline_logs"] for row in actual] == [60] * 60
    assert [row["std_rt"] for row in actual] == pytest.approx(
        [statistics.stdev(baseline)] * 60, rel=1e-6
    )


def test_zero_variance_trailing_baseline_flags_no_anomalies(spark, small_chunks):
    logs = [
        log(DAY_SECONDS + 60 * minute, responseTime=0.1) for minute in range(-45, 70)
    ]
    assert detect_trailing_anomalies(
        make_clean_df(spark, [*logs, log(DAY_SECONDS + 7200, responseTime=9.0)])
    ).isEmpty()
