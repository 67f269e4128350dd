"""Tests for column expressions: timestamps, numbers, statistical moments and text."""

import statistics
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from logweir.functions import clock, text
from logweir.functions.moments import merge_moments, moments
from logweir.functions.numbers import (
    fingerprint,
    log_bin,
    logistic,
    logit,
    round_two_decimals,
)
from logweir.session import create_local_df, settings
from tests.support.results import column

VALID_TIMESTAMPS = {
    "2024-02-27T15:04:01.117842": datetime(2024, 2, 27, 15, 4, 1, 117842, UTC),
    "2024-02-29 00:00:00": datetime(2024, 2, 29, tzinfo=UTC),
    "2024-02-27T15:04:01.5Z": datetime(2024, 2, 27, 15, 4, 1, 500000, UTC),
    "2024-02-27T15:04:01.9999999": datetime(2024, 2, 27, 15, 4, 1, 999999, UTC),
    "2024-02-27T01:00:00+05:30": datetime(2024, 2, 26, 19, 30, tzinfo=UTC),
    "2024-02-27T23:00:00-08:00": datetime(2024, 2, 28, 7, tzinfo=UTC),
    # This hour does not exist in New York because of the DST transition.
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "1709046241",
    "27.02.2024 15:04:01",
    "2024-02-27",
    "2024-02-27T15:04",
    "2024-2-27T15:04:01",
    "2023-02-29T15:04:01",
    "2024-02-27T24:00:00",
    "2024-02-27T15:04:60",
    "2024-02-27T15:04:01.",
    "2024-02-27T15:04:01 UTC",
    "2024-02-27T15:04:01+0530",
    " 2024-02-27T15:04:01",
    "2024-02-27T15:04:01\n",
]


def evaluate_expression(spark, expression, values, value_type="string"):
    """Evaluate the expression for each value of column ``x`` and return the results in input order."""
    df = create_local_df(spark, enumerate(values), f"place int, x {value_type}")
    return column(df.withColumn("result", expression), "result", "place")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_timestamp_accepts_only_iso_and_defaults_to_utc(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed = evaluate_expression(
            spark, clock.parse_timestamp("x"), [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
        )
    assert parsed == [*VALID_TIMESTAMPS.values(), *[None] * len(INVALID_TIMESTAMPS)]


def test_date_and_hour_handles_pre_epoch_timestamps(spark, unusual_session):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    assert evaluate_expression(
        spark, F.struct(*clock.date_and_hour("x")), timestamps, "timestamp"
    ) == [
        {"date": "1969-12-31", "hour": 23},
        {"date": "1970-01-01", "hour": 0},
    ]


def test_rounds_half_up_despite_float_error(spark):
    values = [2.675, 0.12499999999999999, 0.124999, None]
    assert evaluate_expression(
        spark, round_two_decimals(F.col("x")), values, "double"
    ) == [2.68, 0.13, 0.12, None]


def test_log_odds_are_finite_and_invertible(spark):
    probs = [0.0, 0.2, 1.0]
    assert evaluate_expression(
        spark, logistic(logit(F.col("x"))), probs, "double"
    ) == pytest.approx(probs, abs=1e-8)


def test_log_bins_are_monotonic(spark):
    bins = evaluate_expression(
        spark,
        log_bin(F.col("x"), 4),
        [-1e300, -5.0, -0.01, 0.0, 0.01, 5.0, 1e300],
        "double",
    )
    assert bins == sorted(bins)


def test_fingerprint_depends_on_null_position(spark):
    value = F.col("x")
    null = F.lit(None).cast("string")
    assert evaluate_expression(
        spark, fingerprint(value, null) == fingerprint(null, value), ["a"]
    ) == [False]


@pytest.mark.parametrize(
    "values",
    [[0.1] * 10, [1e9 + i / 4 for i in range(10)]],
    ids=["equal", "close and large"],
)
def test_merge_moments_is_numerically_stable(spark, values):
    df = create_local_df(
        spark,
        [(i % 3, value) for i, value in enumerate(values)] + [(9, None)],
        "part int, x double",
    )
    partials_df = (
        df.groupBy("part")
        .agg(moments("x").alias("one"))
        .agg(F.collect_list("one").alias("parts"))
    )
    merged = partials_df.select(merge_moments("parts")).first()[0]
    assert merged.n == len(values)
    assert merged.mean == pytest.approx(statistics.mean(values), rel=1e-15)
    assert merged.squares == pytest.approx(
        statistics.pvariance(values) * len(values), rel=1e-6, abs=0
    )


def test_message_template_masks_ascii_tokens_with_digits_in_first_line(spark):
    messages = [
        "GET /v2/a/17 ref 0a9f",
        "failed 3 times\n  at line 7",
        "Größe9 ٣ x_1",
        "",
        None,
    ]
    expected = ["GET /#/a/# ref #", "failed # times", "Größ# ٣ x_#", "", None]
    assert (
        evaluate_expression(spark, text.message_template(F.col("x")), messages)
        == expected
    )


def test_contains_phrase_matches_literally_at_end_of_long_message(spark):
    messages = ["a" * 200_000 + "Timed Out (x)", "timed out x", "tımed out (x)", None]
    assert evaluate_expression(
        spark, text.contains_phrase(F.col("x"), "timed out (x)"), messages
    ) == [True, False, False, None]


def test_http_route_masks_ids_and_preserves_api_version(spark):
    messages = [
        "GET /v2/orders/17 answered",
        "PUT /v2x/a1/items?page=2",
        "GETTING /v2",
        "not GET /v2",
    ]
    request = F.concat_ws(
        " ", text.http_method(F.col("x")), text.http_route(F.col("x"))
    )
    assert evaluate_expression(spark, request, messages) == [
        "GET /v2/orders/{id}",
        "PUT /{id}/{id}/items",
        " ",
        " ",
    ]


def test_trace_frames_are_distinct_and_in_order(spark):
    messages = [
        "failed\n  in load, line 7\r\n\n\tin parse\n  in load, line 9",
        "no trace",
    ]
    assert evaluate_expression(spark, text.trace_frames(F.col("x")), messages) == [
        ["in load, line #", "in parse"],
        None,
    ]
