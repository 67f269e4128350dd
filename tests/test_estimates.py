"""Test that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.operators import sketches
from logweir.plans import estimates, inputs
from tests.support.logs import START_TIME
from tests.support.results import assert_same_rows, records


def assert_close_in_rank(row, values):
    assert row["measured"] == len(values)
    for percentile in (50, 95, 99):
        estimate = row[f"p{percentile}"]
        target_rank = percentile / 100 * len(values)
        tolerance = 0.002 * len(values) + 1
        assert estimate in values
        assert (values < estimate).sum() <= target_rank + tolerance
        assert (values <= estimate).sum() >= target_rank - tolerance


def filter_logs_for_group(logs_pdf, row):
    """Filter logs to a result row's service and date. A null grouping key matches all values."""
    for key in ("service", "date"):
        logs_pdf = logs_pdf if row[key] is None else logs_pdf[logs_pdf[key] == row[key]]
    return logs_pdf


@pytest.fixture(scope="module")
def many_logs(spark):
    """Build logs across many partitions with a cardinality that exceeds every sketch's capacity."""
    row_id = F.col("id")
    message = (
        F.when(row_id % 100 == 0, "")
        .when(row_id % 10 == 1, "often")
        .when(row_id % 250 == 2, "too rare")
    )
    return spark.range(300_000, numPartitions=12).select(
        F.lit("shop").alias("service"),
        F.lit(START_TIME).alias("timestamp"),
        row_id.cast("double").alias("responseTime"),
        (row_id % 100_000).cast("string").alias("host"),
        message.otherwise(row_id.cast("string")).alias("message"),
    )


def test_approx_latency_percentiles(spark, tables):
    logs_pdf = (
        inputs.load_clean_logs(spark, tables, fill_missing=False)
        .dropna(subset="responseTime")
        .toArrow()
        .to_pandas()
    )
    rows = records(estimates.approx_latency_percentiles(spark, tables))
    assert (
        len(rows)
        == logs_pdf.groupby(["service", "date"]).ngroups + logs_pdf["service"].nunique()
    )
    for row in rows:
        assert_close_in_rank(
            row, filter_logs_for_group(logs_pdf, row)["responseTime"].to_numpy()
        )


def test_percentiles_beyond_sketch_capacity(many_logs):
    daily, overall = records(
        sketches.estimate_percentiles(sketches.build_latency_sketches(many_logs))
    )
    assert_close_in_rank(daily, np.arange(300_000))
    assert_close_in_rank(overall, np.arange(300_000))


def test_approx_distinct_hosts(spark, tables):
    logs_pdf = (
        inputs.load_clean_logs(spark, tables)
        .dropna(subset="host")
        .toArrow()
        .to_pandas()
    )
    rows = records(estimates.approx_distinct_hosts(spark, tables))
    expected_grain_counts = {
        "service_date": logs_pdf.groupby(["service", "date"]).ngroups,
        "service": logs_pdf["service"].nunique(),
        "all": 1,
    }
    assert Counter(row["grain"] for row in rows) == expected_grain_counts
    for row in rows:
        hosts = filter_logs_for_group(logs_pdf, row)["host"]
        assert row["logs"] == len(hosts)
        assert row["hosts"] == pytest.approx(hosts.nunique(), rel=0.05, abs=2)


def test_distinct_hosts_beyond_sketch_capacity(many_logs):
    rows = records(
        sketches.estimate_distinct_hosts(sketches.build_host_sketches(many_logs))
    )
    assert [row["hosts"] for row in rows] == pytest.approx([100_000] * 3, rel=0.05)


def assert_frequent_messages(result_df, logs_df):
    exact_counts = Counter(
        logs_df.dropna(subset="message")
        .select("message")
        .toArrow()["message"]
        .to_pylist()
    )
    total = exact_counts.total()
    rows_by_message = {row["message"]: row for row in records(result_df)}
    assert rows_by_message.keys() >= {
        message for message, count in exact_counts.items() if count >= 0.01 * total
    }
    for message, row in rows_by_message.items():
        assert exact_counts[message] >= 0.005 * total
        assert abs(row["logs"] - exact_counts[message]) <= 0.002 * total
        assert row["total_logs"] == total


def test_approx_frequent_messages(spark, tables):
    assert_frequent_messages(
        estimates.approx_frequent_messages(spark, tables),
        inputs.load_raw_logs(spark, tables),
    )


def test_frequent_messages_with_high_cardinality(many_logs):
    assert_frequent_messages(sketches.find_frequent_messages(many_logs), many_logs)


def test_sample_keeps_all_errors_and_ten_percent_of_non_errors_per_service(
    spark, tables
):
    logs_df = inputs.load_raw_logs(spark, tables).drop("received_at")
    sample_df = estimates.error_keeping_sample(spark, tables)
    assert_same_rows(
        sample_df.where("weight = 1").drop("weight"), logs_df.where("level = 'ERROR'")
    )
    assert sample_df.drop("weight").exceptAll(logs_df).isEmpty()
    sampled_counts = dict(
        sample_df.where("weight = 10").groupBy("service").count().collect()
    )
    for service, non_error_count in (
        logs_df.where("level IS DISTINCT FROM 'ERROR'")
        .groupBy("service")
        .count()
        .collect()
    ):
        assert abs(
            sampled_counts.get(service, 0) - non_error_count / 10
        ) <= 2 + 2 * math.sqrt(non_error_count)
    assert_same_rows(sketches.downsample_non_errors(logs_df.repartition(5)), sample_df)


def test_message_sketch_size_is_independent_of_message_length(spark):
    def get_sketch_size_bytes(message_length: int) -> int:
        logs_df = spark.range(300, numPartitions=1).selectExpr(
            f"rpad(string(id), {message_length}, 'x') AS message"
        )
        return (
            sketches.build_message_sketches(logs_df, 4000)
            .select(F.octet_length("sketch.sketch"))
            .first()[0]
        )

    assert get_sketch_size_bytes(20_000) == get_sketch_size_bytes(20)
