"""Tests for lookup joins with skewed or null join keys."""

import pytest
from pyspark.sql import functions as F

from logweir.operators import joins
from logweir.operators.layout import count_rows_per_partition
from logweir.session import settings
from tests.support.results import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    row_id = F.col("id")
    return spark.range(6000).withColumn(
        "key", F.when(row_id % 3 == 0, 8).when(row_id % 3 == 1, row_id)
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 6000, 2).selectExpr("id AS key", "string(id) AS text")


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_join_lookup_matches_left_join_for_any_lookup_size(
    rows, lookup, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    assert_same_rows(
        joins.join_lookup(rows, lookup, "key", rows_per_salt=20),
        rows.join(lookup, "key", "left"),
    )
    assert joins.join_lookup(rows.filter("id < 0"), lookup, "key").isEmpty()


def test_hot_and_null_keys_are_salted_when_lookup_is_too_large_to_broadcast(
    spark, rows, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        partition_sizes = collect_sorted_tuples(
            count_rows_per_partition(
                joins.join_lookup(rows, lookup, "key", rows_per_salt=20)
            ),
            "rows",
        )
    assert max(partition_sizes) < (1200,)
