"""Tests for chunked windows: equivalence to standard windows and chunk size balance."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweir.operators import chunking
from logweir.operators.chunking import CHUNK, CHUNK_ROWS_SETTING
from logweir.operators.layout import count_rows_per_partition
from logweir.operators.series import split_series, with_window_columns
from logweir.session import create_local_df, settings
from tests.support.results import assert_same_rows, column

KEYS, ORDER = ["key"], ["time", "id"]


def reference_window():
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a hot key with many tied times, plus rarer keys that are null, empty or need escaping."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "", 'quo"te\\', "倉庫", "📦"]
    values = [
        (
            rng.choice(keys),
            rng.choice([None, 5, 5, rng.randrange(50)]),
            row_id,
            rng.choice([None, row_id % 17]),
        )
        for row_id in range(4000)
    ]
    return create_local_df(
        spark, values, "key string, time int, id bigint, value bigint"
    )


@pytest.mark.parametrize(
    ("chunk_rows", "before", "after"),
    [(150, 20, 0), (150, 0, 3), (700, 2, 2), (10, 200, 200)],
)
def test_chunked_row_frames_match_reference_window(
    spark, rows, chunk_rows, before, after
):
    def collect_frame_ids(window):
        return {
            "ids": F.collect_list("id")
            .over(window.rowsBetween(-before, after))
            .cast("string")
        }

    with settings(spark, {CHUNK_ROWS_SETTING: chunk_rows}):
        chunked_df = with_window_columns(
            rows, KEYS, ORDER, collect_frame_ids, before=before, after=after
        )
    assert chunked_df.rdd.getNumPartitions() > 4
    assert_same_rows(
        chunked_df, rows.withColumns(collect_frame_ids(reference_window()))
    )


def test_running_aggregates_match_reference_window(spark, rows):
    value = F.col("value")
    with settings(spark, {CHUNK_ROWS_SETTING: 150}):
        chunked_df = split_series(rows, KEYS, ORDER).running(
            sums={"total": value}, maxima={"most": value * F.col("id")}
        )
    expected_cols = {
        "total": F.sum(value).over(reference_window()),
        "most": F.max(value * F.col("id")).over(reference_window()),
    }
    assert_same_rows(chunked_df, rows.withColumns(expected_cols))


def test_chunks_stay_balanced_and_preserve_rows_at_max_chunks(
    spark, rows, small_chunks, monkeypatch
):
    def lag_id(window):
        return {"previous": F.lag("id").over(window)}

    monkeypatch.setattr(chunking, "MAX_CHUNKS", 5)
    assert (
        column(
            count_rows_per_partition(split_series(rows, KEYS, ORDER).shuffled()),
            "rows",
            "partition",
        )
        == [800] * 5
    )
    monkeypatch.setattr(chunking, "_MAX_SAMPLES", 250)
    assert (
        max(
            column(
                count_rows_per_partition(split_series(rows, KEYS, ORDER).shuffled()),
                "rows",
                "partition",
            )
        )
        < 1100
    )
    assert_same_rows(
        with_window_columns(rows, KEYS, ORDER, lag_id, before=1),
        rows.withColumns(lag_id(reference_window())),
    )


def test_partitions_stay_balanced_with_skewed_key_and_time(spark):
    is_hot_row = F.col("id") < 200_000
    skewed_df = spark.range(600_000).withColumns(
        {
            "key": F.when(is_hot_row, 0).otherwise(F.col("id") % 40),
            "time": F.when(is_hot_row, 0).otherwise(F.hash("id")),
        }
    )
    sizes = column(
        count_rows_per_partition(split_series(skewed_df, KEYS, ORDER).shuffled()),
        "rows",
        "partition",
    )
    assert sum(sizes) == 600_000
    assert len(sizes) > 1
    assert max(sizes) < 1.5 * sum(sizes) / len(sizes)


def test_small_input_uses_single_chunk(rows):
    series = split_series(rows, KEYS, ORDER)
    assert series.chunks == 1
    assert set(column(series.rows, CHUNK, "id")) == {0}
