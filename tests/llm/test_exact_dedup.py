"""Tests for exact deduplication: SQL parity, incremental batches, crash recovery and hash collisions."""

import pytest

from logweir.llm import queries, queries_sql
from logweir.llm.exact_dedup import DedupStore, drop_exact_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    make_docs_df_from_texts,
    run_sql,
    sort_rows,
    write_table,
)
from tests.support.faults import stop_at
from tests.support.results import assert_same_rows, collect_sorted_tuples

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_duplicate_groups_match_sql(spark, sample_tables, tmp_path):
    texts = [
        None,
        "",
        "\v\f",
        "a b",
        "ab",
        "a\r\nb",
        "a\t\tb",
        "A b",
        "a b",
        "📦📦",
        "📦 📦",
        "a\x1cb",
    ]
    for data_dir in (
        sample_tables,
        write_table(make_docs_df_from_texts(spark, texts), tmp_path, "documents"),
    ):
        expected = run_sql(queries_sql.EXACT_DUPLICATES, data_dir, "documents")
        assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


def test_state_survives_crashes_and_batch_replay_is_idempotent(spark, tmp_path):
    def open_store() -> DedupStore:
        return DedupStore(spark, str(tmp_path))

    open_store().add(make_docs_df(spark, [(1, "same text"), (2, "other")]), delivery=0)
    second_batch_df = make_docs_df(spark, [(3, "same   text"), (4, "new")])
    with stop_at(DedupStore, "_impostors"):
        open_store().add(second_batch_df, delivery=1)
    open_store().add(make_docs_df(spark, [(5, "other"), (6, "new")]), delivery=5)
    open_store().add(second_batch_df, delivery=1)
    assert collect_sorted_tuples(open_store().verdicts(), *DEDUP_COLUMNS) == [
        (1, 3, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 2, True),
        (5, 2, 2, False),
        (6, 4, 2, False),
    ]
    assert list(tmp_path.glob("checkpoint/state/0/*/SSTs/*.sst"))
    with pytest.raises(ValueError, match="cannot follow"):
        open_store().add(second_batch_df, delivery=3)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    """Stream 600 distinct texts in two micro-batches. With only 256 possible digests, collisions are guaranteed."""
    for doc_ids in (range(700), range(700, 1200)):
        batch_df = make_docs_df(
            spark, [(doc_id, f"text {doc_id % 600}") for doc_id in doc_ids]
        )
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
    store = DedupStore(spark, f"{tmp_path}/store", digest_bytes=1)
    stream_df = (
        spark.readStream.schema(batch_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    writer = stream_df.writeStream.foreachBatch(store.add).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_tuples(store.verdicts(), *DEDUP_COLUMNS) == [
        (doc_id, doc_id % 600, 2, doc_id < 600) for doc_id in range(1200)
    ]


def test_deduplicates_edge_case_rows_and_preserves_columns(
    spark, odd_documents, no_documents
):
    near_duplicate = (9, f"{LONG_TEXT}!")
    duplicates_df = make_docs_df(
        spark, [(8, LONG_TEXT.replace(" ", "", 1)), near_duplicate, (None, "one")]
    )
    deduped_df = drop_exact_duplicates(
        odd_documents.unionByName(duplicates_df, allowMissingColumns=True)
    )
    assert deduped_df.columns == odd_documents.columns
    assert sort_rows(collect_sorted_tuples(deduped_df, "doc_id", "text")) == sort_rows(
        {row for row in EDGE_CASE_ROWS if row[1]} | {near_duplicate}
    )
    assert drop_exact_duplicates(no_documents).isEmpty()
