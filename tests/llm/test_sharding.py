"""Tests that shards respect the size limit and are split only when necessary."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweir.llm import queries, sharding
from logweir.llm.sharding import assign_shards, build_directory, write_shards
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    make_docs_df_from_texts,
    read_sample_texts,
    sort_rows,
)
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    collect_sorted_tuples,
)

SHARD_SIZE_LIMIT = 2000


def generate_skewed_texts(count: int) -> list[str]:
    return ["é" * (900 if index % 25 == 0 else index % 40) for index in range(count)]


def get_sizes_by_shard(sharded_df) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for shard, text in collect_sorted_tuples(sharded_df, "shard", "text"):
        sizes[shard].append(len((text or "").encode()))
    return sizes


@pytest.mark.parametrize("page_bits", [2, 8])
def test_shards_respect_size_limit_without_unnecessary_splits(
    spark, monkeypatch, page_bits
):
    monkeypatch.setattr(sharding, "_PAGE_BITS", page_bits)
    docs_df = make_docs_df_from_texts(spark, generate_skewed_texts(800))
    directory = build_directory(docs_df, SHARD_SIZE_LIMIT)
    sizes = get_sizes_by_shard(directory.assign(docs_df))
    assert sum(map(len, sizes.values())) == 800
    assert len(directory.pages) > 1 and len({len(shard) for shard in sizes}) > 2
    for shard, doc_sizes in sizes.items():
        assert (
            sum(doc_sizes)
            <= SHARD_SIZE_LIMIT
            < sum(
                sum(other_sizes)
                for other_shard, other_sizes in sizes.items()
                if other_shard.startswith(shard[:-1])
            )
        )
        assert [
            other_shard for other_shard in sizes if other_shard.startswith(shard)
        ] == [shard]
    expected = sorted(
        (shard, len(shard) - 1, sum(doc_sizes), len(doc_sizes))
        for shard, doc_sizes in sizes.items()
    )
    assert (
        collect_sorted_tuples(
            directory.buckets(), "shard", "depth", "bytes", "documents"
        )
        == expected
    )


def test_adding_documents_only_splits_shards_regardless_of_input_order(spark):
    before = dict(
        collect_sorted_tuples(
            assign_shards(
                make_docs_df_from_texts(spark, generate_skewed_texts(300)),
                SHARD_SIZE_LIMIT,
            ),
            "doc_id",
            "shard",
        )
    )
    larger_df = make_docs_df_from_texts(spark, generate_skewed_texts(340)).repartition(
        5
    )
    after = dict(
        collect_sorted_tuples(
            assign_shards(larger_df, SHARD_SIZE_LIMIT), "doc_id", "shard"
        )
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 150 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 300


def test_duplicate_rows_and_ids_are_split_across_shards(spark):
    rows = [(1, "x" * 300)] * 200 + [
        (doc_id, f"{index:300}") for doc_id in (2, None) for index in range(50)
    ]
    sizes = get_sizes_by_shard(
        assign_shards(make_docs_df(spark, rows), SHARD_SIZE_LIMIT)
    )
    assert sum(map(len, sizes.values())) == len(rows)
    assert max(map(sum, sizes.values())) <= SHARD_SIZE_LIMIT


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs_df = make_docs_df_from_texts(spark, generate_skewed_texts(200))
    stored_df = write_shards(docs_df, f"{tmp_path}/shards", SHARD_SIZE_LIMIT)
    assert_same_rows(stored_df.drop("shard"), docs_df)
    partition_dirs = sorted(file.parent.name for file in list_data_files(tmp_path))
    assert partition_dirs == sorted(
        f"shard={shard}" for shard in get_sizes_by_shard(stored_df)
    )


def test_document_shards_includes_every_sample_document(spark, sample_tables):
    expected = sorted(
        (doc_id, len(text.encode()))
        for doc_id, text in read_sample_texts(sample_tables).items()
    )
    assert (
        collect_sorted_tuples(
            queries.document_shards(spark, sample_tables), "doc_id", "n_bytes"
        )
        == expected
    )


def test_preserves_edge_case_rows_and_isolates_oversized_document(
    odd_documents, no_documents, tmp_path
):
    docs_df = odd_documents.withColumn("shard", F.lit(0))
    sharded_df = assign_shards(docs_df, SHARD_SIZE_LIMIT)
    assert sharded_df.columns == docs_df.columns
    assert sort_rows(collect_sorted_tuples(sharded_df, "doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert [
        doc_sizes
        for doc_sizes in get_sizes_by_shard(sharded_df).values()
        if sum(doc_sizes) > SHARD_SIZE_LIMIT
    ] == [[len(LONG_TEXT.encode())]]
    assert write_shards(no_documents, f"{tmp_path}/none").isEmpty()
