"""Test top-k search against the SQL reference and brute-force scoring."""

import random

import numpy as np
import pytest

from logweir.llm import queries, queries_sql
from logweir.llm.kernels.block_max import BlockMaxIndex
from logweir.llm.top_k import top_k_search
from logweir.session import create_local_df
from tests.llm.support import run_sql, add_conflicting_columns, write_table
from tests.support.results import assert_same_rows, collect_sorted_tuples

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, vector array<long>")


def brute_force_top_k(corpus, query_vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_matches_sql(spark, sample_tables, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (-50, [-1.0, 0.3]),
        (50, None),
        (100, [float("nan"), 1.0]),
        (1, [None, 1.0]),
    ]
    rows += [
        (2, [float("-inf"), 0.0]),
        (3, [0.25, 0.25]),
        (4, [0.25, 0.25]),
        (5, [0.0, -0.0]),
    ]
    edge_case_dir = write_table(
        create_local_df(spark, rows, "vec_id long, embedding array<float>"),
        tmp_path,
        "embeddings",
    )
    for data_dir in (sample_tables, edge_case_dir):
        expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, data_dir, "embeddings")
        assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize(
    "largest", [1, 10**5, 10**9], ids=["ties", "beyond floats", "beyond doubles"]
)
def test_matches_brute_force_across_segments_and_query_batches(spark, largest):
    rng = random.Random(largest)
    corpus = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)])
        for vec_id in range(-100, 200)
    ]
    query_vectors = corpus[::11]
    result_df = top_k_search(
        make_vectors_df(spark, corpus),
        make_vectors_df(spark, query_vectors),
        k=7,
        segment_rows=90,
        batch_queries=10,
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == list(
        brute_force_top_k(corpus, query_vectors, 7)
    )


def test_prunes_blocks_with_upper_bound_below_kth_score():
    topic_vectors = np.repeat(np.eye(50), 40, axis=0) * np.random.default_rng(
        1
    ).integers(1, 100, (2000, 1))
    index = BlockMaxIndex(np.arange(2000), topic_vectors, block_rows=8)
    ids, _ = index.search(topic_vectors[0], k=3)
    assert (
        ids.tolist()
        == np.argsort(-(topic_vectors @ topic_vectors[0]), kind="stable")[:3].tolist()
    )
    assert index.blocks_scored <= 7


def test_identical_vectors_do_not_trigger_full_scan():
    index = BlockMaxIndex(np.arange(2000), np.ones((2000, 4)), block_rows=8)
    assert index.search(np.ones(4), k=3, skip=1)[0].tolist() == [0, 2, 3]
    assert index.blocks_scored == 1


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [1]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [None, 9]),
        (None, [9, 9]),
    ]
    corpus_df = add_conflicting_columns(
        make_vectors_df(spark, [*rows, (6, [0, -1, 7]), (7, [2**63 - 1, 2**63 - 1])])
    )
    assert collect_sorted_tuples(
        top_k_search(corpus_df, corpus_df.filter("vec_id = 1"), k=9), *RESULT_COLUMNS
    ) == [
        (1, 1, 7, 2**63 - 1),
        (1, 2, 2, 6),
        (1, 3, 3, 0),
        (1, 4, 6, -1),
    ]
    assert top_k_search(corpus_df, make_vectors_df(spark, [])).isEmpty()
    assert top_k_search(make_vectors_df(spark, []), corpus_df).isEmpty()
