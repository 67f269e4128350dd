"""Tests for the quality classifier: held-out accuracy, score sensitivity and invariance. Noisy texts are synthetic."""

import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweir.llm import queries
from logweir.llm.kernels.ftrl import Ftrl, SparseRows
from logweir.llm.kernels.texts import TextBatch
from logweir.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    ngram_features,
    score_quality,
    train_quality_model,
)
from logweir.llm.tables import read_table
from logweir.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df_from_texts,
    generate_text,
    sort_rows,
    write_table,
)
from tests.support.results import column, records, collect_sorted_tuples


def generate_noisy_text(seed: int, num_words: int = 30) -> str:
    return generate_text(seed, num_words).replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def lessons(spark):
    """Return training documents and labels: clean text for odd IDs, noisy text for even IDs."""
    texts = [
        generate_text(seed, 30) if seed % 2 else generate_noisy_text(seed)
        for seed in range(120)
    ]
    return make_docs_df_from_texts(spark, texts), make_labels_df(
        spark, [(seed, seed % 2) for seed in range(120)]
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_quality_model(
        *lessons, TrainingConfig(shard_examples=30, max_examples=100)
    )


def test_ftrl_updates_match_hand_computed_values():
    optimizer = Ftrl(alpha=1.0, beta=1.0, l1=0.3, l2=0.5)
    state = np.zeros((2, 3))
    example = SparseRows(np.array([0, 2]), np.array([1.0, 0.5]), np.array([0, 2]))
    optimizer.learn(state, example, [1])
    # The gradients are -0.5 and -0.25. Only the first exceeds l1 in magnitude: (0.5 - 0.3) / (1 + 0.5 + 0.5).
    assert optimizer.weights(*state).tolist() == pytest.approx([0.1, 0, 0])
    optimizer.learn(state, example, [0])
    gradient = 1 / (1 + math.exp(-0.1))
    assert state[:, 0] == pytest.approx(
        [gradient - 0.5 - (math.hypot(0.5, gradient) - 0.5) * 0.1, 0.25 + gradient**2]
    )


def test_ngram_features_do_not_cross_document_boundaries():
    texts = [b"one two", b"", b"two two, three", b"three"]
    batched = ngram_features(TextBatch.of(texts), 18, 2)
    unbatched = [ngram_features(TextBatch.of([text]), 18, 2) for text in texts]
    assert batched.features.tolist() == [
        feature for rows in unbatched for feature in rows.features
    ]
    assert batched.values.tolist() == [
        value for rows in unbatched for value in rows.values
    ]


def test_classifies_held_out_sample_documents_accurately(spark, sample_tables):
    labels_by_doc = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    }
    scored_rows = records(queries.quality_scores(spark, sample_tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels_by_doc
    ]
    low_quality_preds, high_quality_preds = (
        [
            row["predicted"]
            for row in held_out_rows
            if labels_by_doc[row["doc_id"]] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(high_quality_preds) >= 0.98 and np.mean(low_quality_preds) <= 0.2


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    write_table(
        read_table(spark, sample_tables, "labels").withColumn("quality", flipped_label),
        tmp_path,
        "labels",
    )
    flipped_dir = write_table(
        read_table(spark, sample_tables, "documents"), tmp_path, "documents"
    )
    models = [
        queries.train_corpus_quality_model(spark, data_dir)
        for data_dir in (sample_tables, flipped_dir)
    ]
    assert np.array_equal(models[0].weights, models[1].weights)


def test_model_is_invariant_to_partitioning_and_invalid_labels(spark, lessons, model):
    docs_df, labels_df = lessons
    invalid_labels_df = make_labels_df(
        spark, [(1, 1), (2, None), (3, 7), (None, 0), (999, 0)]
    )
    config = TrainingConfig(shard_examples=30, max_examples=100)
    retrained_model = train_quality_model(
        docs_df.repartition(7),
        labels_df.union(invalid_labels_df).repartition(3),
        config,
    )
    assert np.array_equal(retrained_model.weights, model.weights)
    assert 0 < np.count_nonzero(model.weights) < 100


def test_scoring_does_not_truncate_long_texts(spark, model):
    texts = [
        generate_text(500, 2000),
        f"{generate_text(500, 2000)} {generate_noisy_text(501, 100_000)}",
    ]
    assert collect_sorted_tuples(
        drop_low_quality(make_docs_df_from_texts(spark, texts), model, 0.3), "doc_id"
    ) == [(0,)]


def test_scoring_and_training_handle_edge_case_rows(
    spark, odd_documents, no_documents, model
):
    docs_df = odd_documents.withColumn("quality_score", F.lit("replaced"))
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == docs_df.columns
    assert sort_rows(
        collect_sorted_tuples(
            scored_df.filter("quality_score between 0 and 1"), "doc_id", "text"
        )
    ) == sort_rows(EDGE_CASE_ROWS)
    assert (
        len(
            set(
                column(
                    scored_df.filter("doc_id in (1, 2, 3)"), "quality_score", "doc_id"
                )
            )
        )
        == 1
    )
    assert score_quality(no_documents, model).isEmpty()

    labels_df = make_labels_df(spark, [(1, 0), (4, 1), (5, 1), (6, 0), (6, 1)])
    assert np.isfinite(train_quality_model(odd_documents, labels_df).weights).all()
    untrained_model = train_quality_model(no_documents, labels_df)
    assert set(
        column(score_quality(odd_documents, untrained_model), "quality_score", "doc_id")
    ) == {0.5}
