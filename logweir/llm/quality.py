"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL (follow-the-regularised-leader)."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import split_batches, prefer_small_arrow_batches, text_bytes
from logweir.llm.kernels.ftrl import Ftrl, SparseRows, sigmoid
from logweir.llm.kernels.texts import (
    WHITE_SPACE,
    TextBatch,
    change_mask,
    mix64,
    parent_indices,
    window_hashes,
    window_starts,
)
from logweir.llm.workspace import workspace
from logweir.operators.joins import broadcast_if_small

# Both alphanumeric runs and punctuation runs count as words, since punctuation often signals low-quality text.
_LETTER, _PUNCTUATION = 1, 2
_BYTE_CLASSES = bytes(
    (
        0
        if value in WHITE_SPACE
        else _LETTER if value > 127 or chr(value).isalnum() else _PUNCTUATION
    )
    for value in range(256)
)

# Replaces the hash of a word that repeats the previous one, so repetition gives the same feature for any word.
_REPEAT_MARKER = np.uint64(1)

# Index of the bias feature, which is present in every text.
_BIAS = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model.

    At most ``max_examples`` labelled documents are sampled by a hash of their id; None uses all. They are partitioned
    into shards of about ``shard_examples``. In each of the ``rounds``, every shard runs ``passes`` online passes
    from the shared state, and the resulting states are averaged (iterative parameter mixing).
    """

    feature_bits: int = 18
    ngram_words: int = 2
    max_examples: int | None = 20_000
    shard_examples: int = 1_250
    rounds: int = 2
    passes: int = 3
    updates: Ftrl = Ftrl()


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature. The feature count is a power of two and independent of the corpus size."""

    weights: np.ndarray
    ngram_words: int

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the text in ``text_col`` is of good quality."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            features = (
                ngram_features(TextBatch.from_arrow(batch["text"]), *self._shape())
                for batch in batches
            )
            return pa.array(
                sigmoid(
                    np.concatenate([[], *(rows.dot(self.weights) for rows in features)])
                )
            )

        # Mark the UDF nondeterministic so the optimiser does not copy it into a filter and evaluate it twice.
        return F.arrow_udf(predict_proba, "double").asNondeterministic()(
            text_bytes(text_col)
        )

    def _shape(self) -> tuple[int, int]:
        return len(self.weights).bit_length() - 1, self.ngram_words


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other label values, conflicting labels and null ids are ignored. Null text is treated as empty, and each duplicate
    row is a separate example. With no examples, every text scores 0.5. The model is independent of the input
    partitioning, and only the ``2 ** feature_bits`` sums of each round are collected to the driver.
    """
    prefer_small_arrow_batches(documents.sparkSession)
    state = np.zeros((2, 2**config.feature_bits))
    with workspace(documents.sparkSession, "quality") as work:
        sampled_labels, num_examples = work.store_counted(
            _sample_examples(documents, labels, config.max_examples)
        )
        if num_examples:
            num_shards = ceil(num_examples / config.shard_examples)
            texts = documents.select("doc_id", text_bytes().alias("text"))
            examples = texts.join(broadcast_if_small(sampled_labels), "doc_id")
            examples = work.store(
                examples.withColumn(
                    "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
                )
            )
            for _ in range(config.rounds):
                state = state + _average_shard_updates(
                    examples, num_shards, state, config
                )
    return QualityModel(
        config.updates.weights(*state).astype(np.float32), config.ngram_words
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1, computed over each row's full text. Does not shuffle.

    The score depends only on the text: null and empty texts are scored by the bias alone, and duplicate rows score
    the same. An existing ``quality_score`` is replaced and other columns pass through. Empty input gives empty output.
    """
    prefer_small_arrow_batches(documents.sparkSession)
    return documents.withColumn("quality_score", model.score())


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows that :func:`score_quality` scores at or above ``threshold``. The schema is unchanged."""
    prefer_small_arrow_batches(documents.sparkSession)
    return documents.filter(model.score() >= threshold)


def ngram_features(texts: TextBatch, feature_bits: int, ngram_words: int) -> SparseRows:
    """Extract hashed n-gram features. Values are square roots of relative frequencies, to normalise for text length."""
    words = texts.lower().split(_BYTE_CLASSES)
    hashes = words.hashes()
    alnum_idx = np.flatnonzero(
        np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)[words.starts]
        == _LETTER
    )
    hashes[
        alnum_idx[
            ~change_mask(hashes[alnum_idx], parent_indices(words.bounds)[alnum_idx])
        ]
    ] = _REPEAT_MARKER
    rows = np.arange(len(words.bounds) - 1)
    keys = [rows << feature_bits | _BIAS]
    for width in range(1, ngram_words + 1):
        starts, bounds = window_starts(words.bounds, width)
        features = (
            mix64(window_hashes(hashes, width)[starts]) >> np.uint64(64 - feature_bits)
        ).view(np.int64)
        keys.append(
            parent_indices(bounds) << feature_bits | np.maximum(features, _BIAS + 1)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_idx = keys >> feature_bits
    features = keys & (2**feature_bits - 1)
    values = np.where(
        features == _BIAS, 1, np.sqrt(counts / np.bincount(row_idx, counts)[row_idx])
    )
    return SparseRows(
        features, values, np.searchsorted(row_idx, np.append(rows, len(rows)))
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int | None
) -> DataFrame:
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid = mean_labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    return (
        valid
        if max_examples is None
        else valid.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )


def _average_shard_updates(
    examples: DataFrame, num_shards: int, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the mean state delta."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("turn", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        training_batches = [
            (
                ngram_features(
                    TextBatch.from_arrow(batch["text"]),
                    config.feature_bits,
                    config.ngram_words,
                ),
                batch,
            )
            for batch in split_batches(shard.to_batches())
        ]
        local_state = state.copy()
        for features, batch in training_batches * config.passes:
            config.updates.learn(local_state, features, batch["label"].to_numpy())
        updated_features = np.flatnonzero((local_state != state).any(axis=0))
        z_delta, n_delta = (local_state - state)[:, updated_features]
        return pa.table(
            {"feature": updated_features, "drift": z_delta, "energy": n_delta}
        )

    by_shard = (
        examples.withColumn("turn", F.xxhash64("doc_id"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
    )
    shard_deltas = by_shard.applyInArrow(
        train_shard, "feature long, drift double, energy double"
    )
    # Sum as decimals so the result does not depend on row order.
    sums = (
        F.sum(F.col(name).cast("decimal(28, 15)")).cast("double").alias(name)
        for name in ("drift", "energy")
    )
    totals = shard_deltas.groupBy("feature").agg(*sums).toArrow()
    delta = np.zeros_like(state)
    delta[:, totals["feature"].to_numpy()] = (
        totals["drift"].to_numpy(),
        totals["energy"].to_numpy(),
    )
    return delta / num_shards
