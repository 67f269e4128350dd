"""Build training sequences from a raw corpus: quality filtering, exact, near and substring deduplication, and packing.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables. All but the
last preserve the input columns. Null text is treated as empty, text is never truncated on read, and every stage
accepts an empty DataFrame. See the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.exact_dedup import drop_exact_duplicates
from logweir.llm.packing import pack_sequences
from logweir.llm.quality import drop_low_quality
from logweir.llm.queries import (
    PACKING_VOCABULARY,
    QUALITY_THRESHOLD,
    train_corpus_quality_model,
)
from logweir.llm.simhash import drop_near_duplicates
from logweir.llm.substring_dedup import deduplicate_substrings
from logweir.llm.tables import read_documents, get_tokenizer_path
from logweir.session import shared_folder
from logweir.sources.filesystem import ManagedFolder
from logweir.sources.parquet import write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, so duplicate rows get the same result and null ids have no effect.
    """
    return drop_low_quality(
        docs, train_corpus_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest, then the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 4) and keep the smallest id per cluster (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate paragraphs and substrings. Modified documents get a new ``n_chars``, or are dropped if blank.

    Rows with the same id and text get the same edits, and null ids sort last.
    """
    deduped_df = deduplicate_substrings(
        docs.select("doc_id", "text", F.struct("*").alias("record"))
    )
    updated = F.col("record").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("removed_bytes") == 0
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("record")).otherwise(updated).alias("record")
    ).select("record.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most 1,024 tokens. Only ``doc_id`` is passed through."""
    return pack_sequences(docs, get_tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared directory, read back by the next stage, and deleted once that stage
    has written its own output. The final output is kept until the application exits.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedFolder(spark, shared_folder(spark), name)
        stage_dir.remove_at_exit()
        docs = write_parquet(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
