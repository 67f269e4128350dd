"""Queries that run each operator on a corpus with production settings. Each takes a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.exact_dedup import exact_duplicate_groups
from logweir.llm.licenses import scan_licenses
from logweir.llm.line_dedup import deduplicate_lines
from logweir.llm.packing import pack_sequences
from logweir.llm.quality import QualityModel, score_quality, train_quality_model
from logweir.llm.sentence_pieces import encode_pieces
from logweir.llm.sharding import write_shards
from logweir.llm.simhash import near_duplicate_groups
from logweir.llm.substring_dedup import deduplicate_substrings
from logweir.llm.tables import read_documents, read_table, get_tokenizer_path
from logweir.llm.top_k import quantise, top_k_search
from logweir.session import create_scratch_folder

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, mention and notice labels, and notice match score."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report the bytes removed from each document."""
    return deduplicate_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "removed_bytes"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training sequences of at most 1,024 tokens, each a single chunk of one document, with checksums."""
    return pack_sequences(
        read_documents(spark, data_dir), get_tokenizer_path(PACKING_VOCABULARY)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether it is in the holdout set."""
    scored = score_quality(
        read_documents(spark, data_dir), train_corpus_quality_model(spark, data_dir)
    )
    score = F.col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 64 MiB of text, and return each document's shard assignment."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark, 'shards')}/documents",
    )
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return shards.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by text, ignoring whitespace, and return each with its group's retained id and size."""
    groups = exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product after quantisation."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir),
        get_tokenizer_path(PIECE_VOCABULARY),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("ends") - F.array_min("starts"), F.lit(0))
        .cast("long")
        .alias("covered_bytes"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages of at least 50 words, and report the bytes removed per document."""
    return deduplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id", "text", "removed_bytes"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "group_size"
    )


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the corpus's ``labels``, excluding the 20% held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
