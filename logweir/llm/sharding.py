"""Size-bounded sharding with extendible hashing.

Each document has a 62-bit hash address. A shard is the set of documents whose addresses share a prefix. Starting
from the empty prefix, only shards over the size limit are split on the next bit. As the corpus grows, shards that
are still within the limit therefore keep their names and their documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.workspace import Workspace, workspace
from logweir.operators.joins import broadcast_if_small, size_in_bytes
from logweir.session import (
    PARQUET_TIMESTAMP_CONF,
    materialize_with_metrics,
    observed,
    settings,
)
from logweir.sources.listing import batched_listing

MAX_SHARD_BYTES = 64 * 2**20

# High bits come from the id hash, so editing a document does not move it. Low bits come from the text hash.
_ADDRESS_BITS = 62
_ID_BITS = 44

# The first directory page is _SPARE_BITS deeper than evenly filled shards would need. Each later page covers only
# the prefixes that are still oversized, and adds _PAGE_BITS of depth.
_SPARE_BITS = 2
_PAGE_BITS = 8


@dataclass(frozen=True)
class _DirectoryPage:
    """One directory level, mapping each ``slot`` (a prefix of ``depth`` bits) to its ``bucket``."""

    depth: int
    slots: DataFrame
    overflows: bool


@dataclass(frozen=True)
class ShardDirectory:
    """Mapping from address prefixes to shards. It is paged so that one deep split does not double its size."""

    max_bytes: int
    pages: Sequence[_DirectoryPage]

    def buckets(self) -> DataFrame:
        """Return the ``shard`` name, ``depth``, ``bytes`` and ``documents`` of each leaf prefix."""
        buckets = reduce(
            DataFrame.union, (page.slots.select("bucket") for page in self.pages)
        ).distinct()
        return buckets.select(
            _shard_name().alias("shard"),
            "bucket.depth",
            "bucket.bytes",
            "bucket.documents",
        )

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``shard`` column on the documents this directory was built from.

        Pages are broadcast when their measured size allows, which avoids shuffling the texts.
        """
        rows = documents.select(
            F.struct("*").alias("record"),
            *_address_and_size(),
            F.lit(None).alias("bucket")
        )
        for page in self.pages:
            with_slot = rows.withColumn("slot", _prefix(F.col("address"), page.depth))
            joined = with_slot.join(page.slots.toDF("slot", "found"), "slot", "left")
            rows = joined.withColumn("bucket", F.coalesce("bucket", "found")).drop(
                "slot", "found"
            )
        rows = rows.withColumn("shard", _shard_name())
        if any(page.overflows for page in self.pages):
            rows = self._chain_overflow(rows)
        return rows.select(
            F.col("record").withField("shard", F.col("shard")).alias("record")
        ).select("record.*")

    def _chain_overflow(self, rows: DataFrame) -> DataFrame:
        """Split oversized buckets of rows with identical addresses into numbered overflow shards, per partition."""
        is_overflow = _needs_split(self.max_bytes)
        duplicates = rows.filter(is_overflow).withColumn("task", F.spark_partition_id())
        row_idx = (
            F.row_number().over(Window.partitionBy("address", "task").orderBy("bytes"))
            - 1
        )
        rows_per_shard = F.greatest(
            F.floor(self.max_bytes / F.col("bucket.largest")), F.lit(1)
        )
        chained = duplicates.withColumn(
            "shard",
            F.concat_ws("-", "shard", "task", F.floor(row_idx / rows_per_shard)),
        )
        return rows.filter(~is_overflow).unionByName(chained.drop("task"))


def build_directory(
    documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Split the corpus until no shard exceeds ``max_bytes`` of UTF-8 text. Only aggregates are shuffled."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    pages = []
    with workspace(documents.sparkSession, "sharding") as work:
        rows, totals = observed(
            documents.select(*_address_and_size()),
            bytes=F.sum("bytes"),
            rows=F.count("*"),
        )
        rows = work.store(rows)
        estimated_shards = min(
            (totals.get["bytes"] or 0) / max_bytes, totals.get["rows"]
        )
        depths = range(ceil(log2(max(estimated_shards, 1))) + _SPARE_BITS + 1)
        while True:
            slots = _assign_slot_buckets(rows, depths, max_bytes, work)
            slots, metrics = materialize_with_metrics(
                slots,
                size=size_in_bytes(slots.select("slot", "bucket.*")),
                unsettled=F.count_if(F.col("bucket").isNull()),
                overflows=F.count_if(_needs_split(max_bytes)),
            )
            assigned_slots = broadcast_if_small(
                slots.filter("bucket is not null"), metrics["size"]
            )
            pages.append(
                _DirectoryPage(depths[-1], assigned_slots, metrics["overflows"] > 0)
            )
            if not metrics["unsettled"]:
                return ShardDirectory(max_bytes, pages)
            in_slot = _prefix(F.col("address"), depths[-1]) == F.col("slot")
            rows = work.store(
                rows.join(slots.filter("bucket is null"), in_slot, "left_semi")
            )
            depths = range(
                depths.stop, min(depths.stop + _PAGE_BITS, _ADDRESS_BITS + 1)
            )


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add each document's ``shard`` name: ``s`` followed by the prefix bits, such as ``s0110``.

    No shard exceeds ``max_bytes`` of text, except that an oversized document is kept whole in its own shard.
    Null and empty texts count as zero bytes. Rows with a null id are hashed by text. Duplicate rows share a shard,
    or use overflow shards such as ``s0110-3-0`` if together they exceed the limit. An existing ``shard`` column is
    replaced and other columns pass through. Empty input gives empty output.
    """
    return build_directory(documents, max_bytes).assign(documents)


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in a ``shard=NAME`` partition, and return the written documents.

    ``path`` must not exist. See :func:`assign_shards` for edge cases.
    """
    spark = documents.sparkSession
    directory = build_directory(documents, max_bytes)
    assigned = directory.assign(documents)
    # Partition by shard prefix, since hashing the shard names would send several shards to some tasks.
    depth = directory.pages[0].depth - _SPARE_BITS
    prefix = F.rpad(F.regexp_extract("shard", "^s([01]*)", 1), depth, "0")
    overflow_salt = F.when(F.col("shard").contains("-"), F.hash("shard")).otherwise(0)
    partition_id = F.pmod(
        F.conv(F.concat(F.lit("0"), prefix), 2, 10).cast("long") + overflow_salt,
        F.lit(2**depth),
    )
    with settings(spark, PARQUET_TIMESTAMP_CONF), batched_listing(spark):
        writer = assigned.repartitionById(2**depth, partition_id.cast("int")).write
        writer.partitionBy("shard").parquet(path, compression="zstd")
        return spark.read.schema(assigned.schema).parquet(path)


def _assign_slot_buckets(
    rows: DataFrame, depths: range, max_bytes: int, work: Workspace
) -> DataFrame:
    """Map each non-empty ``slot`` at the last depth to the ``bucket`` of its shortest prefix that needs no split."""
    slot_stats = rows.groupBy(_prefix(F.col("address"), depths[-1]).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("documents"),
        F.max("bytes").alias("largest"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    ancestors = work.store(slot_stats).withColumn(
        "depth", F.explode(F.sequence(F.lit(depths[0]), F.lit(depths[-1])))
    )
    ancestors = ancestors.withColumn("prefix", _prefix(F.col("low"), F.col("depth")))
    prefix_stats = ancestors.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("documents").alias("documents"),
        F.max("largest").alias("largest"),
        (F.min("low") == F.max("high")).alias("indivisible"),
    )
    eligible_prefixes = work.store(
        prefix_stats.filter((F.col("bytes") <= max_bytes) | F.col("indivisible"))
    )
    bucket = F.when(
        F.col("bytes").isNotNull(),
        F.struct("depth", "prefix", "bytes", "documents", "largest"),
    )
    candidates = ancestors.select("slot", "depth", "prefix").join(
        eligible_prefixes, ["depth", "prefix"], "left"
    )
    return candidates.groupBy("slot").agg(F.min(bucket).alias("bucket"))


def _address_and_size() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    id_hash = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(
        F.xxhash64(F.col("doc_id").cast("long"))
    )
    text_bits = _ADDRESS_BITS - _ID_BITS
    high_bits = F.shiftleft(F.shiftrightunsigned(id_hash, 64 - _ID_BITS), text_bits)
    address = high_bits.bitwiseOR(F.xxhash64(text).bitwiseAND(2**text_bits - 1))
    return [address.alias("address"), F.octet_length(text).cast("long").alias("bytes")]


def _prefix(address: Column, depth: int | Column) -> Column:
    return F.call_function("shiftright", address, _ADDRESS_BITS - F.lit(depth))


def _shard_name() -> Column:
    return F.concat(
        F.lit("s"), F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), "0")
    )


def _needs_split(max_bytes: int) -> Column:
    return (F.col("bucket.bytes") > max_bytes) & (F.col("bucket.documents") > 1)
