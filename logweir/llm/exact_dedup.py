"""Incremental exact deduplication: a stateful stream checks each delivery against all earlier ones without rehashing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.documents import DOC_KEY, filter_kept_documents, keyed_texts
from logweir.llm.kernels.texts import WHITE_SPACE
from logweir.llm.workspace import Workspace, workspace
from logweir.operators.joins import as_lookup
from logweir.session import create_local_df, materialize, settings, staging_folder
from logweir.sources import filesystem
from logweir.streaming import sinks

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The stream is stopped between deliveries, so unload its state to free executor memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": True,
}

# Among duplicates, the row whose `claim` struct sorts first is kept. `brevity` is the negated text length.
_CANDIDATE_TYPE = "struct<brevity: int, doc: long, version: long, delivery: int, row: long, doc_id: long>"
_CONTENT_SCHEMA = f"row long, digest binary, claim {_CANDIDATE_TYPE}, text string"
_INDEX_SCHEMA = f"digest binary, witness struct<delivery: int, row: long>, keeper {_CANDIDATE_TYPE}, copies long, latest int"
_COLLISIONS_SCHEMA = "digest binary, delivery int, row long, normalised string"
_LOCATOR_COLUMNS = ["delivery", "row"]

# Small row groups limit task memory when writing and reading the texts.
_ROW_GROUP_BYTES = 32 * 2**20


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``, treating null as an empty string."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE.decode():
        text = F.replace(text, F.lit(char))
    return text


class DedupStore:
    """An append-only corpus, stored in a folder, that tracks which document to keep from each duplicate group.

    The ``content`` table holds the deliveries (numbered input batches). A document's *locator* is its delivery and
    its row number within it. A streaming aggregation reads the digests, without the texts, and keeps a non-expiring
    RocksDB entry for each: the number of copies, the id of the copy to keep, and the locator of the first occurrence
    (``witness``). Partial aggregation avoids skew: even a text with a billion copies shuffles only one row per task.

    A matching digest alone never marks a document as a duplicate. On a match, the document and the first occurrence
    are fetched by locator and compared byte by byte. A document that differs is a hash collision: it is recorded in
    the ``impostors`` table and grouped by its full text.

    Every step is idempotent and can be retried after an interruption. Concurrent writers are not supported.
    ``digest_bytes`` is the length of the SHA-256 prefix used as the state key; a shorter prefix shrinks the state
    and makes collisions more likely, but does not affect results. It must not change for a given folder.
    """

    def __init__(self, spark: SparkSession, folder: str, digest_bytes: int = 32):
        self._spark = spark
        self._folder = folder
        self._state_key = F.substring("digest", 1, digest_bytes)

    def add(self, documents: DataFrame, delivery: int) -> None:
        """Ingest a delivery, unless one with this number already exists. Delivery numbers must increase.

        Can also be used as a streaming sink: ``stream.writeStream.foreachBatch(store.add)``.
        """
        deliveries = self._deliveries()
        if delivery not in deliveries:
            if deliveries and delivery < max(deliveries):
                raise ValueError(
                    f"Delivery {delivery} cannot follow delivery {max(deliveries)}."
                )
            # First process any delivery left pending by an interrupted run, so each micro-batch holds one delivery.
            if deliveries:
                self._catch_up()
            self._publish(
                _build_content(documents, delivery), "content", f"delivery-{delivery}"
            )
        self._catch_up()

    def verdicts(self) -> DataFrame:
        """Return one result row per document across all deliveries, as described in :func:`exact_duplicate_groups`."""
        with workspace(self._spark, "verdicts") as work:
            candidates = self._read("content", _CONTENT_SCHEMA).select(
                "claim",
                self._state_key.alias("digest"),
                F.lower(F.hex("digest")).alias("text_sha256"),
            )
            entries = self._read("index", _INDEX_SCHEMA).groupBy("digest")
            groups = work.store(
                entries.agg(
                    F.min("keeper").alias("keeper"), F.max("copies").alias("copies")
                )
            )
            results = candidates.join(groups, "digest")
            collisions = self._read("impostors", _COLLISIONS_SCHEMA)
            if not collisions.isEmpty():
                results = _resolve_hash_collisions(
                    work.store(results), collisions, work
                )
            return materialize(
                results.select(
                    "claim.doc_id",
                    F.col("keeper.doc_id").alias("keep_id"),
                    F.col("copies").alias("group_size"),
                    (F.col("claim") == F.col("keeper")).alias("kept"),
                    "text_sha256",
                    *(f"claim.{name}" for name in DOC_KEY),
                )
            )

    def _catch_up(self) -> None:
        """Run the streaming aggregation until all pending deliveries are processed."""
        content_stream = self._spark.readStream.schema(_CONTENT_SCHEMA).parquet(
            f"{self._folder}/content/delivery-*"
        )
        entries = content_stream.groupBy(self._state_key.alias("digest")).agg(
            F.min(F.struct("claim.delivery", "claim.row")).alias("witness"),
            F.min("claim").alias("keeper"),
            F.count("*").alias("copies"),
            F.max("claim.delivery").alias("latest"),
        )
        with settings(self._spark, ROCKSDB_STATE_SETTINGS):
            query = sinks.start(
                entries.writeStream.outputMode("update").foreachBatch(self._record),
                self._folder,
                None,
            )
        query.awaitTermination()

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        """Write a delivery's state updates to the index and check its digest matches for collisions."""
        with workspace(updates.sparkSession, "hits") as work:
            updates = self._publish(updates, "index", f"batch-{batch_id}")
            self._publish(
                self._impostors(updates.filter("copies > 1"), work),
                "impostors",
                f"batch-{batch_id}",
            )

    def _impostors(self, matches: DataFrame, work: Workspace) -> DataFrame:
        """Find hash collisions: documents in the latest delivery that differ from their digest's first occurrence."""
        latest, first_seen_deliveries = matches.agg(
            F.max("latest"), F.collect_set("witness.delivery")
        ).first()
        if latest is None:
            return create_local_df(matches.sparkSession, [], _COLLISIONS_SCHEMA)
        paths = (
            f"{self._folder}/content/delivery-{delivery}"
            for delivery in {latest, *first_seen_deliveries}
        )
        content = matches.sparkSession.read.schema(_CONTENT_SCHEMA).parquet(*paths)
        content = content.select(
            self._state_key.alias("digest"), "claim.delivery", "row", "text"
        )
        incoming = (
            content.filter(F.col("delivery") == latest)
            .join(matches, "digest", "left_semi")
            .select(*_LOCATOR_COLUMNS)
        )
        first_seen = matches.select("witness.*")
        fetched = _fetch_content(content, incoming, first_seen)
        fetched = work.store(
            fetched.withColumn("normalised", remove_whitespace(F.col("text"))).drop(
                "text"
            )
        )
        expected = fetched.filter("is_witness").select(
            "digest", F.col("normalised").alias("expected")
        )
        pairs = fetched.filter("not is_witness").join(expected, "digest")
        return pairs.filter("normalised != expected").select(
            "digest", *_LOCATOR_COLUMNS, "normalised"
        )

    def _deliveries(self) -> list[int]:
        names = filesystem.list_matching_names(
            self._spark, f"{self._folder}/content/delivery-*"
        )
        return [int(name.removeprefix("delivery-")) for name in names]

    def _read(self, table: str, schema: str) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{self._folder}/{table}")
        )

    def _publish(self, df: DataFrame, table: str, partition: str) -> DataFrame:
        """Atomically publish ``df`` as a partition of a table. A partition from an earlier attempt is not overwritten."""
        staging = filesystem.ManagedFolder(
            self._spark, f"{self._folder}/{table}", "_draft"
        )
        path = f"{self._folder}/{table}/{partition}"
        try:
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                f"{staging.path}/rows"
            )
            if not filesystem.exists(self._spark, path):
                filesystem.move(self._spark, f"{staging.path}/rows", path)
        finally:
            staging.remove()
        return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, the ``kept`` flag, ``text_sha256`` (of the text without whitespace), and
    the document key. To also deduplicate against earlier deliveries, use a persistent :class:`DedupStore`.

    Null, empty and whitespace-only texts form one group. Texts are compared in full regardless of length. Identical
    rows are each counted, but only one is kept. Null ids sort last. Other columns are ignored, and empty input gives
    empty output.
    """
    with _temporary_store(documents.sparkSession) as store:
        store.add(documents, delivery=0)
        return store.verdicts()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the retained row of each group in :func:`exact_duplicate_groups`, with all its columns."""
    return filter_kept_documents(documents, exact_duplicate_groups(documents))


@contextmanager
def _temporary_store(spark: SparkSession) -> Iterator[DedupStore]:
    with staging_folder(spark, "exact-dedup") as folder:
        yield DedupStore(spark, folder)


def _build_content(documents: DataFrame, delivery: int) -> DataFrame:
    negated_length = -F.length(F.coalesce("text", F.lit("")))
    candidate = F.struct(
        negated_length, *DOC_KEY, F.lit(delivery), "row", "doc_id"
    ).cast(_CANDIDATE_TYPE)
    digest = F.unhex(F.sha2(remove_whitespace(F.col("text")), 256))
    numbered = keyed_texts(documents).withColumn("row", F.monotonically_increasing_id())
    return numbered.select(
        "row", digest.alias("digest"), candidate.alias("claim"), "text"
    )


def _fetch_content(
    content: DataFrame, incoming: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Fetch the content rows for both sets of locators, flagging those in ``first_seen`` with ``is_witness``.

    Locators are packed into 64-bit bitmaps so they can be broadcast for tens of millions of documents. The texts are
    shuffled only if the measured size of the bitmaps is too large to broadcast.
    """
    word = F.shiftright("row", 6).alias("word")
    bit = (F.col("row") % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    locators = incoming.withColumn("is_witness", F.lit(False)).unionByName(
        first_seen.withColumn("is_witness", F.lit(True))
    )
    bitmaps = locators.groupBy("delivery", word).agg(
        F.bit_or(mask).alias("wanted"),
        F.bit_or(F.when(F.col("is_witness"), mask).otherwise(0)).alias("witnesses"),
    )
    matched = (
        content.select("*", word)
        .join(as_lookup(bitmaps), ["delivery", "word"])
        .filter(F.getbit("wanted", bit) == 1)
    )
    return matched.select(
        *content.columns, (F.getbit("witnesses", bit) == 1).alias("is_witness")
    )


def _resolve_hash_collisions(
    results: DataFrame, collisions: DataFrame, work: Workspace
) -> DataFrame:
    """Regroup rows with colliding digests by full text. ``normalised`` stays null for copies of the first occurrence."""
    affected = results.join(collisions, "digest", "left_semi").select(
        "*", "claim.delivery", "claim.row"
    )
    affected = work.store(
        affected.drop("keeper", "copies").join(
            collisions, ["digest", *_LOCATOR_COLUMNS], "left"
        )
    )
    affected = affected.withColumn("identity", F.struct("digest", "normalised"))
    groups = work.store(
        affected.groupBy("identity").agg(
            F.min("claim").alias("keeper"), F.count("*").alias("copies")
        )
    )
    unaffected = results.join(collisions, "digest", "left_anti")
    return unaffected.unionByName(
        affected.join(groups, "identity").select(*results.columns)
    )
