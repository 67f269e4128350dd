"""Document and span keys, and helpers that apply results computed on narrow tables to the full documents.

A ``doc_id`` may be null or duplicated, so results are joined on a *document key*: ``doc``, the id with null mapped to
the maximum value, and ``version``, a hash of the text. A *span* is a document key plus the byte offsets ``start`` and
``end``.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts, text_bytes
from logweir.llm.kernels.texts import TextBatch, cut
from logweir.llm.workspace import Workspace
from logweir.operators.joins import as_lookup
from logweir.session import materialize

DOC_KEY = ["doc", "version"]
SPAN_KEY = [*DOC_KEY, "start", "end"]

_MAX_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the document key columns, derived from ``doc_id`` and ``text``."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [
        doc.alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"),
    ]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the document key, ``doc_id`` and ``text``."""
    return documents.select(*key_columns(), "doc_id", "text")


def extract_spans(texts: DataFrame, spans: DataFrame, work: Workspace) -> DataFrame:
    """Return ``spans`` with a ``text`` column holding the bytes that each span covers.

    ``texts`` comes from :func:`keyed_texts`. Each row is processed once regardless of its number of spans, but
    duplicate rows produce duplicate excerpts.
    """
    span_schema = spans.drop(*DOC_KEY).schema

    def slice_spans(batch_texts: TextBatch, batch: pa.RecordBatch):
        row_indices = batch["places"].value_parent_indices().to_numpy()
        columns = dict(
            zip(span_schema.names, batch["places"].flatten().flatten(), strict=True)
        )
        starts, ends = (
            batch_texts.offsets[row_indices] + columns[name].to_numpy()
            for name in ("start", "end")
        )
        return row_indices, columns | {"text": cut(batch_texts.data, starts, ends)}

    doc_spans = work.store(
        spans.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct(*span_schema.names)).alias("places")
        )
    )
    output_schema = f"{span_schema.toNullable().toDDL()}, text binary"
    return map_texts(
        texts.join(doc_spans, DOC_KEY),
        slice_spans,
        output_schema,
        DOC_KEY,
        needs=["places"],
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each document's ``text``. Spans may overlap and are materialised eagerly.

    One adjacent space or line break is removed with each span. Adds or replaces two columns: ``removed``, the sorted
    byte ranges deleted from the original text, and ``removed_bytes``. Rows without spans keep their text, even if null.
    """
    cuts = materialize(
        spans.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
        )
    )
    cut_udf = F.arrow_udf(
        _apply_cuts,
        "text binary, removed array<struct<start: int, end: int>>, removed_bytes int",
    )
    # Send only the affected texts to Python. Marking the UDF nondeterministic stops filter pushdown from duplicating it.
    edit = cut_udf.asNondeterministic()(
        F.when(F.col("cuts").isNotNull(), text_bytes("record.text")), "cuts"
    )
    record = (
        F.col("record")
        .withField("text", F.coalesce(F.col("edit.text").cast("string"), "record.text"))
        .withField("removed", F.coalesce("edit.removed", F.array()))
        .withField("removed_bytes", F.coalesce("edit.removed_bytes", F.lit(0)))
    )
    edited = (
        _keyed_records(documents)
        .join(cuts, DOC_KEY, "left")
        .select("record", edit.alias("edit"))
    )
    return edited.select(record.alias("record")).select("record.*")


def filter_kept_documents(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents retained by deduplication, with all their columns.

    ``dedup_results`` holds each row's document key and a ``kept`` flag. If several rows share a key, only the first
    is retained, ordered by their JSON representation.
    """
    by_key = dedup_results.groupBy(*DOC_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = as_lookup(
        by_key.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    records = _keyed_records(documents)
    retained = records.join(affected_keys, DOC_KEY, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*DOC_KEY).orderBy(F.to_json("record"))
        )
        ranked = records.join(duplicate_keys, DOC_KEY, "left_semi").withColumn(
            "position", row_number
        )
        retained = retained.unionByName(ranked.filter("position = 1").drop("position"))
    return retained.select("record.*")


def _keyed_records(documents: DataFrame) -> DataFrame:
    """Select the document key and the whole row, nested in a struct to avoid column name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("record"))


def _apply_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    edits = [None] * len(texts)
    for row, (text, spans) in enumerate(
        zip(texts.to_pylist(), cuts.to_pylist(), strict=True)
    ):
        if spans:
            removed = [
                _extend_over_separator(text, *span) for span in _merge_spans(spans)
            ]
            gaps = pairwise([(0, 0), *removed, (len(text), len(text))])
            new_text = b"".join(text[before[1] : after[0]] for before, after in gaps)
            edits[row] = (new_text, removed, len(text) - len(new_text))
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        edits,
        pa.struct(
            {
                "text": pa.binary(),
                "removed": pa.list_(span),
                "removed_bytes": pa.int32(),
            }
        ),
    )


def _merge_spans(spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Merge sorted spans that overlap or are at most one separator byte apart."""
    start, end = spans[0]["start"], spans[0]["end"]
    for span in spans:
        if span["start"] > end + 1:
            yield start, end
            start = span["start"]
        end = max(end, span["end"])
    yield start, end


def _extend_over_separator(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Extend a span over its trailing separator, or over the leading one if the span ends a line or the text."""
    if start > 0 and text[end : end + 1] in (b"", b"\n", b"\r"):
        return start - 1, end
    return start, min(end + 1, len(text))
