"""Find the spans of duplicate lines or paragraphs from their signatures."""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import Kernel, map_texts
from logweir.llm.collisions import KeyExtractor, find_key_collisions
from logweir.llm.documents import DOC_KEY, SPAN_KEY
from logweir.llm.kernels.texts import TextSpans, TextBatch, parent_indices
from logweir.llm.workspace import Workspace, workspace

UNIT_SCHEMA = "start int, end int, digest binary"


class DuplicateSearch:
    """Generate duplicate candidates among *units*, such as paragraphs, and map verified matches back to spans.

    ``extract_units`` finds the units in the keyed ``texts``. Units with the same 128-bit digest are exact duplicates
    and collapse into one node. ``extract_keys`` derives a node's ``keys`` from its ``signature``, and nodes that share
    a key are ``members`` of a bucket. ``wanted`` holds one span per candidate node; only these texts need to be
    fetched. The signatures can be as large as the corpus, so they are released once the buckets are built.
    """

    def __init__(
        self,
        texts: DataFrame,
        extract_units: Kernel,
        extract_keys: KeyExtractor,
        work: Workspace,
    ):
        self._work = work
        signatures = map_texts(
            texts,
            extract_units,
            f"{UNIT_SCHEMA}, signature array<long>, keys int",
            DOC_KEY,
        )
        with workspace(texts.sparkSession, "buckets") as bucket_work:
            with workspace(texts.sparkSession, "signatures") as signature_work:
                units = signature_work.store(signatures)
                nodes, total_keys = bucket_work.store_counted(
                    distinct_units(units), weight="keys"
                )
                self._units = work.store(units.select(*SPAN_KEY, "digest"))
            members = bucket_work.store(
                find_key_collisions(
                    nodes.select("node", "signature", "keys"), extract_keys, total_keys
                )
            )
            bucket_sizes = bucket_work.store(
                members.groupBy("bucket").agg(F.count("*").alias("members"))
            )
            node_metadata = nodes.select("node", "digest", "place", "size", "copies")
            self._copied = work.store(node_metadata.filter("copies > 1"))
            self._candidates = work.store(
                node_metadata.join(members, "node", "left_semi")
            )
            weights = self._candidates.select(
                "node", "size", F.col("copies").alias("pull")
            )
            self.members = work.store(
                members.join(bucket_sizes, "bucket").join(weights, "node")
            )
        self.wanted = self._candidates.select("node", "place.*")

    def repeats(self, components: DataFrame) -> DataFrame:
        """Return the spans of all but the first unit in each group, given the ``components`` of similar nodes."""
        return find_duplicate_spans(
            self._units,
            self._copied,
            self._candidates.join(components, "node"),
            self._work,
        )


def build_unit_result(
    texts: TextBatch,
    lines: TextSpans,
    selected: np.ndarray,
    normalised: list[bytes],
    **extra_cols: Sequence,
):
    """Build a kernel result for the ``selected`` lines of a batch: the ``UNIT_SCHEMA`` columns plus ``extra_cols``."""
    row_idx = parent_indices(lines.bounds)[selected]
    return row_idx, {
        "start": lines.starts[selected] - texts.offsets[row_idx],
        "end": lines.ends[selected] - texts.offsets[row_idx],
        "digest": [xxhash.xxh3_128_digest(text) for text in normalised],
        **extra_cols,
    }


def distinct_units(units: DataFrame) -> DataFrame:
    """Return one ``node`` per digest with its first span (``place``), span ``size``, ``copies`` and extra columns."""
    distinct = units.groupBy("digest").agg(
        F.min(F.struct(*SPAN_KEY)).alias("place"),
        F.count("*").alias("copies"),
        *(
            F.first(name).alias(name)
            for name in units.drop(*SPAN_KEY, "digest").columns
        ),
    )
    size = F.col("place.end") - F.col("place.start")
    return distinct.withColumns({"node": F.monotonically_increasing_id(), "size": size})


def find_duplicate_spans(
    units: DataFrame, nodes: DataFrame, linked: DataFrame, work: Workspace
) -> DataFrame:
    """Return the spans of units after the first in their group. ``linked`` nodes must have a ``component`` column."""
    linked = linked.select("digest", "place", "component", F.lit(True))
    exact_copies = nodes.filter("copies > 1").select(
        "digest", "place", "node", F.lit(False)
    )
    duplicates = (
        linked.union(exact_copies)
        .toDF("digest", "place", "component", "is_linked")
        .groupBy("digest", "place")
    )
    duplicates = work.store(
        duplicates.agg(F.max_by("component", "is_linked").alias("component"))
    )
    first_spans = work.store(
        duplicates.groupBy("component").agg(F.min("place").alias("first"))
    )
    occurrences = units.join(
        duplicates.join(first_spans, "component").select("digest", "first"), "digest"
    )
    return occurrences.filter(is_after_span("first")).select(*SPAN_KEY)


def is_after_span(span_col: str) -> Column:
    """Return whether the row's span comes after the span in struct column ``span_col`` without overlapping it."""
    return F.struct(*DOC_KEY, "start") >= F.col(span_col).withField(
        "start", F.col(span_col)["end"]
    ).dropFields("end")
