"""End-to-end pipeline tests, with synthetic low-quality and duplicate documents targeting each stage."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logweir.llm.__main__ import main
from logweir.llm.queries import PACKING_VOCABULARY
from logweir.session import create_local_df
from logweir.sources.parquet import write_parquet
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    sort_rows,
    add_conflicting_columns,
    write_table,
)
from tests.support.results import records, collect_sorted_tuples

PASSAGE = generate_text(1000, 70)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 140)} | {
    140: generate_text(140, 3000),
    141: f"first {PASSAGE}",
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).replace(" ", " | ") for doc_id in range(200, 220)
}
EXACT_DUPLICATE_DOCS = {300: CLEAN_DOCS[100].replace(" ", "", 1)}
NEAR_DUPLICATE_DOCS = {400: f"{CLEAN_DOCS[140]} more"}
SUBSTRING_DUPLICATE_DOCS = {
    500: f"{generate_text(500, 90)} {PASSAGE} {generate_text(501, 90)}",
    501: generate_text(140, 200),
}
INPUT_DOCS = (
    CLEAN_DOCS
    | LOW_QUALITY_DOCS
    | EXACT_DUPLICATE_DOCS
    | NEAR_DUPLICATE_DOCS
    | SUBSTRING_DUPLICATE_DOCS
)
EXPECTED_DOCS = CLEAN_DOCS | {500: f"{generate_text(500, 90)} {generate_text(501, 90)}"}


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    write_table(
        create_local_df(spark, labels, "doc_id long, quality int"), tmp_path, "labels"
    )
    return write_table(make_docs_df(spark, INPUT_DOCS.items()), tmp_path, "documents")


def test_packed_sequences_decode_to_expected_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{PACKING_VOCABULARY}"
    )
    token_ids_by_doc = {}
    for row in records(corpus_pipeline.run(spark, corpus), "doc_id", "start"):
        token_ids_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == EXPECTED_DOCS


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus, tmp_path):
    input_df = make_docs_df(spark, [*INPUT_DOCS.items(), *EDGE_CASE_ROWS])
    docs_df = add_conflicting_columns(
        input_df.withColumns(
            {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
        )
    )
    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_parquet(stage(spark, docs_df, corpus), f"{tmp_path}/{name}")
        assert output_df.dtypes == expected_dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id")),
                    "doc_id",
                )
            ]
        )
        docs_df = output_df
    assert dropped_ids == [list(LOW_QUALITY_DOCS), [1, 2, 5, 300, None], [400], [501]]
    expected = {*EXPECTED_DOCS.items(), *(row for row in EDGE_CASE_ROWS if row[1])}
    assert sort_rows(
        collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars")
    ) == sort_rows((*row, len(row[1])) for row in expected)
    assert corpus_pipeline.pack(spark, docs_df, corpus).filter(
        "start = 0"
    ).count() == len(expected)


def test_passage_dedup_never_keeps_signatures_and_texts_on_disk_together(
    spark, corpus, held_files
):
    deduped_df = corpus_pipeline.remove_repeated_passages(
        spark,
        make_docs_df(spark, (CLEAN_DOCS | SUBSTRING_DUPLICATE_DOCS).items()),
        corpus,
    )
    assert dict(collect_sorted_tuples(deduped_df, "doc_id", "text")) == EXPECTED_DOCS
    columns_on_disk = [
        {name for columns in snapshot.values() for name in columns}
        & {"signature", "text"}
        for snapshot in held_files
    ]
    assert {"signature"} in columns_on_disk and {"text"} in columns_on_disk
    assert {"signature", "text"} not in columns_on_disk


def test_empty_corpus_produces_empty_output(spark, no_documents, tmp_path):
    write_table(
        create_local_df(spark, [], "doc_id long, quality int"), tmp_path, "labels"
    )
    assert corpus_pipeline.run(
        spark, write_table(no_documents, tmp_path, "documents")
    ).isEmpty()


def test_cli_runs_single_query(spark, corpus, tmp_path):
    main(["license_scan", corpus, f"{tmp_path}/scanned"])
    assert spark.read.parquet(f"{tmp_path}/scanned").count() == len(INPUT_DOCS)
