"""Small synthetic corpora and brute-force reference helpers for the tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import create_local_df

CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "version",
        "record",
        "node",
        "component",
        "digest",
        "start",
        "end",
        "cuts",
        "edit",
        "kept",
        "count",
    ),
    *(
        "row",
        "rank",
        "task",
        "length",
        "ids",
        "label",
        "labels",
        "score",
        "bucket",
        "slot",
        "bytes",
        "with.dot",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvwéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def add_typos(text: str, num_typos: int, seed: int) -> str:
    """Append a letter to `num_typos` randomly chosen words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_typos):
        words[index] += rng.choice("xyzq")
    return " ".join(words)


LONG_TEXT = generate_text(99, 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, LONG_TEXT),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (6, "倉庫 📦 \x00 Ünïcode text"),
    (6, "another text under the same id"),
    (None, generate_text(7, 60)),
    (None, None),
    (-(2**63), "one"),
]


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def make_docs_df_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_sql(query: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(query).to_arrow_table()


def write_table(df: DataFrame, data_dir, table_name: str) -> str:
    pq.write_table(df.toArrow(), f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def find_connected_components(items: Sequence, is_linked: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component, using an all-pairs comparison."""
    component_ids = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if component_ids[i] != component_ids[j] and is_linked(items[i], items[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids
