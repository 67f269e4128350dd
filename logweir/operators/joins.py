"""Broadcast, salted and null-safe joins between logs and lookup tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweir.session import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20

# Conservative per-field size estimate, covering the row slot and hash table overhead.
_FIELD_BYTES = 24

# Only keys with more than this fraction of the rows are salted, which bounds the number of hot keys.
_HOT_KEY_SHARE = 1 / 16_384


def size_in_bytes(rows: DataFrame, only: Column | None = None) -> Column:
    """Return an aggregate that estimates the broadcast size of a DataFrame of numeric and string columns.

    If ``only`` is given, only rows matching that condition are counted.
    """
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols)
    row_size = sum(lengths, F.lit(_FIELD_BYTES * len(rows.columns)))
    return F.coalesce(
        F.sum(row_size if only is None else F.when(only, row_size)), F.lit(0)
    )


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits within ``MAX_BROADCAST_BYTES``, to avoid shuffling hot keys.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    if size is None:
        size = rows.agg(size_in_bytes(rows)).first()[0]
    return F.broadcast(rows) if size <= MAX_BROADCAST_BYTES else rows


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table, estimate its size in the same pass, and add a broadcast hint if it is small.

    Materializing also helps large tables: AQE cannot split a hot key in a join that directly follows an aggregation.
    """
    lookup_df, metrics = materialize_with_metrics(rows, size=size_in_bytes(rows))
    return broadcast_if_small(lookup_df, metrics["size"])


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int = 100_000
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` of any size, handling skew in the join ``key``, including nulls.

    A small lookup is broadcast. Otherwise the keys in ``rows`` are counted first, and each hot key is salted in
    proportion to its row count. Only the lookup rows for hot keys are replicated.
    """
    lookup_df, lookup_metrics = materialize_with_metrics(
        lookup, size=size_in_bytes(lookup)
    )
    if lookup_metrics["size"] <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, "left")

    key_hash = F.xxhash64(key).alias("_code")
    num_salts = F.coalesce("_salts", F.lit(1))
    key_counts_df, count_metrics = materialize_with_metrics(
        rows.groupBy(key_hash).count(), rows=F.sum("count")
    )
    required_salts = F.ceil(
        F.col("count")
        / max(rows_per_salt, (count_metrics["rows"] or 0) * _HOT_KEY_SHARE)
    )
    hot_keys_df = F.broadcast(
        key_counts_df.filter(required_salts > 1).select(
            "_code", required_salts.alias("_salts")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys_df, "_code", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [key, "_salt"], "left").drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
