"""Encode arbitrary strings as partition folder names for exports.

Service names are unvalidated, and a name that the file system rejects must not fail an export. Only unsafe values
are replaced with a short surrogate; a small lookup table next to the partition folders maps them back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import broadcast_if_small

SURROGATE_PREFIX = "~sha256~"

# The common file name length limit, and the characters that Spark percent-encodes as three bytes, such as %2F.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def encode_partition_values(
    df: DataFrame, columns: Sequence[str], *, ascii_only: bool
) -> DataFrame:
    """Cast ``columns`` to strings, substituting surrogates only for values that are unsafe as folder names."""
    return df.withColumns(
        {
            name: F.when(
                _needs_surrogate(name, ascii_only), _to_surrogate(_as_string(name))
            ).otherwise(_as_string(name))
            for name in columns
        }
    )


def build_surrogate_lookup(
    df: DataFrame, columns: Sequence[str], *, ascii_only: bool
) -> DataFrame:
    """Map each surrogate (``stand_in``) from :func:`encode_partition_values` to its original value (``meaning``)."""
    unsafe_values = F.array(
        *(
            F.when(_needs_surrogate(name, ascii_only), _as_string(name))
            for name in columns
        )
    )
    originals_df = (
        df.select(F.explode(unsafe_values).alias("meaning")).dropna().distinct()
    )
    return originals_df.select(
        _to_surrogate(F.col("meaning")).alias("stand_in"), "meaning"
    )


def decode_partition_values(
    df: DataFrame, columns: Sequence[str], surrogates: DataFrame
) -> DataFrame:
    """Restore the original partition values using a table from :func:`build_surrogate_lookup`."""
    lookup = broadcast_if_small(surrogates.toDF("_stand_in", "_meaning"))
    for name in columns:
        joined_df = df.join(lookup, F.col(name) == F.col("_stand_in"), "left")
        df = joined_df.withColumn(name, F.coalesce("_meaning", name)).drop(
            *lookup.columns
        )
    return df


def partition_key_from_values(columns: Sequence[str]) -> Column:
    """Hash the original values in ``columns`` to a key that identifies their partition, with or without surrogates."""
    return F.xxhash64(*(_to_surrogate(_as_string(name)) for name in columns))


def partition_key_from_folder(columns: Sequence[str]) -> Column:
    """Compute the same key as :func:`partition_key_from_values` from the encoded folder names in ``columns``."""
    names = map(_as_string, columns)
    return F.xxhash64(
        *(
            F.when(name.startswith(SURROGATE_PREFIX), name).otherwise(
                _to_surrogate(name)
            )
            for name in names
        )
    )


def _needs_surrogate(column: str, ascii_only: bool) -> Column:
    """Check whether the value is an invalid folder name or would be misread as a null or a surrogate."""
    value = _as_string(column)
    num_bytes = F.octet_length(value)
    max_bytes = _MAX_NAME_BYTES - len(f"{column}=".encode())
    too_long = (num_bytes * 3 > max_bytes) & (
        num_bytes + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN)) > max_bytes
    )
    has_invalid_chars = value.contains("\0") | (
        num_bytes > F.length(value) if ascii_only else ~F.is_valid_utf8(value)
    )
    return (
        too_long
        | has_invalid_chars
        | (value == _NULL_PARTITION_NAME)
        | value.startswith(SURROGATE_PREFIX)
    )


def _to_surrogate(value: Column) -> Column:
    return F.concat(F.lit(SURROGATE_PREFIX), F.sha2(value, 256))


def _as_string(column: str) -> Column:
    return F.col(column).cast("string")
