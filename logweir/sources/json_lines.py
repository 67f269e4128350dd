"""Read and write JSON Lines log files.

Lines are read as text and parsed by :mod:`logweir.sources.json_records`. Spark's JSON file reader is too permissive
for logs: it expands an array into any number of records, ignores trailing content after an object, and keeps some
fields of a malformed record. Here every non-blank line produces exactly one record.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.schema import CORRUPT_RECORD, LOG_SCHEMA
from logweir.sources import filesystem
from logweir.sources.json_records import parse_records
from logweir.sources.json_schema import parse_with_inferred_schema
from logweir.sources.listing import batched_listing, list_input_files

LOG_FILE_GLOB = "*.json"

# Session config for jobs that parse files. Spark's default file open cost of 4 MB is far too high for JSON
# and causes skew: tasks with larger files get several times as many lines as the others.
BALANCED_READ_CONF = {"spark.sql.files.openCostInBytes": "256k"}

# A large log file may be stored as a partition folder of part files, named with this prefix plus the file name.
_PARTITION_PREFIX = "file_name="
_GLOB_METACHAR_PATTERN = r"[][{}*?\\]"


def read_logs(
    spark: SparkSession, path: str, schema: StructType | None = LOG_SCHEMA
) -> DataFrame:
    """Read log records from a folder's ``*.json`` files, a single file or a glob.

    With ``schema=None``, the schema is inferred in an extra pass. The same lines produce records either way.
    """
    lines = read_lines(spark, path)
    return (
        parse_with_inferred_schema(lines).drop(CORRUPT_RECORD)
        if schema is None
        else parse_records(lines, schema)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines as ``line_text`` from a folder's ``*.json`` files, a single file or a glob."""
    with batched_listing(spark):
        text_df = spark.read.text(_resolve_input_paths(spark, path))
    return text_df.select(F.col("value").alias("line_text")).filter(_is_non_blank())


def list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` and directory ``entry`` (file or partition folder) of each log file in a folder."""
    _require_folder(spark, folder)
    segments = F.split("path", "/")
    parent, name = (
        _decode_file_name(F.element_at(segments, index)) for index in (-2, -1)
    )
    is_partitioned = parent.startswith(_PARTITION_PREFIX)
    return (
        list_input_files(read_lines(spark, folder))
        .select(
            F.when(is_partitioned, F.substr(parent, F.lit(len(_PARTITION_PREFIX) + 1)))
            .otherwise(name)
            .alias("file_name"),
            F.when(is_partitioned, parent).otherwise(name).alias("entry"),
        )
        .distinct()
    )


def read_lines_with_file_name(
    spark: SparkSession, folder: str, entries: Iterable[str] | None = None
) -> DataFrame:
    """Read a folder's non-blank log lines as ``file_name`` and ``line_text``, optionally limited to ``entries``."""
    _require_folder(spark, folder)
    if entries is None:
        paths = _resolve_input_paths(spark, folder)
    else:
        paths = [
            re.sub(_GLOB_METACHAR_PATTERN, r"\\\g<0>", f"{folder}/{entry}")
            for entry in entries
        ]
    with batched_listing(spark):
        return _named(spark.read.option("basePath", folder).text(paths))


def stream_lines_with_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_lines_with_file_name`, but stream ``*.json`` files as they arrive in the folder."""
    return _named(spark.readStream.option("pathGlobFilter", LOG_FILE_GLOB).text(folder))


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Keep rows with a ``.json`` ``file_name`` and non-blank ``line_text``, matching the file readers."""
    return lines.filter(F.col("file_name").endswith(".json") & _is_non_blank())


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` to a new folder as text files partitioned by ``file_name``.

    Each file becomes a folder of part files, so multiple tasks can write a large one without a shuffle.
    """
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(folder)


def write_logs(logs: DataFrame, folder: str) -> None:
    """Overwrite the folder with one JSON object per row, including null fields."""
    logs.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not filesystem.is_folder(spark, folder):
        raise FileNotFoundError(f"There is no folder of log files at {folder}.")


def _resolve_input_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths to read: a file or glob as given, or a folder's log file glob (empty if it has no logs)."""
    if not filesystem.has_match(spark, path):
        raise FileNotFoundError(f"There are no log files at {path}.")
    if not filesystem.is_folder(spark, path):
        return [path]
    pattern = f"{path}/{LOG_FILE_GLOB}"
    return [pattern] if filesystem.has_match(spark, pattern) else []


def _named(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a text source, dropping blank lines."""
    name = (
        F.col("file_name")
        if "file_name" in text_df.columns
        else _decode_file_name(F.col("_metadata.file_name"))
    )
    return text_df.select(
        name.alias("file_name"), F.col("value").alias("line_text")
    ).filter(_is_non_blank())


def _decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name reported by Spark."""
    return F.when(
        name.contains("%"), F.url_decode(F.regexp_replace(name, r"\+", "%2B"))
    ).otherwise(name)


def _is_non_blank() -> Column:
    """Check whether a line has more than spaces and tabs. The prefix check skips the regex for nearly all lines."""
    line = F.col("line_text")
    return line.startswith("{") | line.rlike(r"[^ \t]")
