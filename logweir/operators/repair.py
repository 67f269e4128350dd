"""Record recovery for truncated JSON lines and known non-standard timestamp formats."""

import json
import re
from contextlib import suppress

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweir.functions.clock import parse_timestamp
from logweir.operators.cleaning import rejection_reason
from logweir.schema import LOG_FIELDS, project_log_schema
from logweir.sources.json_records import parse_lines

REPAIR_TYPES = ("closed", "retimed", "both")

_DAY_FIRST_PATTERN = r"\A(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d:\d\d)\z"
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"

_OPENING, _COLON, _COMMA = (
    re.compile(rf"[ \t\r\n]*{re.escape(token)}[ \t\r\n]*") for token in "{:,"
)


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return the original lines that cleaning would reject, each with its ``repair`` type and recovered record.

    ``closed``: malformed JSON is closed at the last comma that yields a valid object. Anything after that comma is
    dropped, since a truncated value is indistinguishable from a complete one.
    ``retimed``: the timestamp is parsed as ``dd.MM.yyyy HH:mm:ss`` (UTC) or as 13-digit epoch milliseconds.
    ``both``: the line needs both repairs.

    ``timestamp`` is returned parsed, and ``repair`` is null if the line still lacks a timestamp or a service.
    No shuffle is needed, and only the text of malformed lines is sent to the Python UDF.
    """
    line = F.col("line_text")
    was_object = F.col("_was_object")
    rejected_df = parse_lines(lines, project_log_schema("timestamp", "service")).where(
        rejection_reason().isNotNull()
    )
    repaired_json_df = rejected_df.withColumnRenamed("is_object", "_was_object").select(
        F.struct(*lines.columns).alias("_line"),
        was_object,
        F.coalesce(_close_truncated_json(F.when(~was_object, line)), line).alias(
            "line_text"
        ),
    )
    raw_timestamp = F.col("timestamp")
    epoch_timestamp = F.when(
        raw_timestamp.rlike(_EPOCH_MILLIS_PATTERN),
        F.timestamp_millis(raw_timestamp.try_cast("long")),
    )
    repair_type = (
        F.when(was_object, "retimed")
        .when(F.isnull("_readable"), "both")
        .otherwise("closed")
    )
    return (
        parse_lines(repaired_json_df)
        .withColumn("_readable", parse_timestamp("timestamp"))
        .withColumn(
            "_year_first",
            F.regexp_replace(raw_timestamp, _DAY_FIRST_PATTERN, "$3-$2-$1T$4"),
        )
        .withColumn(
            "timestamp",
            F.coalesce("_readable", parse_timestamp("_year_first"), epoch_timestamp),
        )
        .withColumn(
            "repair",
            F.when(F.isnotnull("timestamp") & F.isnotnull("service"), repair_type),
        )
        .select("_line.*", "repair", *LOG_FIELDS)
    )


def longest_object(line: str) -> str | None:
    """Return the longest non-empty JSON object formed by truncating the line before a comma and appending ``}``.

    Fields are parsed in one left-to-right pass, up to the first malformed field. Return None if no such object exists.
    """
    # Leave numbers as strings. ``int`` rejects NaN and Infinity, which are not valid JSON.
    decode = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=int
    ).raw_decode
    last_comma_index = None
    separator = _OPENING.match(line)
    with suppress(ValueError, RecursionError):
        while separator and line.startswith('"', separator.end()):
            _, key_end = decode(line, separator.end())
            if not (colon := _COLON.match(line, key_end)):
                break
            _, value_end = decode(line, colon.end())
            if separator := _COMMA.match(line, value_end):
                last_comma_index = line.index(",", value_end)
    return None if last_comma_index is None else line[:last_comma_index] + "}"


@F.pandas_udf(StringType())
def _close_truncated_json(lines: pd.Series) -> pd.Series:
    return lines.map(longest_object, na_action="ignore")
