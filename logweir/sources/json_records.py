"""Strict parsing of lines that should each contain one JSON object.

Most log lines are *simple*: a flat object without escapes. These take a fast path, where a single regex validates
the line and each field is extracted by name, so fields that a job does not use cost nothing. Only the remaining
lines go through a JSON parser.
"""

import re
import secrets
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from logweir.functions.fields import prevent_pushdown
from logweir.functions.numbers import JSON_NUMBER
from logweir.schema import CORRUPT_RECORD, LOG_SCHEMA

# These two character classes list every character explicitly so that Java uses a lookup table. With many threads
# this is several times faster than a class with ranges or a negation.
_FIELD_NAME_PATTERN = f"[{string.ascii_letters}{string.digits}_]+"
_ASCII_CHAR_PATTERN = "[{}]".format(
    re.escape(
        "".join(chr(code) for code in range(0x20, 0x80) if chr(code) not in '"\\')
    )
)

_SIMPLE_STRING_PATTERN = rf'"{_ASCII_CHAR_PATTERN}*(?:"|[^\x00-\x7F][^"\\\x00-\x1F]*+")'
_SIMPLE_MEMBER_PATTERN = rf'"{_FIELD_NAME_PATTERN}": ?(?:{_SIMPLE_STRING_PATTERN}|{JSON_NUMBER}|null|true|false)'
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_MEMBER_PATTERN}(?:, ?{_SIMPLE_MEMBER_PATTERN})*+\}}\z"
)

# Captures the text up to the next numeric value outside a string (group 1), and the number itself (group 2).
_NEXT_NUMBER_PATTERN = rf'\G((?:"(?:{_ASCII_CHAR_PATTERN}+|\\.|[^"])*+"|[^"0123456789-])*+)((?>{JSON_NUMBER}))(?!\s*+:)'

# Used as the envelope's key and to mark numbers. Random, so that not even crafted input can contain it.
_NUMBER_MARKER = f"m{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_lines(lines: DataFrame, schema: StructType = LOG_SCHEMA) -> DataFrame:
    """Add the fields parsed from ``line_text``, and an ``is_object`` flag for lines that are one valid JSON object.

    A type mismatch in a numeric field sets only that field to null. A string field accepts any value as its JSON
    text, preserving the original formatting of numbers. If a line is not a valid object, all its fields are null.
    """
    return _decode_lines(lines, schema).select(
        *lines.columns, *_build_field_columns(schema), _is_object().alias("is_object")
    )


def parse_records(
    lines: DataFrame, schema: StructType = LOG_SCHEMA, *, keep_broken: bool = False
) -> DataFrame:
    """Parse like :func:`parse_lines`, but return only the schema's fields, which may have any names.

    With ``keep_broken``, append a ``corrupt_record`` column with the text of each line that is not a valid object.
    """
    corrupt_columns = (
        [F.when(~_is_object(), F.col("line_text")).alias(CORRUPT_RECORD)]
        if keep_broken
        else []
    )
    return _decode_lines(lines, schema).select(
        *_build_field_columns(schema), *corrupt_columns
    )


def parse_objects(lines: DataFrame) -> DataFrame:
    """Return the lines that are valid JSON objects, with their top-level values in a ``fields`` map.

    Duplicate keys are preserved in the map, in their original order.
    """
    return (
        lines.withColumn(
            "_envelope",
            _parse_with_envelope(
                F.col("line_text"), MapType(StringType(), VariantType())
            ),
        )
        .select(*lines.columns, prevent_pushdown(_unwrap_envelope()).alias("fields"))
        .filter(F.isnotnull("fields"))
    )


def _decode_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the text after the last occurrence of each field's key, and a parsed ``_record`` for non-simple lines.

    The JSON parser would reformat numbers and fail on a type mismatch, so numbers are passed to it as marked
    strings and every field is read as a string.
    """
    line = F.col("line_text")
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, _NUMBER_MARKER)]
    )
    marked_line = F.regexp_replace(
        line, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    suffix_columns = {
        f"_rest_{index}": (
            F.ltrim(F.substring_index(line, f'"{name}":', -1))
            if re.fullmatch(_FIELD_NAME_PATTERN, name)
            else line
        )
        for index, name in enumerate(schema.names)
    }
    envelope = prevent_pushdown(
        F.when(
            ~line.rlike(_SIMPLE_OBJECT_PATTERN),
            _parse_with_envelope(marked_line, string_schema),
        )
    )
    return lines.withColumn("_envelope", envelope).withColumns(
        {"_record": _unwrap_envelope(), **suffix_columns}
    )


def _is_object() -> Column:
    return F.when(F.isnull("_envelope"), F.isnotnull("line_text")).otherwise(
        F.isnotnull("_record")
    )


def _build_field_columns(schema: StructType) -> list[Column]:
    return [
        F.when(
            F.isnull("_envelope"),
            _extract_simple_value(f"_rest_{index}", field.dataType),
        )
        .otherwise(_cast_parsed_value(F.col("_record")[field.name], field.dataType))
        .alias(field.name)
        for index, field in enumerate(schema)
    ]


def _extract_simple_value(suffix_column: str, data_type: DataType) -> Column:
    """Extract the value at the start of ``suffix_column``, which holds the whole line if the field is missing."""
    token = f"substring_index(substring_index({suffix_column}, ',', 1), '}}', 1)"
    if data_type == StringType():
        return F.expr(
            f"""CASE
            WHEN startswith({suffix_column}, '"') THEN substring_index(substring_index({suffix_column}, '"', 2), '"', -1)
            WHEN NOT (startswith({suffix_column}, '{{') OR startswith({suffix_column}, 'null')) THEN {token} END"""
        )
    return _cast_token(F.expr(token), data_type)


def _cast_parsed_value(text: Column, data_type: DataType) -> Column:
    """Strip the number markers from a field that was parsed as a string, and convert it to ``data_type``."""
    has_number = text.contains(_NUMBER_MARKER)
    unmarked = F.when(
        has_number,
        F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^m]++){_NUMBER_MARKER}"?', "$1"),
    ).otherwise(text)
    if data_type == StringType():
        return unmarked
    if isinstance(data_type, StructType | ArrayType | MapType):
        return F.from_json(
            unmarked, data_type, {"columnNameOfCorruptRecord": _NUMBER_MARKER}
        )
    return _cast_token(
        text if data_type == BooleanType() else F.when(has_number, unmarked), data_type
    )


def _cast_token(token: Column, data_type: DataType) -> Column:
    """Cast a number, ``true`` or ``false`` to ``data_type``, returning null on a type mismatch or overflow."""
    if isinstance(data_type, StructType | ArrayType | MapType):
        return F.lit(None).cast(data_type)
    return (
        F.when(token.isin("true", "false"), token == "true")
        if data_type == BooleanType()
        else token.try_cast(data_type)
    )


def _parse_with_envelope(line: Column, record_type: DataType) -> Column:
    """Parse the line inside an array, followed by a sentinel that is not reached if the line closes the envelope."""
    envelope_schema = (
        StructType().add(_NUMBER_MARKER, ArrayType(record_type)).add("fault", "string")
    )
    wrapped_line = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['),
        line,
        F.lit(f',{{"{_NUMBER_MARKER}":"end"}}]}}'),
    )
    return F.from_json(wrapped_line, envelope_schema, _STRICT_JSON_OPTIONS)


def _unwrap_envelope() -> Column:
    """Return the parsed record, or null unless ``_envelope`` is valid and holds only the record and the sentinel."""
    elements = f"_envelope.{_NUMBER_MARKER}"
    is_valid = f"_envelope.fault IS NULL AND size({elements}) = 2 AND get({elements}, 1)['{_NUMBER_MARKER}'] IS NOT NULL"
    return F.expr(f"CASE WHEN {is_valid} THEN get({elements}, 0) END")
