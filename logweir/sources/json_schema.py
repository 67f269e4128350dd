"""Parsing of JSON lines with a schema inferred from the full input.

Spark's JSON reader also infers fields from malformed lines, fails on duplicate keys, and treats ``Host`` as
``host``. Here only valid objects are used, a duplicate key takes its last value, and keys are case-sensitive.
"""

import re
from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from logweir.schema import CORRUPT_RECORD, LOG_FIELDS, LOGGED_NAME
from logweir.session import settings
from logweir.sources.json_records import parse_lines, parse_records

_SCHEMA_INFERENCE_CONF = {
    "spark.sql.caseSensitive": True,
    "spark.sql.variant.allowDuplicateKeys": True,
}

# Spark processes types recursively, so a few hundred levels of nesting would cause a stack overflow.
MAX_NESTING_DEPTH = 16

# Matches a JSON escape sequence, and captures it unless it is an unpaired surrogate.
_ESCAPE_PATTERN = r"(?i)(\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)|\\u...."

# A double can exactly represent every integer of up to this many digits.
_DOUBLE_DIGITS = 15


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema that fits all the JSON objects in ``line_text``, including their nested fields.

    A field falls back to string if it has mixed types, is always null, or exceeds ``MAX_NESTING_DEPTH``. Inference
    takes one pass, in which each task merges the types of its lines, so only one schema per task is shuffled.
    """
    valid_lines = parse_lines(lines.select("line_text"), StructType()).filter(
        "is_object"
    )
    with settings(lines.sparkSession, _SCHEMA_INFERENCE_CONF):
        (schema_ddl,) = valid_lines.agg(
            F.schema_of_variant_agg(_to_inferable_variant(F.col("line_text")))
        ).first()
    merged_type = DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", schema_ddl)
    )
    return StructType(
        _to_parquet_fields(merged_type) if isinstance(merged_type, StructType) else []
    )


def parse_with_inferred_schema(lines: DataFrame) -> DataFrame:
    """Parse each line into one column per inferred field. Lines that are not valid objects go to ``corrupt_record``.

    Most table readers are case-insensitive, so empty or colliding names get a suffix, as in ``Host~2``.
    The original field name is stored in each column's metadata.
    """
    schema = infer_schema(lines)
    column_names = _resolve_column_names(schema.names)
    temp_names = [f"_{index}" for index in range(len(schema))]
    with settings(lines.sparkSession, _SCHEMA_INFERENCE_CONF):
        records = parse_records(lines, schema, keep_broken=True).toDF(
            *temp_names, CORRUPT_RECORD
        )
    aliased_columns = (
        F.col(temp_name).alias(column_names[name], metadata={LOGGED_NAME: name})
        for temp_name, name in zip(temp_names, schema.names, strict=True)
    )
    return records.select(*aliased_columns, CORRUPT_RECORD)


def _to_inferable_variant(line: Column) -> Column:
    """Parse a line into a variant for schema inference, replacing fields that are nested too deeply with strings.

    Unpaired surrogates are not valid characters and are removed, so a field with one in its name is not loaded.
    """
    parsed = F.try_parse_json(
        F.when(
            line.contains("\\u"), F.regexp_replace(line, _ESCAPE_PATTERN, "$1")
        ).otherwise(line)
    )
    depth_limited = F.transform_values(
        parsed.cast(MapType(StringType(), VariantType())),
        lambda _, value: F.when(
            _is_within_nesting_limit(F.to_json(value)), value
        ).otherwise(F.lit("").cast(VariantType())),
    )
    is_flat = ~line.contains("[") & (F.locate("{", line, 2) == 0)
    return F.when(is_flat | _is_within_nesting_limit(line), parsed).otherwise(
        F.to_variant_object(depth_limited)
    )


def _is_within_nesting_limit(json_text: Column) -> Column:
    """Check whether valid JSON text is nested at most ``MAX_NESTING_DEPTH`` levels deep."""
    flat_pattern = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++'
    pattern = f"(?:{flat_pattern})*+"
    for _ in range(MAX_NESTING_DEPTH):
        pattern = rf"(?:{flat_pattern}|[\[{{]{pattern}[\]}}])*+"
    return json_text.rlike(rf"\A{pattern}\z")


def _resolve_column_names(names: Sequence[str]) -> dict[str, str]:
    """Map each field to a column name that is unique ignoring case. Fields in ``LOG_FIELDS`` keep their names."""
    used_names = {"", CORRUPT_RECORD}
    column_names = {}
    for name in sorted(names, key=lambda name: (name not in LOG_FIELDS, name)):
        candidates = chain([name], (f"{name}~{suffix}" for suffix in count(2)))
        column_names[name] = next(
            candidate
            for candidate in candidates
            if _fold_case(candidate) not in used_names
        )
        used_names.add(_fold_case(column_names[name]))
    return column_names


def _fold_case(name: str) -> str:
    return name.upper().lower()


def _to_parquet_fields(struct: StructType) -> list[StructField]:
    return [
        StructField(field.name, _to_parquet_type(field.dataType)) for field in struct
    ]


def _to_parquet_type(data_type: DataType) -> DataType:
    """Return a Parquet-compatible type. A struct with no fields, or with empty or colliding names, becomes a map."""
    if isinstance(data_type, StructType):
        fields = _to_parquet_fields(data_type)
        if (
            0
            < len({_fold_case(name) for name in data_type.names if name})
            == len(fields)
        ):
            return StructType(fields)
        field_types = {field.dataType for field in fields}
        return MapType(
            StringType(), field_types.pop() if len(field_types) == 1 else StringType()
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if isinstance(data_type, DecimalType):
        return (
            DecimalType(38, 0)
            if data_type.scale == 0 and data_type.precision > _DOUBLE_DIGITS
            else DoubleType()
        )
    return StringType() if isinstance(data_type, VariantType | NullType) else data_type
