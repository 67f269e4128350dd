"""Conform records with an inferred schema to a fixed schema, regardless of the source fields and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from logweir.functions.numbers import parse_double, parse_long
from logweir.schema import CORRUPT_RECORD, LOG_FIELDS, LOGGED_NAME


def conform_to_schema(records_df: DataFrame) -> DataFrame:
    """Return the eight declared fields, with other non-null fields listed in ``extra_fields`` and as JSON in ``extras``.

    In numeric fields, strings that are valid JSON numbers are parsed. In string fields, values of other types are
    serialized as JSON. For lines that are not JSON objects, only ``corrupt_record`` is populated.
    """
    aliases = {
        field.metadata.get(LOGGED_NAME): f"_{index}"
        for index, field in enumerate(records_df.schema)
    }
    renamed_df = records_df.toDF(*aliases.values())
    corrupt_record = F.col(aliases.pop(None))

    def get_as_string(name: str) -> Column:
        if name not in aliases:
            return F.lit(None).cast("string")
        is_atomic = isinstance(renamed_df.schema[aliases[name]].dataType, AtomicType)
        return (
            F.col(aliases[name]).cast("string")
            if is_atomic
            else F.to_json(aliases[name])
        )

    declared_cols = {name: get_as_string(name) for name in LOG_FIELDS}
    declared_cols["responseTime"] = parse_double(declared_cols["responseTime"])
    declared_cols["statusCode"] = parse_long(declared_cols["statusCode"])
    extra_names = sorted(aliases.keys() - declared_cols.keys())
    extra_fields = F.concat_ws(
        ",", *(F.when(F.isnotnull(aliases[name]), name) for name in extra_names)
    )
    extras_json = F.to_json(
        F.struct(*(F.col(aliases[name]).alias(name) for name in extra_names)),
        {"ignoreNullFields": "true"},
    )
    return renamed_df.select(
        *(column.alias(name) for name, column in declared_cols.items()),
        F.when(corrupt_record.isNull(), extra_fields).alias("extra_fields"),
        F.when(corrupt_record.isNull(), extras_json).alias("extras"),
        corrupt_record.alias(CORRUPT_RECORD),
    )
