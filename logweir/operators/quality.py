"""Data quality profiling of logs against the expected schema and values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweir.functions.clock import parse_timestamp
from logweir.functions.fields import normalise_env
from logweir.schema import (
    ALLOWED_ENVS,
    EXPECTED_ENVS,
    EXPECTED_LEVELS,
    LOG_FIELDS,
    LOG_SCHEMA,
)
from logweir.session import materialize


def profile_fields(logs: DataFrame) -> DataFrame:
    """Count the null, empty, distinct and out-of-domain values of each log field.

    Value counts for all fields are computed in a single scan; the checks then run once per distinct value.
    """
    field = F.col("field")
    text = F.col("text")
    number = F.col("number")
    count = F.col("count")
    domain_violations = {
        "timestamp": text.isNotNull() & parse_timestamp("text").isNull(),
        "level": ~text.isin(*EXPECTED_LEVELS),
        "env": ~text.isin(*EXPECTED_ENVS),
        "responseTime": number < 0,
        "statusCode": ~number.between(100, 599),
    }
    is_unexpected = F.coalesce(
        *(
            F.when(field == LOG_FIELDS.index(name), condition)
            for name, condition in domain_violations.items()
        )
    )
    is_missing = text.isNull() & number.isNull()
    profile_df = (
        logs.select(F.inline(F.array(*map(_to_field_struct, LOG_FIELDS))))
        .groupBy("field", "text", "number")
        .count()
        .groupBy(field.alias("index"))
        .agg(
            F.sum(count).alias("logs"),
            F.sum(F.when(is_missing, count)).alias("null_values"),
            F.sum(F.when(text == "", count)).alias("empty_values"),
            F.count_if(~is_missing).alias("distinct_values"),
            F.sum(F.when(is_unexpected, count)).alias("unexpected_values"),
        )
    )
    fields_df = logs.sparkSession.tvf.posexplode(F.lit(list(LOG_FIELDS))).toDF(
        "index", "field"
    )
    return fields_df.join(profile_df, "index", "left").drop("index").fillna(0)


def audit_envs(
    logs: DataFrame, allowed_envs: Sequence[str] = ALLOWED_ENVS
) -> DataFrame:
    """List each raw environment name with its normalised value and its log and service counts."""
    by_env = logs.groupBy(F.col("env").alias("raw_env"))
    counts_df = materialize(
        by_env.agg(
            F.count("*").alias("logs"), F.count_distinct("service").alias("services")
        )
    )
    return counts_df.select(
        "raw_env",
        normalise_env(F.col("raw_env"), allowed_envs).alias("clean_env"),
        "logs",
        "services",
        (F.col("logs") / counts_df.agg(F.sum("logs")).scalar()).alias("share"),
    )


def compute_volume_by_level(logs: DataFrame) -> DataFrame:
    """Compute log count, message bytes and share of total bytes per service and log level."""
    message_bytes = F.coalesce(F.octet_length("message"), F.lit(0))
    volumes_df = materialize(
        logs.groupBy("service", "level").agg(
            F.count("*").alias("logs"),
            F.sum(message_bytes).alias("message_bytes"),
            F.max(message_bytes).alias("largest_bytes"),
        )
    )
    return volumes_df.withColumn(
        "share",
        F.try_divide("message_bytes", volumes_df.agg(F.sum("message_bytes")).scalar()),
    )


def infer_field_types(parsed_df: DataFrame) -> DataFrame:
    """Infer a common data type for each key in the ``fields`` map of parsed JSON objects.

    Unlike Spark's schema inference, this matches names exactly, counts non-null values (``filled``), and scales
    to any number of fields because it represents them as rows instead of columns.
    """
    field_name = F.col("entry.key")
    value_type = F.col("kind")
    value_types = F.col("kinds")
    has_later_duplicate = F.array_position("names_backwards", field_name) < F.size(
        "names_backwards"
    ) - F.col("index")
    simplified_type = (
        F.when(value_type == "BIGINT", "long")
        .when(value_type.startswith("DECIMAL") | (value_type == "DOUBLE"), "double")
        .when(value_type == "BOOLEAN", "boolean")
        .when(value_type.startswith("OBJECT"), "struct")
        .when(value_type.startswith("ARRAY"), "array")
        .when(value_type != "VOID", "string")
    )
    common_type = F.when(F.size(value_types) == 1, F.get(value_types, 0)).when(
        value_types == F.lit(["double", "long"]), "double"
    )
    return (
        parsed_df.withColumn("names_backwards", F.reverse(F.map_keys("fields")))
        .select(
            "names_backwards",
            F.posexplode(F.map_entries("fields")).alias("index", "entry"),
        )
        .filter(~has_later_duplicate)
        .groupBy(
            field_name.alias("field"),
            F.schema_of_variant(F.col("entry.value")).alias("kind"),
        )
        .count()
        .withColumn("kind", simplified_type)
        .groupBy("field")
        .agg(
            F.sort_array(F.collect_set(value_type)).alias("kinds"),
            F.sum(F.when(value_type.isNotNull(), F.col("count")).otherwise(0)).alias(
                "filled"
            ),
        )
        .select(
            "field",
            common_type.otherwise("string").alias("data_type"),
            "filled",
            F.col("field").isin(*LOG_FIELDS).alias("declared"),
        )
    )


def _to_field_struct(name: str) -> Column:
    """Wrap a log field in a struct with a uniform schema: the field's index, and its value as text or a number."""
    is_text = LOG_SCHEMA[name].dataType == StringType()
    text, number = (F.col(name), F.lit(None)) if is_text else (F.lit(None), F.col(name))
    return F.struct(
        F.lit(LOG_FIELDS.index(name)).alias("field"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
