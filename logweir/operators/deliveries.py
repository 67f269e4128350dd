"""Deduplication and upserts for records that shippers resend or later deliveries update."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.joins import broadcast_if_small
from logweir.schema import COLLECTED_SCHEMA, LOG_FIELDS


def deduplicate(logs_df: DataFrame) -> DataFrame:
    """Deduplicate on all log fields, keeping the earliest arrival and counting occurrences in ``copies``."""
    # Pack arrival time and id into one number. A struct would force a sort aggregate instead of a hash aggregate.
    arrival_order = F.unix_micros("received_at").cast("decimal(18, 0)") * Decimal(
        2**64
    ) + F.col("log_id")
    return (
        logs_df.groupBy(*LOG_FIELDS)
        .agg(
            F.min_by("log_id", arrival_order).alias("log_id"),
            F.min("received_at").alias("received_at"),
            F.count("*").alias("copies"),
        )
        .select(*COLLECTED_SCHEMA.names, "copies")
    )


def get_latest_versions(delivery_df: DataFrame) -> DataFrame:
    """Return the latest received version of each ``log_id``. Tasks drop older versions locally before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("log_id").orderBy(F.desc("received_at"))
    )
    return (
        delivery_df.withColumn("_recency", recency_rank)
        .filter(F.col("_recency") == 1)
        .drop("_recency")
    )


def get_new_logs(delivery_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the latest version of each delivered record whose ``log_id`` is not in ``history_df``."""
    return get_latest_versions(delivery_df).join(
        history_df.select("log_id"), "log_id", "left_anti"
    )


def select_upserts(delivery_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the latest versions that are new or newer than the target row, with its ``received_at`` as ``replaces``."""
    existing_df = target_df.select("log_id", F.col("received_at").alias("replaces"))
    joined_df = get_latest_versions(delivery_df).join(existing_df, "log_id", "left")
    return joined_df.filter(
        F.col("replaces").isNull() | (F.col("received_at") > F.col("replaces"))
    )


def apply_upserts(target_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Merge the output of :func:`select_upserts` into the target, overwriting whole rows, including with nulls.

    ``outcome`` records how the last upsert applied to a record affected its log fields: ``inserted``,
    ``updated`` or ``unchanged``. Small sets of updates are broadcast to avoid shuffling the target.
    """
    payload_cols = COLLECTED_SCHEMA.names[1:]
    is_new = F.col("replaces").isNull()
    inserts_df = upserts_df.filter(is_new).select(
        "log_id", *payload_cols, F.lit("inserted").alias("outcome")
    )
    updates_df = upserts_df.filter(~is_new).select(
        "log_id", *(F.col(name).alias(f"new_{name}") for name in payload_cols)
    )
    has_update = F.col("new_received_at").isNotNull()
    is_unchanged = F.struct(*LOG_FIELDS) == F.struct(
        *(F.col(f"new_{name}").alias(name) for name in LOG_FIELDS)
    )
    return (
        target_df.join(broadcast_if_small(updates_df), "log_id", "left")
        .select(
            "log_id",
            *(
                F.when(has_update, F.col(f"new_{name}"))
                .otherwise(F.col(name))
                .alias(name)
                for name in payload_cols
            ),
            F.when(~has_update, F.col("outcome"))
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
            .alias("outcome"),
        )
        .unionByName(inserts_df)
    )
