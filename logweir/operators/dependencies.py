"""Infer dependencies between services from their hourly failure patterns."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR, time_bucket
from logweir.functions.fields import log_counts
from logweir.functions.numbers import hash_bucket
from logweir.operators.graph import connected_components
from logweir.operators.joins import as_lookup
from logweir.session import materialize, materialize_with_metrics

SERVICES_PER_BLOCK = 64

_PAIR_SCHEMA = (
    "service_a string, service_b string, shared_hours bigint, correlation double"
)


def compute_error_correlations(clean_df: DataFrame, min_hours: int = 10) -> DataFrame:
    """Correlate hourly error rates for each pair of services with at least ``min_hours`` hours in common."""
    error_rates_df = _aggregate_hourly(clean_df).select(
        "service", "hour", (F.col("errors") / F.col("logs")).alias("value")
    )
    return correlate_overlapping_series(error_rates_df, min_hours)


def find_failure_domains(
    clean_df: DataFrame,
    min_errors: int = 3,
    min_error_rate: float = 0.5,
    min_hours: int = 2,
) -> DataFrame:
    """Group services into connected components, linking those that fail together in at least ``min_hours`` hours.

    A service fails in an hour if it has at least ``min_errors`` errors and an error rate of ``min_error_rate`` or more.
    """
    hourly_df = materialize(_aggregate_hourly(clean_df))
    failures_df = hourly_df.where(
        (F.col("errors") >= min_errors)
        & (F.col("errors") >= min_error_rate * F.col("logs"))
    )
    nodes_df = hourly_df.select(F.col("service").alias("node")).distinct()
    return connected_components(
        nodes_df, find_co_failing_pairs(failures_df, min_hours)
    ).select(
        F.col("node").alias("service"),
        F.col("degree").alias("links"),
        F.col("component").alias("group_name"),
        F.count("*").over(Window.partitionBy("component")).alias("group_size"),
    )


def find_co_failing_pairs(failures_df: DataFrame, min_hours: int) -> DataFrame:
    """Return the service pairs that share at least ``min_hours`` hours, given rows of ``service`` and ``hour``.

    Uses prefix filtering: a qualifying pair must share an hour outside each service's ``min_hours - 1`` most frequent
    ones. Those hours generate no candidate pairs, so the cost of a fleet-wide outage is linear in its rows.
    """
    hour_counts_df = as_lookup(
        failures_df.groupBy("hour").agg(F.count("*").alias("crowd"))
    )
    hours_by_frequency = F.sort_array(F.collect_list(F.struct("crowd", "hour")))["hour"]
    services_df = (
        failures_df.join(hour_counts_df, "hour")
        .groupBy("service")
        .agg(hours_by_frequency.alias("hours"))
    )
    services_df = materialize(services_df.where(F.size("hours") >= min_hours))
    prefixes_df = services_df.select(
        "service", F.explode(F.slice("hours", 1, F.size("hours") - min_hours + 1))
    )
    candidates_df = prefixes_df.toDF("service_a", "hour").join(
        prefixes_df.toDF("service_b", "hour"), "hour"
    )
    return (
        candidates_df.where(F.col("service_a") < F.col("service_b"))
        .select("service_a", "service_b")
        .distinct()
        .join(services_df.toDF("service_a", "hours_a"), "service_a")
        .join(services_df.toDF("service_b", "hours_b"), "service_b")
        .where(F.size(F.array_intersect("hours_a", "hours_b")) >= min_hours)
        .select("service_a", "service_b")
    )


def correlate_overlapping_series(
    series_df: DataFrame, min_hours: int, block_services: int = SERVICES_PER_BLOCK
) -> DataFrame:
    """Correlate ``value`` by ``hour`` for each pair of services with at least ``min_hours`` hours in common.

    A self-join would emit every pair of services for every hour. Instead, services are hashed into blocks,
    and each task compares two blocks as matrices and emits only the pairs that qualify.
    """
    eligible_df = series_df.withColumn(
        "hours", F.count("*").over(Window.partitionBy("service"))
    )
    eligible_df, metrics = materialize_with_metrics(
        eligible_df.where(F.col("hours") >= min_hours),
        services=F.approx_count_distinct("service"),
    )
    num_blocks = max(1, math.ceil(metrics["services"] / block_services))

    def correlate_blocks(
        block_pair: tuple[int, int], pdf: pd.DataFrame
    ) -> pd.DataFrame:
        pivoted_pdf = pdf.pivot(
            index="hour", columns="service", values="value"
        ).sort_index(axis="columns")
        block_ids = (
            pdf.groupby("service")["block"].first()[pivoted_pdf.columns].to_numpy()
        )
        is_present = pivoted_pdf.notna().to_numpy(dtype=float)
        shared_hours = (is_present.T @ is_present).astype(np.int64)
        in_block_pair = (block_ids[:, None] != block_ids) | (
            block_pair[0] == block_pair[1]
        )
        idx_a, idx_b = np.nonzero(
            np.triu(in_block_pair & (shared_hours >= min_hours), k=1)
        )
        return pd.DataFrame(
            {
                "service_a": pivoted_pdf.columns[idx_a],
                "service_b": pivoted_pdf.columns[idx_b],
                "shared_hours": shared_hours[idx_a, idx_b],
                "correlation": pivoted_pdf.corr().to_numpy()[idx_a, idx_b],
            }
        )

    return (
        eligible_df.select(
            "service",
            "hour",
            "value",
            hash_bucket(num_blocks, "service").alias("block"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .groupBy(F.least("block", "other"), F.greatest("block", "other"))
        .applyInPandas(correlate_blocks, _PAIR_SCHEMA)
    )


def _aggregate_hourly(clean_df: DataFrame) -> DataFrame:
    return clean_df.groupBy(
        "service", time_bucket("timestamp", HOUR).alias("hour")
    ).agg(*log_counts())
