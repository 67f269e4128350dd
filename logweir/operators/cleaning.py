"""Cleaning of raw log records, with rejection reasons for invalid ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import parse_timestamp, utc_date, utc_hour
from logweir.functions.fields import prevent_pushdown, normalise_env
from logweir.schema import ALLOWED_ENVS

REJECTION_REASONS = ("not_json", "no_timestamp", "bad_timestamp", "no_service")


def clean_logs(
    logs_df: DataFrame,
    allowed_envs: Sequence[str] = ALLOWED_ENVS,
    *,
    fill_missing: bool = True
) -> DataFrame:
    """Keep the records that have a service and a parseable timestamp, and normalise them.

    Parses ``timestamp`` and derives UTC ``date`` and ``hour`` columns from it. Environments outside
    ``allowed_envs`` become ``unknown``. Null response times and status codes are filled with 0. Zeros bias
    means and percentiles downwards, so pass ``fill_missing=False`` to leave them null.
    """
    date = utc_date("timestamp")
    hour = utc_hour("timestamp")
    clean_df = (
        logs_df.filter(F.isnotnull("service"))
        .withColumn("timestamp", prevent_pushdown(parse_timestamp("timestamp")))
        .filter(F.isnotnull("timestamp"))
        .withColumns(
            {
                "env": normalise_env(F.col("env"), allowed_envs),
                "date": date,
                "hour": hour,
            }
        )
    )
    numeric_cols = [
        name for name in ("responseTime", "statusCode") if name in logs_df.columns
    ]
    return clean_df.fillna(0, numeric_cols) if fill_missing else clean_df


def filter_measured_logs(
    logs_df: DataFrame, allowed_envs: Sequence[str] = ALLOWED_ENVS
) -> DataFrame:
    """Keep records with a service and a response time and normalise ``env``, for statistics that need no timestamp."""
    measured_df = logs_df.filter(F.isnotnull("service") & F.isnotnull("responseTime"))
    return measured_df.withColumn("env", normalise_env(F.col("env"), allowed_envs))


def rejection_reason() -> Column:
    """Return the first reason :func:`clean_logs` would drop a parsed line, or null if the line is valid."""
    conditions = (
        ~F.col("is_object"),
        F.isnull("timestamp"),
        F.isnull(parse_timestamp("timestamp")),
        F.isnull("service"),
    )
    return F.coalesce(
        *(
            F.when(condition, reason)
            for condition, reason in zip(conditions, REJECTION_REASONS, strict=True)
        )
    )
