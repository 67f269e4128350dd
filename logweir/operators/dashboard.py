"""Dashboard datasets: filter options, and the KPIs and chart data for each selection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import round_two_decimals
from logweir.schema import SLICE_KEYS


def build_pick_lists(metrics_df: DataFrame) -> DataFrame:
    """Return the distinct services and environments that have metrics, each list sorted and numbered from 1."""
    position = F.row_number().over(Window.partitionBy("list_name").orderBy("choice"))
    return (
        metrics_df.unpivot([], list(SLICE_KEYS), "list_name", "choice")
        .filter(F.col("choice") != "")
        .distinct()
        .select("list_name", position.alias("position"), "choice")
    )


def filter_selected_slices(export_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return the rows of each selected slice, tagged with the selection's ``pick_id``."""
    return export_df.join(
        selections_df.select("pick_id", *SLICE_KEYS), list(SLICE_KEYS)
    )


def compute_slice_kpis(metrics_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Compute log count, mean response time and error rate per selection (0, null and null for an empty slice)."""
    kpis_df = (
        filter_selected_slices(metrics_df, selections_df)
        .groupBy("pick_id")
        .agg(
            F.sum("totalLogs").alias("totalLogs"),
            round_two_decimals(F.avg("avgResponseTime")).alias("avgResponseTime"),
            round_two_decimals(F.avg("errorRate")).alias("errorRate"),
        )
    )
    return (
        selections_df.select("pick_id", *SLICE_KEYS)
        .join(kpis_df, "pick_id", "left")
        .fillna(0, ["totalLogs"])
    )


def get_anomaly_trend(anomalies_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return chart data per selection: each anomaly's timestamp, response time and ``log_id``, if available."""
    id_cols = ["log_id"] if "log_id" in anomalies_df.columns else []
    return filter_selected_slices(anomalies_df, selections_df).select(
        "pick_id", *id_cols, "timestamp", "responseTime"
    )
