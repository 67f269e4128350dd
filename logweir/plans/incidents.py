"""Log analysis for operator-reported incidents.

An incident matches its service's cleaned logs between its start and end times. Open incidents have no upper bound.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import incidents
from logweir.plans import inputs
from logweir.sources.tables import read_table


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each incident's impact: affected requests, errors, failing hosts and time of the first error."""
    return incidents.compute_incident_impact(
        inputs.load_clean_logs(spark, data_dir, fill_missing=False),
        _load_incidents(spark, data_dir),
    )


def incident_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from each incident's start to its first anomaly, or null if none was detected."""
    return incidents.compute_detection_delays(
        inputs.load_scored_logs(spark, data_dir), _load_incidents(spark, data_dir)
    )


def incident_error_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hosts, environments or status codes most over-represented among each incident's errors."""
    return incidents.rank_error_attributes(
        inputs.load_clean_logs(spark, data_dir), _load_incidents(spark, data_dir)
    )


def detector_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts raised and incidents detected at each z-score threshold from 2 to 4."""
    return incidents.sweep_thresholds(
        inputs.load_scored_logs(spark, data_dir), _load_incidents(spark, data_dir)
    )


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")
