"""Shared loaders that prepare warehouse tables as query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.anomalies import score_logs
from logweir.operators.cleaning import clean_logs, filter_measured_logs
from logweir.operators.deliveries import get_new_logs
from logweir.sources.tables import read_table


def load_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``raw_logs`` table without cleaning."""
    return read_table(spark, data_dir, "raw_logs")


def load_clean_logs(
    spark: SparkSession, data_dir: str, *, fill_missing: bool = True
) -> DataFrame:
    """Load and clean the raw logs."""
    return clean_logs(load_raw_logs(spark, data_dir), fill_missing=fill_missing)


def load_production_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned logs for the production environment."""
    return clean_logs(load_raw_logs(spark, data_dir).filter(F.col("env") == "prod"))


def load_measured_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs that have a service and a response time, regardless of timestamp validity."""
    return filter_measured_logs(load_raw_logs(spark, data_dir))


def load_scored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned logs and score each against its slice's rolling baseline, with a 20-row lookback."""
    return score_logs(load_clean_logs(spark, data_dir))


def load_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of the incoming batch that are not already in ``raw_logs``, without cleaning."""
    return get_new_logs(
        read_table(spark, data_dir, "incoming_logs"), load_raw_logs(spark, data_dir)
    )
