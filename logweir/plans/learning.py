"""Machine learning queries that fit models on historical logs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.models import forecast, requests
from logweir.models.hosts import cluster_hosts
from logweir.models.incident_hours import score_incident_hours
from logweir.models.root_cause import rank_root_causes
from logweir.models.surprise import score_surprise
from logweir.models.templates import assign_templates
from logweir.operators.cleaning import clean_logs
from logweir.plans import inputs
from logweir.session import create_scratch_folder
from logweir.sources.tables import read_table

TRAINED_UNTIL = datetime(2024, 3, 2, tzinfo=UTC)


def host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into four clusters by error and latency profile so that similar hosts can be triaged together."""
    return cluster_hosts(inputs.load_raw_logs(spark, data_dir))


def error_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new log's error probability without using its level, and return it with the actual label.

    The model is trained on historical logs and saved. It is intended for logs with a missing or unreliable level.
    """
    model_dir = create_scratch_folder(spark, "error-risk")
    requests.train_error_risk(inputs.load_raw_logs(spark, data_dir), model_dir)
    predictions = requests.predict_error_risk(
        inputs.load_new_logs(spark, data_dir), model_dir
    )
    return predictions.select(
        "log_id", (F.col("level") == "ERROR").alias("is_error"), "error_chance"
    )


def expected_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual response time for each new log.

    The model is trained on historical logs and saved. Its features are service, environment, level, status and host.
    """
    model_dir = create_scratch_folder(spark, "expected-latency")
    requests.train_expected_latency(inputs.load_raw_logs(spark, data_dir), model_dir)
    predictions = requests.predict_expected_latency(
        inputs.load_new_logs(spark, data_dir), model_dir
    )
    return predictions.select("log_id", "responseTime", "expected_rt")


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each service's hourly traffic for the next day and add the actuals from the incoming batch."""
    history = inputs.load_raw_logs(spark, data_dir)
    predictions = forecast.forecast_traffic(
        clean_logs(history), forecast.History.of(history)
    )
    return forecast.with_actuals(
        predictions, clean_logs(inputs.load_new_logs(spark, data_dir))
    )


def incident_hour_model(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Score each service-hour from ``trained_until`` onward by its similarity to incidents before that cutoff."""
    return score_incident_hours(
        inputs.load_clean_logs(spark, data_dir),
        read_table(spark, data_dir, "incidents"),
        trained_until,
    )


def mined_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log message a mined template that also masks variable tokens and stack traces."""
    return assign_templates(
        inputs.load_raw_logs(spark, data_dir).select("log_id", "service", "message")
    )


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log with an anomaly score relative to its service, and its most anomalous feature."""
    return score_surprise(
        inputs.load_raw_logs(spark, data_dir).drop("message", "env", "received_at")
    )


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services as likely root causes of cascading failures, based on the order in which they began to fail."""
    return rank_root_causes(
        inputs.load_clean_logs(spark, data_dir),
        read_table(spark, data_dir, "incidents"),
    )
