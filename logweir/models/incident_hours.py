"""A classifier that uses a service's logs to detect the hours in which operators would report an incident."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR, add_duration, time_bucket, time_bucket_start
from logweir.functions.fields import log_counts
from logweir.functions.numbers import logistic
from logweir.operators.incidents import is_before_incident_end
from logweir.session import materialize_with_metrics

# Pseudo-count that shrinks low-traffic hours towards the service's baseline.
_PRIOR_LOGS = 2


def score_incident_hours(
    clean_df: DataFrame, incidents_df: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Train on the hours before ``train_cutoff`` and return a ``score`` for each remaining service hour.

    The model is a logistic regression on how far the errors, 5xx responses and response times of an hour
    and its two neighbours exceed the service's training baseline. ``in_incident`` is the ground-truth
    label from the tickets; labels of the returned hours are never used for training.
    """
    is_train = F.col("hour_start") < F.lit(train_cutoff)
    labelled_df, metrics = materialize_with_metrics(
        _with_incident_label(_hourly_features(clean_df, is_train), incidents_df),
        labels=F.collect_set(F.when(is_train, F.col("in_incident"))),
    )
    # Training needs examples of both classes; otherwise fall back to the error rate.
    score = (
        _fit_logistic_regression(labelled_df.filter(is_train))
        if len(metrics["labels"]) == 2
        else F.col("errors") / F.col("logs")
    )
    return labelled_df.filter(~is_train).select(
        "service", "hour_start", "logs", "in_incident", score.alias("score")
    )


def _fit_logistic_regression(labelled_df: DataFrame) -> Column:
    """Fit the model and return the incident probability as a column expression over the ``signs`` features."""
    train_df = labelled_df.select(
        array_to_vector("signs").alias("features"),
        F.col("in_incident").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    terms = (
        F.col("signs")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return logistic(sum(terms, F.lit(model.intercept)))


def _hourly_features(clean_df: DataFrame, is_train: Column) -> DataFrame:
    """Build the ``signs`` features per service and hour: excess over baseline per log, in 1- and 3-hour windows."""
    by_service = Window.partitionBy("service")
    rolling_window = by_service.orderBy("hour").rangeBetween(-1, 1)
    denominators = {"errors": "logs", "faults": "logs", "log_rt": "timed"}

    def compute_excess(total: str, count: str) -> Column:
        train_mean = F.try_divide(
            *(
                F.sum(F.when(is_train, F.col(name))).over(by_service)
                for name in (total, count)
            )
        )
        overall_mean = F.try_divide(
            F.sum(total).over(by_service), F.sum(count).over(by_service)
        )
        return F.coalesce(
            F.col(total) - F.col(count) * F.coalesce(train_mean, overall_mean),
            F.lit(0.0),
        )

    features = [
        F.col(f"excess_{total}") / (F.col(count) + _PRIOR_LOGS)
        for total, count in denominators.items()
    ]
    features += [
        F.sum(f"excess_{total}").over(rolling_window)
        / (F.sum(count).over(rolling_window) + _PRIOR_LOGS)
        for total, count in denominators.items()
    ]
    return (
        clean_df.groupBy("service", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(
            *log_counts(),
            F.count_if(F.col("statusCode").between(500, 599)).alias("faults"),
            F.sum(F.log("responseTime")).alias("log_rt"),
            F.count_if(F.col("responseTime") > 0).alias("timed"),
        )
        .withColumn("hour_start", time_bucket_start("hour", HOUR))
        .withColumns(
            {
                f"excess_{total}": compute_excess(total, count)
                for total, count in denominators.items()
            }
        )
        .select(
            "service", "hour_start", "logs", "errors", F.array(*features).alias("signs")
        )
    )


def _with_incident_label(features_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Add ``in_incident``: whether any of the service's incidents overlaps the hour for a non-zero duration."""
    hour_start = F.col("hour_start").outer()
    overlapping_df = incidents_df.withColumnRenamed("service", "reported").filter(
        (F.col("reported") == F.col("case.service").outer())
        & (F.col("started_at") < add_duration(hour_start, HOUR))
        & is_before_incident_end(F.col("started_at"))
        & is_before_incident_end(hour_start)
    )
    return features_df.alias("case").withColumn("in_incident", overlapping_df.exists())
