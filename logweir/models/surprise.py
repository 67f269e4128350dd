"""Unsupervised anomaly scoring of each log relative to its service.

The model is a small Bayesian network per service, with probability tables estimated from counts: status
code, level given status, response time given whether the log is an error, host, and hour of day. A
feature's surprise is its negative log2 probability minus the entropy of its distribution. This keeps
scores comparable between a service with a thousand hosts and one with two.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import parse_timestamp, utc_hour
from logweir.functions.fields import prevent_pushdown, is_error
from logweir.functions.numbers import fingerprint, log_bin
from logweir.operators.joins import as_lookup, broadcast_if_small, size_in_bytes
from logweir.session import materialize, materialize_with_metrics


def score_surprise(logs_df: DataFrame) -> DataFrame:
    """Add ``score`` (in bits, with mean 0) and ``main_reason`` (the top contributing feature) to raw logs.

    Missing or unparseable fields are treated as a category of their own, so every log gets a score.
    """
    enriched_df = logs_df.withColumn(
        "_instant", prevent_pushdown(parse_timestamp("timestamp"))
    )
    features = _feature_hashes()
    for name, lookup_df in _fit_surprise_lookups(enriched_df, features).items():
        join_condition = features[name]["outcome"] == F.col("_outcome")
        enriched_df = enriched_df.join(
            lookup_df.toDF("_outcome", f"_{name}"), join_condition, "left"
        ).drop("_outcome")
    contributions = (
        F.struct(F.col(f"_{name}").alias("bits"), F.lit(name).alias("trait"))
        for name in features
    )
    return enriched_df.select(
        *logs_df.columns,
        sum(F.col(f"_{name}") for name in features).alias("score"),
        F.greatest(*contributions)["trait"].alias("main_reason"),
    )


def _feature_hashes() -> dict[str, Column]:
    """Hash each feature's conditioning columns, both alone (``context``) and with its value (``outcome``)."""
    feature_columns = {
        "status": [F.col("statusCode")],
        "level": [F.col("statusCode"), F.col("level")],
        "response_time": [is_error(), log_bin(F.col("responseTime"), 2)],
        "host": [F.col("host")],
        "hour": [utc_hour("_instant")],
    }
    return {
        name: F.struct(
            F.lit(index).alias("trait"),
            fingerprint(F.col("service"), *columns[:-1]).alias("context"),
            fingerprint(F.col("service"), *columns).alias("outcome"),
        )
        for index, (name, columns) in enumerate(feature_columns.items())
    }


def _fit_surprise_lookups(
    logs_df: DataFrame, features: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Build a lookup per feature from ``outcome`` to ``bits``: its surprisal minus the entropy of its context.

    All features are counted in one scan. Each lookup is sized separately, so the small ones are still
    broadcast when the host lookup is too large.
    """
    observations_df = logs_df.select(F.inline(F.array(*features.values())))
    counts_df = materialize(
        observations_df.groupBy("trait", "context", "outcome").agg(
            F.count("*").alias("n")
        )
    )
    # The context's total count cancels out between the surprisal and the entropy, so both omit it.
    baseline_df = counts_df.groupBy("trait", "context").agg(
        (F.sum(F.col("n") * F.log2("n")) / F.sum("n")).alias("typical")
    )
    bits = (F.col("typical") - F.log2("n")).alias("bits")
    scores_df = counts_df.join(as_lookup(baseline_df), ["trait", "context"]).select(
        "trait", "outcome", bits
    )
    filters = {name: F.col("trait") == index for index, name in enumerate(features)}
    lookup_df, sizes = materialize_with_metrics(
        scores_df, **{name: size_in_bytes(scores_df, filters[name]) for name in filters}
    )
    return {
        name: broadcast_if_small(
            lookup_df.filter(filters[name]).drop("trait"), sizes[name]
        )
        for name in filters
    }
