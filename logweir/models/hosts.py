"""Clustering of hosts by error rate and latency, so that similar hosts can be triaged together."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.fields import is_error
from logweir.session import materialize_with_metrics

_FEATURE_COLUMNS = ("error_share", "warn_share", "mean_log_rt")

# A smaller standard deviation is rounding error, which standardising would amplify into a spurious feature.
_MIN_SPREAD = 1e-12


def compute_host_features(logs_df: DataFrame) -> DataFrame:
    """Compute each host's error rate, warning rate and mean log response time, over positive response times."""
    return (
        logs_df.filter(F.col("host").isNotNull() & (F.col("responseTime") > 0))
        .groupBy("host")
        .agg(
            (F.count_if(is_error()) / F.count("*")).alias("error_share"),
            (F.count_if(F.col("level") == "WARN") / F.count("*")).alias("warn_share"),
            F.avg(F.log("responseTime")).alias("mean_log_rt"),
        )
    )


def cluster_hosts(
    logs_df: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each host's features and ``cluster``, from the lowest-cost k-means run on standardised features."""
    hosts_df, metrics = materialize_with_metrics(
        compute_host_features(logs_df),
        hosts=F.count("*"),
        means=F.array(*map(F.avg, _FEATURE_COLUMNS)),
        spreads=F.array(*map(F.stddev_pop, _FEATURE_COLUMNS)),
    )
    if metrics["hosts"] < 2:
        return hosts_df.withColumn("cluster", F.lit(0))
    scaled_features = (
        (F.col(feature) - mean) / stddev if stddev > _MIN_SPREAD else F.lit(0.0)
        for feature, mean, stddev in zip(
            _FEATURE_COLUMNS, metrics["means"], metrics["spreads"], strict=True
        )
    )
    features_df = hosts_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, tol=0.005)
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
