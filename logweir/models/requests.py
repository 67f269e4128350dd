"""Per-request models of error probability and expected latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import log_bin, logistic, logit
from logweir.models.effects import EffectsModel

ERROR_RISK_MODEL = EffectsModel(
    coarse=[("statusCode",), ("latency_band",), ("service", "env")],
    fine=("host",),
    link=logit,
    inverse_link=logistic,
)
LOG_LATENCY_MODEL = EffectsModel(
    coarse=[("service",), ("env", "level", "statusCode")], fine=("host",)
)


def train_error_risk(df: DataFrame, model_path: str) -> None:
    """Train the error risk model on logs with a non-null level and save it to ``model_path``."""
    ERROR_RISK_MODEL.fit(
        _with_latency_band(df), (F.col("level") == "ERROR").cast("double"), model_path
    )


def predict_error_risk(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``error_chance`` from the saved model. The level and message are not used as features."""
    return ERROR_RISK_MODEL.predict(
        _with_latency_band(df), model_path, "error_chance"
    ).drop("latency_band")


def train_expected_latency(df: DataFrame, model_path: str) -> None:
    """Train the latency model on log-transformed positive response times and save it to ``model_path``."""
    LOG_LATENCY_MODEL.fit(
        df.filter(F.col("responseTime") > 0), F.log("responseTime"), model_path
    )


def predict_expected_latency(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``expected_rt`` from the saved model: the geometric mean latency of similar requests, in milliseconds."""
    return LOG_LATENCY_MODEL.predict(df, model_path, "expected_rt").withColumn(
        "expected_rt", F.exp("expected_rt")
    )


def _with_latency_band(df: DataFrame) -> DataFrame:
    return df.withColumn("latency_band", log_bin(F.col("responseTime"), 1))
