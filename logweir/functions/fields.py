"""Column expressions for individual log fields, shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.schema import ALLOWED_ENVS, UNKNOWN_ENV


def is_error() -> Column:
    """Return whether ``level`` is exactly ``ERROR``. A null level gives false, and the status code is ignored."""
    return F.expr("level <=> 'ERROR'")


def log_counts() -> list[Column]:
    """Return aggregate expressions for the row count (``logs``) and error count (``errors``)."""
    return [F.count("*").alias("logs"), F.count_if(is_error()).alias("errors")]


def normalise_env(env: Column, allowed_envs: Sequence[str] = ALLOWED_ENVS) -> Column:
    """Return the environment if it exactly matches one of ``allowed_envs``, otherwise ``unknown``."""
    return F.when(env.isin(*allowed_envs), env).otherwise(UNKNOWN_ENV)


def prevent_pushdown(expr: Column) -> Column:
    """Block predicate pushdown through an expensive expression without changing its value.

    Spark pushes a filter below a projection by inlining the projected expression, which is then evaluated twice
    per row. It does not push filters through the output of a generator.
    """
    return F.explode(F.array(expr))
