"""An additive model over categorical factors, fitted from coarse to fine.

A prediction is an intercept plus one effect per factor, such as the status code or the host. Each factor is
fitted to the residuals of the earlier ones. Its effects are shrunk towards zero by empirical Bayes: the more
of the variance between its levels that noise can explain, the more rows a level needs. A rare or unseen host
therefore falls back to its service's estimate, and a factor with no signal has no effect.

Effects are stored in tables, so a factor can have any cardinality.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import broadcast_if_small, join_null_safe, size_in_bytes
from logweir.session import create_local_df, materialize_with_metrics
from logweir.sources.parquet import read_parquet, write_parquet

# The columns whose value combinations define a factor's levels.
Factor = tuple[str, ...]

_INTERCEPT = "intercept"


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class EffectsModel:
    """A model whose factor effects are additive after applying the ``link`` function to the mean label.

    The ``coarse`` factors have a low combined cardinality, so they are all fitted from one scan of the logs.
    The ``fine`` factor, whose cardinality may grow with the data, needs a second scan.
    """

    coarse: Sequence[Factor]
    fine: Factor
    link: Callable[[Column], Column] = _identity
    inverse_link: Callable[[Column], Column] = _identity

    def fit(self, df: DataFrame, label: Column, path: str) -> None:
        """Fit the model on rows with a non-null ``label`` and write the effects table to ``path``."""
        terms = {"_rows": F.lit(1), "_total": label, "_squares": label * label}
        train_df = df.filter(F.isnotnull(label)).withColumns(terms)
        sums = {name: F.coalesce(F.sum(name), F.lit(0)) for name in terms}
        group_cols = dict.fromkeys(
            column for factor in self.coarse for column in factor
        )
        coarse_stats_df = train_df.groupBy(*group_cols).agg(
            *(total.alias(name) for name, total in sums.items())
        )
        coarse_stats_df, metrics = materialize_with_metrics(coarse_stats_df, **sums)

        intercept = self.link(
            (metrics["_total"] + self.inverse_link(F.lit(0.0))) / (metrics["_rows"] + 1)
        )
        effects: dict[Factor, DataFrame] = {}
        for factor in self.coarse:
            effects[factor] = self._fit_factor(
                _with_score(coarse_stats_df, intercept, effects), factor
            )
        effects[self.fine] = self._fit_factor(
            _with_score(train_df, intercept, effects), self.fine
        )

        model = create_local_df(
            df.sparkSession, [(_INTERCEPT,)], "factor string"
        ).withColumn("effect", intercept)
        for factor, table in effects.items():
            model = model.unionByName(
                table.withColumn("factor", F.lit(_factor_name(factor))),
                allowMissingColumns=True,
            )
        write_parquet(model, path)

    def predict(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add ``output_col``, the mean label predicted by the model at ``path``. Predictions are never null."""
        model = read_parquet(df.sparkSession, path)
        summary_df = model.groupBy("factor").agg(
            size_in_bytes(model).alias("size"), F.max("effect").alias("effect")
        )
        factor_stats = {row["factor"]: row for row in summary_df.collect()}
        effects = {}
        for factor in (*self.coarse, self.fine):
            if _factor_name(factor) in factor_stats:
                table = model.filter(F.col("factor") == _factor_name(factor)).select(
                    *factor, "effect"
                )
                effects[factor] = broadcast_if_small(
                    table, factor_stats[_factor_name(factor)]["size"]
                )
        scored_df = _with_score(df, F.lit(factor_stats[_INTERCEPT]["effect"]), effects)
        return scored_df.withColumn(
            output_col, self.inverse_link(F.col("_score"))
        ).drop("_score")

    def _fit_factor(self, scored_df: DataFrame, factor: Factor) -> DataFrame:
        """Estimate each level's shrunken ``effect``, which moves its predicted mean towards its observed mean."""
        prediction = self.inverse_link(F.col("_score"))
        count = F.col("_rows")
        total = F.col("_total")
        levels_df = scored_df.groupBy(*factor).agg(
            F.sum(count).alias("n"),
            (F.sum(prediction * count) / F.sum(count)).alias("predicted"),
            (F.sum(total - prediction * count) / F.sum(count)).alias("gap"),
            F.sum(
                F.col("_squares") - prediction * (2 * total - prediction * count)
            ).alias("squared_error"),
        )
        n = F.col("n")
        predicted = F.col("predicted")
        residual = F.col("gap")
        levels_df, stats = materialize_with_metrics(
            levels_df,
            size=size_in_bytes(levels_df),
            levels=F.count("*"),
            rows=F.sum(n),
            between=F.sum(n * residual * residual),
            overall=F.sum("squared_error"),
        )
        weight = n / (
            n
            + _estimate_prior_weight(
                stats["levels"], stats["rows"], stats["between"], stats["overall"]
            )
        )
        effect = self.link(predicted + weight * residual) - self.link(predicted)
        return broadcast_if_small(
            levels_df.select(*factor, effect.alias("effect")), stats["size"]
        )


def _estimate_prior_weight(
    num_levels: int, num_rows: int, ss_between: float, ss_total: float
) -> float:
    """Estimate the prior weight as the ratio of within-level to between-level variance.

    A level with this many rows gives its own mean half the weight. Both variances come from ANOVA sums of squares.
    """
    if num_levels == 0 or num_rows == num_levels:
        return float("inf")
    within_variance = max(ss_total - ss_between, 0.0) / (num_rows - num_levels)
    between_variance = (ss_between - num_levels * within_variance) / num_rows
    return within_variance / between_variance if between_variance > 0 else float("inf")


def _factor_name(factor: Factor) -> str:
    return ",".join(factor)


def _with_score(
    df: DataFrame, intercept: Column, effects: Mapping[Factor, DataFrame]
) -> DataFrame:
    """Add ``_score``, the intercept plus the row's effect for each factor. Unseen levels contribute zero."""
    scored_df = df.withColumn("_score", intercept)
    new_score = F.col("_score") + F.coalesce("effect", F.lit(0.0))
    for factor, table in effects.items():
        scored_df = (
            join_null_safe(scored_df, table, factor, "left")
            .withColumn("_score", new_score)
            .drop("effect")
        )
    return scored_df
