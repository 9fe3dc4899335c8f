"""Linear or logistic ridge regression on a few numeric features and categorical features of any cardinality.

Each categorical feature's effects are stored in a DataFrame with one row per level, which is joined and never
collected. The model is fitted by backfitting: the numeric coefficients and each categorical feature are updated in
turn by a Newton step on the partial residuals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    xxhash64,
)

from crewledger.models.features import ColumnScale, compute_scales
from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import IterationScratch, stage, stage_and_count

# Values more than this many standard deviations from the mean are likely data errors and are clipped.
_MAX_SCORE = 6.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model.

    ``slopes`` starts with the intercept. ``effects`` maps each categorical feature to its effects table and row count.
    """

    scales: Mapping[str, ColumnScale]
    categories: Sequence[str]
    logistic: bool
    slopes: np.ndarray
    effects: Mapping[str, tuple[DataFrame, int]]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        label_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        penalty: float,
        logistic: bool = False,
        n_iterations: int = 3,
    ) -> AdditiveModel:
        """Fit the model. Requires at least one row and a non-null ``label_col``.

        Null categorical values are treated as their own level. In a linear model, the effect of a level with
        ``penalty`` rows is shrunk by half.
        """
        model = cls(
            compute_scales(training_df, numeric_cols),
            categorical_cols,
            logistic,
            np.zeros(len(numeric_cols) + 1),
            {},
        )
        features_df = stage(
            training_df.select(
                col(label_col).cast("double").alias("_outcome"), *model._inputs()
            )
        )
        model = model._with_new_slopes(features_df, penalty)
        scratch = IterationScratch(training_df.sparkSession)
        for _ in range(n_iterations):
            with scratch.next():
                for category in categorical_cols:
                    model = model._with_new_effects(features_df, category, penalty)
                model = model._with_new_slopes(features_df, penalty)
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with predictions added as ``output_col``. Unseen levels have zero effect."""
        return self._predicted(df.select("*", *self._inputs())).select(
            *df.columns, col("_mean").alias(output_col)
        )

    def _inputs(self) -> list[Column]:
        z_scores = (scale.score(name) for name, scale in self.scales.items())
        clipped_scores = (
            least(greatest(score, lit(-_MAX_SCORE)), lit(_MAX_SCORE))
            for score in z_scores
        )
        level_hashes = (
            xxhash64(category).alias(f"_level_{category}")
            for category in self.categories
        )
        return [array(lit(1.0), *clipped_scores).alias("_scores"), *level_hashes]

    def _predicted(self, features_df: DataFrame) -> DataFrame:
        """Add each categorical effect, the prediction (``_mean``) and the row's Newton step weight (``_weight``)."""
        df = features_df
        for category, (effects_df, n_levels) in self.effects.items():
            df = lookup_join(
                df,
                effects_df,
                [f"_level_{category}"],
                "left",
                n_levels,
                skewed_like=features_df,
            )
        terms = [
            f"{float(slope)!r}D * _scores[{i}]" for i, slope in enumerate(self.slopes)
        ]
        linear_predictor = " + ".join(
            [*terms, *(f"coalesce(_effect_{category}, 0)" for category in self.effects)]
        )
        mean, weight = (
            (f"1 / (1 + exp(-({linear_predictor})))", "_mean * (1 - _mean)")
            if self.logistic
            else (linear_predictor, "1D")
        )
        return df.withColumn("_mean", expr(mean)).withColumn("_weight", expr(weight))

    def _with_new_slopes(self, features_df: DataFrame, penalty: float) -> AdditiveModel:
        hessian_exprs = (
            f"sum(_weight * score * _scores[{i}])" for i in range(len(self.slopes))
        )
        exploded_df = self._predicted(features_df).select(
            "*", posexplode("_scores").alias("number", "score")
        )
        sums = exploded_df.groupBy("number").agg(
            *map(expr, ["sum((_outcome - _mean) * score)", *hessian_exprs])
        )
        sums = np.array(sorted(sums.collect()))
        penalty_matrix = np.diag([0.0, *[penalty] * len(self.scales)])
        step = np.linalg.solve(
            sums[:, 2:] + penalty_matrix, sums[:, 1] - penalty_matrix @ self.slopes
        )
        return replace(self, slopes=self.slopes + step)

    def _with_new_effects(
        self, features_df: DataFrame, category: str, penalty: float
    ) -> AdditiveModel:
        current_effect = f"_effect_{category}" if category in self.effects else "0"
        effect = expr(
            f"sum(_outcome - _mean + _weight * {current_effect}) / (sum(_weight) + {float(penalty)}D)"
        )
        effects_df = (
            self._predicted(features_df)
            .groupBy(f"_level_{category}")
            .agg(effect.alias(f"_effect_{category}"))
        )
        staged = (
            (stage(effects_df), self.effects[category][1])
            if category in self.effects
            else stage_and_count(effects_df)
        )
        return replace(self, effects={**self.effects, category: staged})
