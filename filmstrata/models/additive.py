"""An additive regression model over categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from filmstrata.functions.numeric import row_weight
from filmstrata.models.features import term
from filmstrata.operators.joins import join_group_summary
from filmstrata.sources.scratch import Workspace, materialize

# Ridge penalty, expressed as the number of zero-effect pseudo-observations per level.
_PRIOR_ROWS = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the ``mean`` label and a lookup table with the ``effect`` of each ``term``.

    A term is a feature-level pair; feature cardinality is unbounded. If the training set is empty,
    the mean is None and all predictions are null.
    """

    traits: Sequence[str]
    mean: float | None
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        weight: str | None = None,
        sweeps: int = 1,
    ) -> AdditiveModel:
        """Fit ``label`` by backfitting on ``features``, listed with the most predictive first.

        Rows with identical features are first aggregated to a mean label and total weight, so the
        input is scanned only once. For each feature in turn, a level's effect is its regularized
        mean partial residual. Additional ``sweeps`` approach the least-squares solution.
        """
        count, label = F.col("rows"), F.col("label")
        mean_label = (F.sum(label * count) / F.sum(count)).alias("label")
        terms = [term(feature).alias(feature) for feature in features]
        effects = {feature: F.col(f"_of_{feature}") for feature in features}
        observation = Observation()
        with Workspace() as workspace:
            grouped_df = workspace.store(
                df.select(*terms, label, row_weight(weight).alias("rows"))
                .groupBy(*features)
                .agg(mean_label, F.sum(count).alias("rows"))
                .observe(observation, mean_label)
                .withColumns({f"_of_{feature}": F.lit(0.0) for feature in features})
            )
            mean = observation.get["label"]
            for feature in [*features] * sweeps:
                partial_prediction = sum(
                    (effects[other] for other in features if other != feature),
                    F.lit(mean),
                )
                effect = F.sum((label - partial_prediction) * count) / (
                    F.sum(count) + _PRIOR_ROWS
                )
                level_effects = grouped_df.groupBy(feature).agg(
                    effect.alias(f"_of_{feature}")
                )
                updated_df = workspace.store(
                    join_group_summary(
                        grouped_df.drop(f"_of_{feature}"), level_effects, [feature]
                    )
                )
                workspace.release(grouped_df)
                grouped_df = updated_df
            effect_structs = [
                F.struct(F.col(name).alias("term"), effects[name].alias("effect"))
                for name in features
            ]
            effects_df = materialize(
                grouped_df.select(F.inline(F.array(*effect_structs))).distinct()
            )
        return cls(features, mean, effects_df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Levels unseen during training have zero effect."""
        df = df.withColumn("prediction", F.lit(self.mean).cast("double"))
        for feature in self.traits:
            effects_df = self.effects.toDF("_term", "_effect")
            joined_df = df.join(effects_df, term(feature) == F.col("_term"), "left")
            prediction = F.col("prediction") + F.coalesce("_effect", F.lit(0.0))
            df = joined_df.withColumn("prediction", prediction).drop("_term", "_effect")
        return df
