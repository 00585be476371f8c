"""Additive model over categorical features, with effects stored in DataFrames to support high cardinality."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderloom.functions.numbers import coalesce_zero, total
from orderloom.models.regression import chance_of, log_odds_of
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import checkpoint, materialise_to_parquet


@dataclass(frozen=True)
class LinkFunction:
    """A link function (`onto`) and its inverse (`back`). Effects are additive on the link scale."""

    onto: Callable[[Column], Column]
    back: Callable[[Column], Column]


PLAIN = LinkFunction(lambda value: value, lambda value: value)
LOGIT_LINK = LinkFunction(log_odds_of, chance_of)


@dataclass(frozen=True)
class EffectsModel:
    """Predicts the global mean adjusted by one effect per feature in `traits`. Unseen values have no effect.

    `effects` holds a lookup table per feature with the `effect` of each value, which also aids interpretation.
    """

    traits: Mapping[str, Column]
    scale: LinkFunction
    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        link: LinkFunction,
        prior_rows: float,
    ) -> "EffectsModel":
        """Fit each feature to the residuals of the previous ones, so list the most predictive first.

        Each value is smoothed with `prior_rows` pseudo-observations at the current estimate, which shrinks
        the effects of rare values. The training data is scanned once and aggregated by feature combination.
        """
        grouped = training_df.groupBy(
            *[feature.alias(name) for name, feature in features.items()]
        )
        aggregated = checkpoint(
            grouped.agg(
                count("*").alias("rows"), F.sum(label.cast("long")).alias("labels")
            )
        )
        row_count, label_sum = aggregated.agg(total("rows"), total("labels")).first()
        model = cls(features, link, (label_sum + 0.5) / (row_count + 1), {})
        expected = F.sum(col("estimate") * col("rows")) / F.sum("rows")
        observed = (F.sum("labels") + expected * prior_rows) / (
            F.sum("rows") + prior_rows
        )
        effect = (link.onto(observed) - link.onto(expected)).alias("effect")
        feature_cols = {name: col(name) for name in features}
        for name in features:
            effect_table = materialise_to_parquet(
                model._estimate(aggregated, feature_cols).groupBy(name).agg(effect)
            )
            model = replace(model, effects={**model.effects, name: effect_table})
        return model

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as an `estimate` column, which is never null."""
        return self._estimate(df, self.traits)

    def _estimate(self, df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        scored = df.withColumn("_sum", self.scale.onto(lit(self.mean)))
        for name, effect_table in self.effects.items():
            keyed = scored.withColumn("_value", features[name])
            joined = lookup_join(
                keyed, effect_table.toDF("_value", "_effect"), ["_value"], "left"
            )
            scored = joined.select(
                *df.columns, (col("_sum") + coalesce_zero("_effect")).alias("_sum")
            )
        return scored.select(
            *df.columns, self.scale.back(col("_sum")).alias("estimate")
        )
