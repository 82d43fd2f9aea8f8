"""Backoff regression for positive targets that depend mostly on categorical features, such as price by product."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log

from tallyworks.operators.joins import Lookup, build_aggregate_lookup
from tallyworks.plans.lineage import materialize

# Shrinkage prior: an adjustment estimated from this many rows gets half weight.
_ADJUSTMENT_PRIOR_ROWS = 10


@dataclass(frozen=True)
class BackoffModel:
    """Predicts the geometric mean of a row's most specific known group, times an adjustment factor for its traits.

    The geometric mean is robust to a few order-of-magnitude outliers. The model is a set of lookup
    tables, so it needs no feature vectors and supports categorical features of any cardinality.
    """

    levels: Sequence[Lookup]
    overall: float
    adjustment: Lookup | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        levels: Sequence[Sequence[str]],
        traits: Sequence[str] = (),
    ) -> "BackoffModel":
        """Fit on rows with a positive ``target_col``, using one pass for all levels and one for ``traits``.

        ``levels`` lists the grouping keys to try, most specific first. Null keys do not form a group.
        """
        key_cols = dict.fromkeys(column for grouping in levels for column in grouping)
        input_cols = key_cols | dict.fromkeys(traits)
        log_targets = train_df.filter(col(target_col) > 0).select(
            *input_cols, log(target_col).alias("_log")
        )
        group_stats = materialize(
            log_targets.groupBy(*key_cols).agg(
                count("*").alias("_rows"), F.sum("_log").alias("_log")
            )
        )
        log_mean = (F.sum("_log") / F.sum("_rows")).alias("_log_mean")
        lookups = [
            build_aggregate_lookup(
                group_stats.dropna(subset=list(keys)), keys, log_mean
            )
            for keys in levels
        ]
        model = cls(lookups, group_stats.agg(log_mean).first()[0] or 0.0)
        if not traits:
            return model
        log_factor = F.sum(col("_log") - log("_typical")) / (
            count("*") + _ADJUSTMENT_PRIOR_ROWS
        )
        adjustments = (
            model.predict(log_targets, "_typical")
            .groupBy(*traits)
            .agg(log_factor.alias("_log_factor"))
        )
        return replace(
            model, adjustment=Lookup(materialize(adjustments), traits, stored=True)
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column that is always positive and finite, even for null or unseen categories."""
        joined_df, mean_cols = df, []
        for depth, level in enumerate(self.levels):
            joined_df = level.attach(joined_df, prefix=f"_level{depth}")
            mean_cols.append(f"_level{depth}_log_mean")
        log_prediction = coalesce(*mean_cols, lit(self.overall))
        if self.adjustment:
            joined_df = self.adjustment.attach(joined_df)
            log_prediction += coalesce("_log_factor", lit(0.0))
        return joined_df.select(*df.columns, exp(log_prediction).alias(output_col))
