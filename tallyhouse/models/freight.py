"""Predict the expected freight of a consignment note from its weight, service and route.

The model mirrors a carrier's tariff: a base price plus a rate per kilo. Each level, coarsest first,
adds per-category corrections to both, so a rare lane still gets its own price.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from tallyhouse.functions.scalars import MONEY_TOTAL
from tallyhouse.models.features import CategoryTable
from tallyhouse.storage import cached

_LEVELS = (
    ("weighed",),
    ("weighed", "service"),
    ("weighed", "service", "delivery_region"),
    ("origin_office",),
    ("delivery_office",),
)
# Smoothing prior: a pseudo-count of zero-residual notes added to each category.
_PRIOR_NOTES = 0.5


@dataclass(frozen=True)
class Tariff:
    """A baseline freight price with additive corrections for each category level."""

    usual: float
    levels: tuple[CategoryTable, ...] = ()

    def price(self, notes: DataFrame) -> DataFrame:
        """Add a ``price`` column to the output of ``build_freight_features``."""
        priced_df = notes.withColumn("price", lit(self.usual))
        for level in self.levels:
            adjusted_price = expr("price + base + rate * kilos")
            priced_df = (
                level.attach(priced_df)
                .withColumn("price", adjusted_price)
                .drop("base", "rate")
            )
        return priced_df


def predict_freight(notes: DataFrame, learn_before: date) -> DataFrame:
    """Train on notes entered before ``learn_before``; return ``predicted_freight`` for the rest."""
    features_df = build_freight_features(
        notes.where("freight > 0 AND entry_date IS NOT NULL")
    )
    scoring_df = features_df.where(col("entry_date") >= learn_before)
    with cached(features_df.where(col("entry_date") < learn_before)) as train_df:
        priced_df = fit_tariff(train_df).price(
            scoring_df.limit(0) if train_df.isEmpty() else scoring_df
        )
    return priced_df.select(
        "note_id",
        col("freight").cast(MONEY_TOTAL).alias("freight"),
        greatest("price", lit(0.0)).alias("predicted_freight"),
    )


def build_freight_features(notes: DataFrame) -> DataFrame:
    """Return the ``freight`` label and the model's features, none of which is a monetary field."""
    features_df = notes.withColumns(
        {"weighed": col("grams").isNotNull(), "kilos": greatest("grams", lit(0)) / 1000}
    )
    category_cols = sorted(set().union(*_LEVELS))
    return features_df.select(
        "note_id", "entry_date", "freight", "kilos", *category_cols
    )


def fit_tariff(train_df: DataFrame) -> Tariff:
    """Fit a linear regression to each category's residuals, with one aggregation per level.

    Residuals are weighted relative to the freight, so that a few heavy notes don't dominate the fit.
    """
    sample_weight = expr("1 / sqrt(freight)")
    kilos = col("kilos")
    residual = col("freight") - col("price")

    def weighted_mean(value: Column) -> Column:
        return F.sum(sample_weight * value) / F.sum(sample_weight)

    shrinkage = _PRIOR_NOTES / count("*")
    variance = greatest(
        weighted_mean(kilos * kilos) - weighted_mean(kilos) ** 2, lit(0.0)
    )
    rate = (
        (
            weighted_mean(kilos * residual)
            - weighted_mean(kilos) * weighted_mean(residual)
        )
        / (variance + shrinkage)
        / (1 + shrinkage)
    )
    base = weighted_mean(residual) / (1 + shrinkage) - rate * weighted_mean(kilos)
    tariff = Tariff(train_df.agg(weighted_mean(col("freight"))).first()[0] or 0.0)
    for level_cols in _LEVELS:
        level = CategoryTable.learn(
            tariff.price(train_df), level_cols, base=base, rate=rate
        )
        tariff = Tariff(tariff.usual, (*tariff.levels, level))
    return tariff
