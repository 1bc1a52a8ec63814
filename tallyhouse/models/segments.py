"""Segment customers by volume, revenue and use of cash on delivery."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallyhouse.reports.notes import filter_reportable
from tallyhouse.storage import materialize


def build_customer_profiles(notes: DataFrame) -> DataFrame:
    """Aggregate ``volume``, ``revenue`` and ``cod_share`` (cash-on-delivery rate) per customer."""
    return (
        filter_reportable(notes)
        .groupBy("customer_code")
        .agg(
            count("*").alias("volume"),
            expr("sum(amount - vat) AS revenue"),
            expr("count_if(cash_on_delivery > 0) / count(*) AS cod_share"),
        )
    )


def segment_customers(
    notes: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return customer profiles with a ``segment`` assigned by k-means on standardized features.

    Volume and revenue are log-transformed so that the largest customer doesn't form its own segment.
    """
    profiles = materialize(build_customer_profiles(notes), "profiles")
    features = expr("array(ln(volume), log1p(greatest(revenue, 0)), cod_share)")
    if not profiles.select(F.min(features) < F.max(features)).first()[0]:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("point", array_to_vector(features))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=60, tol=2e-3, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    return model.transform(features_df).select(*profiles.columns, "segment")
