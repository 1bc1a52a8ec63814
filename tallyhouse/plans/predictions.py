"""Queries that train models on earlier archived data and apply them to later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import to_local_date
from tallyhouse.models.cancellation import predict_cancellation_risk
from tallyhouse.models.forecast import forecast_volume
from tallyhouse.models.freight import predict_freight
from tallyhouse.models.recommendations import recommend
from tallyhouse.models.segments import segment_customers
from tallyhouse.plans import inputs


def wish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten products that each user is most likely to wish for next."""
    return recommend(
        inputs.wishes(spark, data_dir).where(
            to_local_date("file_ts") < date(2024, 3, 18)
        )
    )


def freight_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and charged freight for the latest week's notes to find billing errors."""
    return predict_freight(
        inputs.notes(spark, data_dir), learn_before=date(2024, 2, 19)
    )


def note_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that each new note is deleted soon, reversing its revenue."""
    return predict_cancellation_risk(
        inputs.read_note_messages(spark, data_dir),
        learn_before=date(2024, 3, 12),
        first_day=date(2024, 3, 15),
        last_day=date(2024, 3, 20),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by volume, revenue and cash-on-delivery usage."""
    return segment_customers(inputs.notes(spark, data_dir))


def customer_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's daily note volume for one week from the previous seven weeks."""
    return forecast_volume(inputs.notes(spark, data_dir), start=date(2024, 2, 19))
