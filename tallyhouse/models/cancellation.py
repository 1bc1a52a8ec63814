"""The risk that a new consignment note is deleted within three days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count_if, exp, expr, lit, log
from pyspark.sql.types import IntegerType, StringType, StructField

from tallyhouse.functions.dates import to_local_date, epoch_ms_to_timestamp
from tallyhouse.models.features import CategoryTable
from tallyhouse.operators.changelog import deduplicate_changes
from tallyhouse.reports.changes import PAID_FIELD, decode_changes, get_note_changes
from tallyhouse.reports.settlement import settlement_deadline
from tallyhouse.storage import materialize

# The source table's columns for paid or not, service, and cash to collect on delivery.
_FIELDS = (
    PAID_FIELD,
    StructField("ma_dv", StringType()),
    StructField("thu_ho", IntegerType()),
)
_CATEGORICAL_FEATURES = ("paid", "service", "collects_cash")
_FEATURE_COLUMNS = (
    *(f"{name}_odds" for name in _CATEGORICAL_FEATURES),
    "log_cash",
    "log_amount",
)
# Each category is imagined to have this many more notes, cancelled at the usual rate.
_PRIOR_NOTES = 20


def predict_cancellation_risk(
    messages: DataFrame, learn_before: date, first_day: date, last_day: date
) -> DataFrame:
    """The ``risk`` of the notes created from ``first_day`` to ``last_day``, beside the outcome.

    Leave three days between ``learn_before`` and ``first_day``, so that every outcome learned
    from was known before the first note scored.
    """
    notes = materialize(new_notes(messages), "new-notes")
    training = notes.where(col("created_on") < learn_before)
    scored = notes.where(col("created_on").between(first_day, last_day))
    rate = training.agg(avg(col("cancelled").cast("double"))).first()[0]
    if rate in (None, 0.0, 1.0):
        return scored.select("note_id", "cancelled", lit(rate or 0.0).alias("risk"))
    model = fit_cancellation_model(training, rate)
    return model.with_risk(scored).select("note_id", "cancelled", "risk")


def new_notes(messages: DataFrame) -> DataFrame:
    """Notes whose first change created them: the outcome, and features from that change alone."""
    changes = get_note_changes(decode_changes(messages, _FIELDS))
    notes = (
        deduplicate_changes(changes, "note_id", "op", "after", "committed_ms")
        .where("committed_ms IS NOT NULL")
        .groupBy("note_id")
        .agg(
            expr("min_by(struct(op, after, committed_ms), lsn) AS first"),
            expr("min(if(after IS NULL, committed_ms, NULL)) AS deleted_ms"),
        )
        .where("first.op = 'c' AND first.after IS NOT NULL")
        .selectExpr(
            "note_id",
            "deleted_ms",
            "first.committed_ms AS created_ms",
            "first.after.da_thanh_toan AS paid",
            "first.after.ma_dv AS service",
            "first.after.thu_ho > 0 AS collects_cash",
            "log1p(greatest(first.after.thu_ho, 0)) AS log_cash",
            "log1p(greatest(first.after.amount, 0)) AS log_amount",
        )
    )
    return notes.select(
        "note_id",
        to_local_date(epoch_ms_to_timestamp(col("created_ms"))).alias("created_on"),
        (col("deleted_ms") <= settlement_deadline("created_ms"))
        .eqNullSafe(True)
        .alias("cancelled"),
        *_CATEGORICAL_FEATURES,
        "log_cash",
        "log_amount",
    )


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on the amounts, and on the log odds of each trait's categories.

    It holds coefficients and not the fitted stage, which holds on to its session and then can't be
    serialized once anything in that has used an ``Observation``.
    """

    traits: Sequence[CategoryTable]
    intercept: float
    weights: Sequence[float]

    def with_risk(self, notes: DataFrame) -> DataFrame:
        """Add ``risk`` to ``new_notes``."""
        terms = (
            col(name) * weight for name, weight in zip(_FEATURE_COLUMNS, self.weights)
        )
        risk = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return _with_log_odds(notes, self.traits).select(
            *notes.columns, risk.alias("risk")
        )


def fit_cancellation_model(training: DataFrame, rate: float) -> CancellationModel:
    """Learn from ``new_notes`` of which the share ``rate``, neither 0 nor 1, was cancelled."""
    cancelled = count_if("cancelled") / rate + _PRIOR_NOTES
    kept = count_if(~col("cancelled")) / (1 - rate) + _PRIOR_NOTES
    odds = log(cancelled / kept)
    traits = [
        CategoryTable.learn(training, [name], **{f"{name}_odds": odds})
        for name in _CATEGORICAL_FEATURES
    ]
    examples = _with_log_odds(training, traits).select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features"),
        expr("double(cancelled) AS label"),
    )
    fitted = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-5).fit(examples)
    return CancellationModel(
        traits, fitted.intercept, fitted.coefficients.toArray().tolist()
    )


def _with_log_odds(notes: DataFrame, traits: Sequence[CategoryTable]) -> DataFrame:
    for trait in traits:
        notes = trait.attach(notes)
    return notes
