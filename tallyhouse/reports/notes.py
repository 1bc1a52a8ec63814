"""Reports on an export of the consignment note table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
)

from tallyhouse.functions.aggregates import distinct_sketch
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.scalars import MONEY_TOTAL
from tallyhouse.functions.statements import MAX_CODE_LENGTH
from tallyhouse.operators.graphs import find_roots
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reports.ledger import REPORT_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def normalize_note_export(export: DataFrame) -> DataFrame:
    """Map the export to the library's column names, defaulting null VAT and surcharge to 0."""
    return export.selectExpr(
        "id_phieugui AS note_id",
        "ma_phieugui AS note_code",
        "ma_phieu_ketnoi AS continued_code",
        "ma_khgui AS customer_code",
        "cast(ngay_nhap_may AS date) AS entry_date",
        "tong_tien AS amount",
        "coalesce(tong_vat, 0) AS vat",
        "thue_suat_vat AS vat_rate",
        "tong_cuoc_vnd AS freight",
        "coalesce(phu_phi, 0) AS surcharge",
        "thu_ho AS cash_on_delivery",
        "da_thanh_toan AS paid",
        "ma_dv AS service",
        "trong_luong AS grams",
        "ma_buucuc_goc AS origin_office",
        "ma_buucuc_phat AS delivery_office",
        "ma_vung_phat AS delivery_region",
    )


def filter_reportable(notes: DataFrame) -> DataFrame:
    """Keep notes with the valid customer code, date and amount that the customer report needs."""
    non_null_notes = notes.where("entry_date IS NOT NULL AND amount IS NOT NULL")
    return non_null_notes.where(length("customer_code") <= MAX_CODE_LENGTH)


def compute_note_totals(notes: DataFrame) -> DataFrame:
    """Aggregate reportable notes into the customer report."""
    return notes.groupBy(*REPORT_KEY).agg(
        count("*").alias("volume"), expr("sum(amount - vat) AS revenue")
    )


def compute_revenue_by_day(notes: DataFrame) -> DataFrame:
    """Aggregate volume, amount, VAT and revenue across customers per entry date (as a string)."""
    return (
        notes.where("entry_date IS NOT NULL AND amount IS NOT NULL")
        .groupBy("entry_date")
        .agg(
            count("*").alias("volume"),
            F.sum(col("amount").cast(MONEY_TOTAL)).alias("amount"),
            F.sum("vat").alias("vat"),
        )
        .selectExpr(
            "string(entry_date) AS entry_date",
            "volume",
            "amount",
            "vat",
            "amount - vat AS revenue",
        )
    )


def find_vat_inconsistencies(notes: DataFrame, tolerance: int = 1) -> DataFrame:
    """Find notes whose VAT or amount doesn't reconcile with their charges within ``tolerance``."""
    taxable_amount = expr("freight + surcharge")
    expected_vat = F.round(taxable_amount * col("vat_rate") / 100, 6)
    return (
        notes.dropna(subset=["amount", "freight", "vat_rate"])
        .select(
            "note_id",
            (col("vat") - expected_vat).cast(MONEY_TOTAL).alias("vat_gap"),
            (col("amount") - taxable_amount - col("vat"))
            .cast(MONEY_TOTAL)
            .alias("amount_gap"),
        )
        .where(expr("greatest(abs(vat_gap), abs(amount_gap))") > tolerance)
    )


def estimate_active_customers(
    notes: DataFrame, lookback_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers per entry date over rolling windows of ``lookback_days``.

    One HLL sketch is built per day. The sketches, rather than the notes, are then exploded to the
    dates whose windows include them.
    """
    daily_sketches = (
        notes.where("customer_code IS NOT NULL AND entry_date IS NOT NULL")
        .groupBy("entry_date")
        .agg(
            count("*").alias("notes"), distinct_sketch("customer_code").alias("sketch")
        )
    )
    age = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"customers_{days}d"
        )
        for days in lookback_days
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(lookback_days) - 1)))
        )
        .groupBy(date_add("entry_date", age).alias("entry_date"))
        .agg(F.max(when(age == 0, col("notes"))).alias("notes"), *estimates)
        .where("notes IS NOT NULL")
    )


def estimate_revenue_quantiles(
    notes: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of revenue per note by service and month, within 0.1% rank error.

    Spark's quantile summary stores doubles, which lose precision for monetary values. A second
    scan maps each estimate back to the exact revenue of the note that it came from.
    """
    group_cols = ["service", "month_start"]
    revenue = expr("amount - vat").cast(MONEY_TOTAL)
    revenues = notes.dropna(subset=["service", "entry_date", "amount"]).select(
        "service",
        month_start("entry_date").alias("month_start"),
        revenue.alias("revenue"),
        revenue.cast("double").alias("estimate"),
    )
    estimates = (
        revenues.groupBy(*group_cols)
        .agg(
            count("*").alias("notes"),
            percentile_approx("estimate", list(quantiles.values()), 1_000).alias(
                "estimates"
            ),
        )
        .select(*group_cols, "notes", posexplode("estimates").alias("at", "estimate"))
    )
    quantile_cols = (
        F.min(when(col("at") == index, col("revenue"))).alias(name)
        for index, name in enumerate(quantiles)
    )
    return (
        revenues.join(estimates, [*group_cols, "estimate"])
        .groupBy(*group_cols, "notes")
        .agg(*quantile_cols)
    )


def resolve_note_chains(notes: DataFrame) -> DataFrame:
    """Return each note with the root of its chain, its depth and the chain's size.

    A note's parent is the lowest-id note whose code matches its ``continued_code``. A note whose
    chain leads into a cycle has no root and gets nulls.
    """
    by_code = notes.groupBy(col("note_code").alias("continued_code"))
    parents = by_code.agg(F.min("note_id").alias("parent"))
    edges = lookup_join(notes, parents, "continued_code").selectExpr(
        "note_id AS node", "parent"
    )
    node_roots = find_roots(edges)
    resolved = notes.join(node_roots, expr("note_id = node"), "left").selectExpr(
        "note_id",
        "if(node IS NULL, note_id, root) AS root_id",
        "int(if(node IS NULL, 0, depth)) AS depth",
    )
    descendant_counts = node_roots.groupBy(col("root").alias("root_id")).count()
    return lookup_join(resolved, descendant_counts, "root_id", "left").selectExpr(
        *resolved.columns,
        "if(root_id IS NULL, NULL, 1 + coalesce(count, 0)) AS chain_notes",
    )
