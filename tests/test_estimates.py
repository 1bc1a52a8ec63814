"""Check approximate queries against exact results, within their stated error bounds."""

import math
from decimal import Decimal

import pytest

from tallyhouse.plans import names, notes, trending
from tallyhouse.plans.inputs_sql import NAMES, RECORDS, utc_day
from tallyhouse.reports.names import find_heavy_hitters
from tests.helpers import run_duckdb_sql, collect_sorted_rows, settings


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(actual, expected, num_exact_cols):
    """Assert that the leading columns match exactly and the rest are within 5% or +/-2."""
    assert collect_sorted_rows(actual) == [
        (
            *row[:num_exact_cols],
            *(pytest.approx(n, rel=0.05, abs=2) for n in row[num_exact_cols:]),
        )
        for row in collect_sorted_rows(expected)
    ]


def test_distinct_names_by_day(spark, data_dir):
    sql = f"""WITH {NAMES},
        named AS (SELECT {utc_day("file_ts")} AS day, hero_name
            FROM line_names WHERE hero_name <> '')
        SELECT day, count(DISTINCT hero_name),
            (SELECT count(DISTINCT hero_name) FROM named WHERE day <= n.day)
        FROM named n GROUP BY day"""
    assert_close(
        names.distinct_names_approx(spark, data_dir), run_duckdb_sql(data_dir, sql), 1
    )


def test_product_reach(spark, data_dir):
    sql = f"""WITH {RECORDS}
        SELECT product_id, count(*), count(DISTINCT user_id) FROM wishes GROUP BY 1"""
    assert_close(
        trending.product_reach_approx(spark, data_dir), run_duckdb_sql(data_dir, sql), 2
    )


def test_active_customers(spark, data_dir):
    rolling_counts_sql = ", ".join(
        f"(SELECT count(DISTINCT code) FROM sent WHERE day > s.day - {window_days} AND day <= s.day)"
        for window_days in (1, 7, 28)
    )
    sql = f"""WITH sent AS (SELECT ngay_nhap_may::DATE AS day, ma_khgui AS code
            FROM consignment_notes WHERE day IS NOT NULL AND code IS NOT NULL)
        SELECT day, count(*), {rolling_counts_sql} FROM sent s GROUP BY day"""
    assert_close(
        notes.active_customers_rolling_approx(spark, data_dir),
        run_duckdb_sql(data_dir, sql),
        2,
    )


def test_heavy_hitters(spark, data_dir):
    exact_counts = dict(
        collect_sorted_rows(run_duckdb_sql(data_dir, f"WITH {NAMES} FROM name_counts"))
    )
    estimates = dict(
        collect_sorted_rows(names.name_heavy_hitters_approx(spark, data_dir))
    )
    error_bound = sum(exact_counts.values()) / 200
    assert {
        name for name, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert exact_counts[name] >= error_bound >= abs(estimate - exact_counts[name])


def test_heavy_hitters_with_more_distinct_names_than_counters(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 60 = 1 THEN 'warm' ELSE string(id) END"
    lines_df = spark.range(0, 300_000, 1, 3).selectExpr(
        f"""concat('"', {name_expr}) AS line_text"""
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        estimates = dict(collect_sorted_rows(find_heavy_hitters(lines_df)))
    assert estimates == pytest.approx({"hot": 100_000, "warm": 5_000}, abs=150)


def test_revenue_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = """SELECT ma_dv, date_trunc('month', ngay_nhap_may)::DATE AS month,
            list_sort(list(tong_tien - coalesce(tong_vat, 0)))
        FROM consignment_notes
        WHERE ma_dv IS NOT NULL AND month IS NOT NULL AND tong_tien IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(notes.revenue_quantiles_approx(spark, data_dir))
    for row, (service, month, revenues) in zip(
        actual, collect_sorted_rows(run_duckdb_sql(data_dir, sql)), strict=True
    ):
        size = len(revenues)
        assert row[:3] == (service, month, size)
        for estimate, quantile in zip(
            row[3:], map(Decimal, ("0.5", "0.9", "0.99")), strict=True
        ):
            min_rank = max(1, math.floor((quantile - Decimal("0.005")) * size))
            assert (
                estimate
                in revenues[
                    min_rank - 1 : math.ceil((quantile + Decimal("0.005")) * size)
                ]
            )
