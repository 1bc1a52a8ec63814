"""Check that models beat simple baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.models.cancellation import predict_cancellation_risk
from tallyhouse.models.forecast import forecast_volume
from tallyhouse.models.freight import predict_freight
from tallyhouse.models.recommendations import recommend, assign_taste_clusters
from tallyhouse.models.segments import segment_customers
from tallyhouse.plans import inputs, predictions
from tallyhouse.plans.inputs_sql import CHANGES, NOTES, RECORDS
from tallyhouse.reports.notes import normalize_note_export
from tallyhouse.sources import tables
from tests.helpers import (
    at,
    run_duckdb_sql,
    make_envelope,
    epoch_ms,
    make_df,
    note,
    collect_sorted_rows,
    topic,
)

SPLIT_DATE = date(2024, 2, 19)
ALL_DATASETS = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def exported(spark, *notes):
    defaults = {"ma_khgui": "A", "ngay_nhap_may": datetime(2024, 2, 1)}
    defaults |= {"tong_tien": 9, "tong_cuoc_vnd": 8}
    rows = [
        {"id_phieugui": note_id, **defaults, **overrides}
        for note_id, overrides in enumerate(notes)
    ]
    return normalize_note_export(make_df(spark, rows, tables.NOTES_SCHEMA))


@ALL_DATASETS
def test_recommendations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {RECORDS}
        SELECT user_id, product_id, min(wish_day) < '2024-03-18' FROM wishes GROUP BY ALL"""
    train_wishes = defaultdict(set)
    holdout_pairs = set()
    for user, product, is_train in collect_sorted_rows(run_duckdb_sql(data_dir, sql)):
        (
            train_wishes[user].add(product)
            if is_train
            else holdout_pairs.add((user, product))
        )
    popularity = Counter(
        product for products in train_wishes.values() for product in products
    )
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_rows(
        predictions.wish_recommendations(spark, data_dir)
    ):
        recs_by_user[user].append(rec)

    assert set(recs_by_user) == set(train_wishes)
    for user, recs in recs_by_user.items():
        ranks, products, scores = zip(*recs)
        assert ranks == tuple(range(1, 11)) and scores == tuple(
            sorted(scores, reverse=True)
        )
        assert len(set(products) & (popularity.keys() - train_wishes[user])) == 10
    if folder == "sample_dir":
        popular = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline = {
            (user, product)
            for user, seen in train_wishes.items()
            for product in islice(
                (product for product in popular if product not in seen), 10
            )
        }
        recommended = {
            (user, rec[1]) for user, recs in recs_by_user.items() for rec in recs
        }
        assert len(recommended & holdout_pairs) >= 1.5 * len(baseline & holdout_pairs)


def test_recommends_remaining_products_when_nearly_all_are_seen(spark):
    pairs = [(1, product) for product in range(1, 2501)]
    pairs += [(2, product) for product in range(3, 2501)]
    recs_df = recommend(make_df(spark, pairs, "user_id int, product_id int"))
    assert collect_sorted_rows(recs_df.drop("score")) == [(2, 1, 1), (2, 2, 2)]


@pytest.mark.parametrize("n", [1, 10, 40])
def test_recommendations_match_brute_force_top_n(spark, n):
    rng = np.random.default_rng(7)
    # Long wish lists cover entire pages of top-ranked products, and all but one product
    # on many other pages.
    wish_lists = {
        user: set(rng.geometric(0.03, 1 + user**2 // 4).tolist()) for user in range(80)
    }
    pairs = [(user, product) for user, seen in wish_lists.items() for product in seen]
    wishes_df = make_df(spark, pairs, "user_id int, product_id int")
    cluster_by_user = dict(
        collect_sorted_rows(
            assign_taste_clusters(wishes_df.toDF("owner", "item"), 1).select(
                "owner", "taste"
            )
        )
    )
    popularity = Counter(product for _, product in pairs)
    cluster_popularity = Counter(
        (cluster_by_user[user], product) for user, product in pairs
    )
    expected = []
    for user, seen in wish_lists.items():
        scores = {
            product: cluster_popularity[cluster_by_user[user], product]
            + 2 * popularity[product] / len(wish_lists)
            for product in popularity.keys() - seen
        }
        top_n = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:n]
        expected += [(user, rank, *entry) for rank, entry in enumerate(top_n, 1)]
    assert collect_sorted_rows(recommend(wishes_df, n, turns=1)) == expected


@ALL_DATASETS
def test_freight_prices(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    priced_notes_sql = (
        "FROM consignment_notes WHERE tong_cuoc_vnd > 0 AND ngay_nhap_may"
    )
    holdout_rows = collect_sorted_rows(
        run_duckdb_sql(
            data_dir,
            f"SELECT id_phieugui, tong_cuoc_vnd {priced_notes_sql} >= '{SPLIT_DATE}'",
        )
    )
    results = collect_sorted_rows(predictions.freight_price_model(spark, data_dir))
    assert [row[:2] for row in results] == holdout_rows
    assert all(math.isfinite(row[2]) for row in results)
    if folder == "sample_dir":
        [(median,)] = collect_sorted_rows(
            run_duckdb_sql(
                data_dir,
                f"SELECT median(tong_cuoc_vnd) {priced_notes_sql} < '{SPLIT_DATE}'",
            )
        )
        absolute_error = sum(
            abs(float(freight) - predicted) for _, freight, predicted in results
        )
        assert absolute_error <= 0.25 * float(
            sum(abs(freight - median) for _, freight in holdout_rows)
        )


def test_freight_predictions_ignore_holdout_freight_and_vat(spark, sample_dir):
    notes_df = inputs.notes(spark, sample_dir)
    factor = when(col("entry_date") >= SPLIT_DATE, 3).otherwise(1)
    inflated_df = notes_df.withColumns(
        {name: col(name) * factor for name in ("freight", "vat")}
    )
    expected = collect_sorted_rows(
        predict_freight(notes_df, SPLIT_DATE).drop("freight")
    )
    actual = collect_sorted_rows(
        predict_freight(inflated_df, SPLIT_DATE).drop("freight")
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_freight_model_learns_rare_lane_price_at_high_cardinality(spark):
    common_lanes = [
        {"ma_dv": "air", "ma_vung_phat": f"region-{lane}"} for lane in range(2_000)
    ]
    rare_lane = {"ma_dv": "air", "ma_vung_phat": "island", "tong_cuoc_vnd": 80}
    holdout_notes = [
        lane | {"ngay_nhap_may": datetime(2024, 2, 20)}
        for lane in (common_lanes[0], rare_lane)
    ]
    predictions_df = predict_freight(
        exported(spark, *common_lanes * 6, *[rare_lane] * 5, *holdout_notes), SPLIT_DATE
    )
    assert [row[2] for row in collect_sorted_rows(predictions_df)] == pytest.approx(
        [8, 80], rel=0.1
    )


def test_freight_with_zero_or_one_training_row(spark):
    holdout_note = {
        "ngay_nhap_may": datetime(2024, 2, 20),
        "ma_dv": "new",
        "trong_luong": 2**31 - 1,
    }
    assert (
        collect_sorted_rows(predict_freight(exported(spark, holdout_note), SPLIT_DATE))
        == []
    )
    predictions_df = predict_freight(exported(spark, {}, holdout_note), SPLIT_DATE)
    assert collect_sorted_rows(predictions_df) == [(1, 8, pytest.approx(8))]


@ALL_DATASETS
def test_cancellation_risk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {CHANGES}, timed AS (FROM note_log WHERE committed_ms IS NOT NULL)
        SELECT note_id, EXISTS (FROM timed d WHERE d.note_id = n.note_id AND d.kind = 'delete'
            AND d.committed_ms <= n.committed_ms + 72 * 3600000)
        FROM timed n
        QUALIFY lsn = min(lsn) OVER (PARTITION BY note_id) AND op = 'c' AND kind <> 'delete'
            AND epoch_ms(committed_ms)::DATE BETWEEN '2024-03-15' AND '2024-03-20'"""
    results = collect_sorted_rows(predictions.note_cancellation_risk(spark, data_dir))
    assert [row[:2] for row in results] == collect_sorted_rows(
        run_duckdb_sql(data_dir, sql)
    )
    assert all(0 <= row[2] <= 1 for row in results)
    if folder == "sample_dir":
        positive_scores, negative_scores = (
            [row[2] for row in results if row[1] is label] for label in (True, False)
        )
        assert (
            1 + np.sign(np.subtract.outer(positive_scores, negative_scores)).mean()
        ) / 2 >= 0.68


def test_cancellation_risk_with_single_class_training_data(spark):
    envelopes = [
        make_envelope(after=note(day), lsn=1, committed_ms=epoch_ms(days=day))
        for day in (0, 5)
    ]
    cutoff_dates = (at(days=day).date() for day in (1, 4, 9))
    assert collect_sorted_rows(
        predict_cancellation_risk(topic(spark, *envelopes), *cutoff_dates)
    ) == [(5, False, 0.0)]


@ALL_DATASETS
def test_customer_segments(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {NOTES}
        SELECT customer_code, count(*), sum(amount - vat), count(*) FILTER (thu_ho > 0) / count(*)
        FROM reportable JOIN consignment_notes ON id_phieugui = note_id GROUP BY ALL"""
    results = collect_sorted_rows(predictions.customer_segments(spark, data_dir))
    assert [row[:4] for row in results] == collect_sorted_rows(
        run_duckdb_sql(data_dir, sql)
    )
    assert {row[4] for row in results} <= set(range(5))
    if folder == "sample_dir":
        features = np.array(
            [(math.log(r[1]), math.log1p(max(r[2], 0)), r[3]) for r in results]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array([row[4] for row in results])
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (
            features**2
        ).sum()


@pytest.mark.parametrize("codes", ["A", "ABC"])
def test_customers_with_identical_features_share_a_segment(spark, codes):
    segments_df = segment_customers(
        exported(spark, *({"ma_khgui": code} for code in codes))
    )
    assert collect_sorted_rows(segments_df.select("customer_code", "segment")) == [
        (code, 0) for code in codes
    ]


@ALL_DATASETS
def test_volume_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"WITH {NOTES} SELECT customer_code, entry_date, count(*) FROM reportable GROUP BY ALL"
    volumes = Counter(
        {
            (code, day): n
            for code, day, n in collect_sorted_rows(run_duckdb_sql(data_dir, sql))
        }
    )
    customers = sorted(
        {code for code, day in volumes if date(2024, 1, 1) <= day < SPLIT_DATE}
    )
    forecast_dates = [SPLIT_DATE + timedelta(days) for days in range(7)]
    results = collect_sorted_rows(predictions.customer_volume_forecast(spark, data_dir))
    expected = [
        (code, day, volumes[code, day]) for code in customers for day in forecast_dates
    ]
    assert [row[:3] for row in results] == expected
    assert all(0 <= row[3] < math.inf for row in results)
    if folder == "sample_dir":
        squared_error = sum(
            (volume - forecast) ** 2 for *_, volume, forecast in results
        )
        naive_squared_error = sum(
            (n - volumes[code, day - timedelta(7)]) ** 2 for code, day, n in expected
        )
        assert squared_error <= 0.85 * naive_squared_error
        assert squared_error <= 0.9 * sum(row[2] ** 2 for row in results)


def test_forecast_ignores_holdout_notes(spark, sample_dir):
    notes_df = inputs.notes(spark, sample_dir)
    train_df = notes_df.where(col("entry_date") < SPLIT_DATE)
    full_forecast, train_only_forecast = (
        collect_sorted_rows(forecast_volume(df, SPLIT_DATE).drop("volume"))
        for df in (notes_df, train_df)
    )
    assert full_forecast == train_only_forecast
