"""Test model accuracy against baselines on holdout data, absence of data leakage, and edge-case inputs."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, date_add, datediff, when

from cupel import schemas
from cupel.layers import open_layers
from cupel.models import queries
from cupel.models.customers import predict_repeat_purchases
from cupel.models.demand import category_forecast
from cupel.models.recommendations import recommend_products
from cupel.models.shipping import shipping_days
from cupel.plans.star import DerivedStar
from cupel.registry import get_package_queries
from tests.support import assert_rows, data_folder, run_reference_sql, write_snapshot

PURCHASES_SQL = (
    "loaded_sales_lines WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL"
)
HOLDOUT_PREDICATE = "order_date BETWEEN '2024-07-01' AND '2024-12-31'"


@pytest.fixture(scope="module")
def medium() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def large() -> str:
    return data_folder("sf0.1")


@pytest.mark.parametrize("snapshot", ["odd", "empty"])
@pytest.mark.parametrize("name", get_package_queries("models"))
def test_predictions_are_finite_with_insufficient_training_data(
    spark, snapshots, name, snapshot
):
    result_df = get_package_queries("models")[name](spark, snapshots[snapshot])
    predictions = [row[-1] for row in result_df.collect()]
    if name != "sales_anomaly_alerts":
        assert bool(predictions) == (snapshot == "odd")
        assert all(
            isinstance(value, str) or (math.isfinite(value) and value >= 0)
            for value in predictions
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_customer_segments_form_compact_clusters(spark, scale):
    customers = queries.customer_segments(spark, data_folder(scale)).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "orders", "sales_amount"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_repeat_purchase_model_beats_base_rate_and_is_comparable_to_recency_baseline(
    spark, medium
):
    result_df = queries.repeat_purchase_model(spark, medium)
    expected_sql = f"""
        SELECT sls_cust_id, DATE '2024-07-01' - max(order_date) FILTER (order_date < '2024-07-01') AS recency,
            bool_or({HOLDOUT_PREDICATE})
        FROM {PURCHASES_SQL} GROUP BY ALL HAVING recency IS NOT NULL
    """
    assert_rows(result_df.drop("probability"), run_reference_sql(expected_sql, medium))
    customers = result_df.toPandas()
    labels = customers.bought_again
    assert ((customers.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)
    assert (
        roc_auc(customers.probability, labels)
        >= roc_auc(-customers.recency_days, labels) - 0.03
    )


def test_repeat_purchase_predictions_ignore_sales_after_cutoff(spark, snapshots):
    sales_df = open_layers(spark, snapshots["sample"]).silver[schemas.SALES]
    with_holdout, without_holdout = (
        dict(
            predict_repeat_purchases(df, queries.MID_YEAR)
            .select("customer_id", "probability")
            .collect()
        )
        for df in (sales_df, sales_df.where(col("sls_order_dt") < queries.MID_YEAR))
    )
    assert with_holdout == pytest.approx(without_holdout)


@pytest.mark.parametrize("is_odd", [False, True], ids=["sample", "odd"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, medium, snapshots, is_odd
):
    folder = snapshots["odd"] if is_odd else medium

    def get_products_by_customer(date_predicate: str) -> dict[int, set]:
        source_sql = (
            f"{PURCHASES_SQL} AND product_number IS NOT NULL AND {date_predicate}"
        )
        rows = run_reference_sql(
            f"SELECT sls_cust_id, list(product_number) FROM {source_sql} GROUP BY ALL",
            folder,
        )
        return {customer_id: set(products) for customer_id, products in rows}

    train = get_products_by_customer("order_date < '2024-07-01'")
    holdout = get_products_by_customer(HOLDOUT_PREDICATE)
    buyer_counts = pd.Series(
        [product for products in train.values() for product in products]
    ).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations_by_customer = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, folder).collect()):
        recommendations_by_customer[row.customer_id].append(row)

    hits = baseline_hits = 0
    for customer_id, products in train.items():
        baseline = set(
            islice((product for product in best_sellers if product not in products), 10)
        )
        rows = recommendations_by_customer.pop(customer_id, [])
        recommended = {row.product_number for row in rows}
        assert [row.recommendation_rank for row in rows] == list(
            range(1, len(baseline) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert (
            len(recommended) == len(baseline)
            and recommended <= set(best_sellers) - products
        )
        hits += bool(recommended & holdout.get(customer_id, set()))
        baseline_hits += bool(baseline & holdout.get(customer_id, set()))
    assert not recommendations_by_customer
    assert is_odd or hits >= 1.3 * baseline_hits > 0


def test_forecast_and_shipping_models_have_no_target_leakage(spark, snapshots):
    silver = dict(open_layers(spark, snapshots["sample"]).silver)
    cutoff = queries.MID_YEAR
    order_date = col("sls_order_dt")
    ship_date = col("sls_ship_dt")
    # Append the order date to the order number so that no order spans the cutoff.
    sales_df = silver[schemas.SALES].withColumn(
        "sls_ord_num", concat("sls_ord_num", order_date.cast("string"))
    )
    is_holdout = (order_date >= cutoff) & datediff(ship_date, order_date).between(
        0, 300
    )
    shift = when(is_holdout, 30).otherwise(0)
    delayed_df = sales_df.withColumn("sls_ship_dt", date_add(ship_date, shift))
    increased_quantity_df = sales_df.withColumn(
        "sls_quantity", col("sls_quantity") + shift
    )
    for model, perturbed_df in (
        (shipping_days, delayed_df),
        (category_forecast, increased_quantity_df),
    ):
        before, after = (
            {
                row[:2]: row[-1]
                for row in model(
                    DerivedStar(silver | {schemas.SALES: df}), cutoff
                ).collect()
            }
            for df in (sales_df, perturbed_df)
        )
        assert before and before == pytest.approx(after)


def test_category_suggestions_are_accurate_on_holdout_products(spark, large):
    result_df = queries.suggest_product_category(spark, large)
    sql = "SELECT product_key, product_name, category FROM dim_product WHERE category IS NULL OR product_key % 5 = 0"
    assert_rows(result_df.drop("suggested_category"), run_reference_sql(sql, large))
    holdout = result_df.dropna(subset="category").toPandas()
    assert (holdout.suggested_category == holdout.category).mean() >= 0.8


def test_injected_anomalies_are_flagged_without_false_positives(spark, tmp_path):
    rng = random.Random(5)
    start_date = date(2023, 1, 1)
    anomalies = {
        40: "no_sales",
        100: "too_many_lines",
        200: "too_few_lines",
        300: "unusual_value",
    }
    volume_factors = {"no_sales": 0, "too_many_lines": 3, "too_few_lines": 0.1}
    lines = []
    for offset in range(365):
        day, anomaly = start_date + timedelta(offset), anomalies.get(offset)
        mean_volume = (50 + 3 * day.month) * (1.5 if day.weekday() == 5 else 1)
        for _ in range(
            round(
                rng.gauss(mean_volume, mean_volume**0.5)
                * volume_factors.get(anomaly, 1)
            )
        ):
            price = rng.randint(10, 30) * (100 if anomaly == "unusual_value" else 1)
            lines.append(
                ("O1", "P1", None, int(day.strftime("%Y%m%d")), 0, 0, price, 1, price)
            )
    folder = write_snapshot(tmp_path, {schemas.SALES: [*lines, (None,) * 9]})
    alerts_df = queries.sales_anomaly_alerts(
        spark, folder, start_date, date(2023, 12, 31)
    ).where("scope = 'all'")
    expected = [
        (start_date + timedelta(offset), anomaly)
        for offset, anomaly in anomalies.items()
    ]
    assert_rows(alerts_df.select("order_date", "alert"), expected)


def make_sales_line(
    day: date,
    customer: int = 0,
    product: str = "P1",
    quantity: int = 1,
    price: int | None = 10,
) -> tuple:
    return (
        "O1",
        product,
        customer,
        int(day.strftime("%Y%m%d")),
        0,
        0,
        None,
        quantity,
        price,
    )


def make_customers_in_countries(countries: list[str]) -> dict[str, list[tuple]]:
    return {
        schemas.CUSTOMERS: [
            (customer_id, *[None] * 6) for customer_id in range(len(countries))
        ],
        schemas.LOCATIONS: [
            (str(customer_id), country) for customer_id, country in enumerate(countries)
        ],
    }


def test_invalid_amounts_are_flagged_in_a_small_market_across_years(spark, tmp_path):
    rng = random.Random(2)
    start_date = date(2024, 9, 1)
    anomalies = {50: {"price": 0}, 140: {"price": None}, 170: {"quantity": -1}}
    lines = [make_sales_line(date(1900, 1, 1)), make_sales_line(date(2099, 1, 1))]
    for offset in range(200):
        for customer_id, count in ((0, rng.randint(150, 190)), (1, rng.randint(5, 8))):
            overrides = anomalies.get(offset, {}) if customer_id else {}
            line_kwargs = [
                {"price": rng.randint(5, 60)} | overrides for _ in range(count)
            ]
            lines += [
                make_sales_line(start_date + timedelta(offset), customer_id, **kwargs)
                for kwargs in line_kwargs
            ]
    folder = write_snapshot(
        tmp_path,
        {schemas.SALES: lines, **make_customers_in_countries(["Chile", "Malta"])},
    )
    alerts = queries.sales_anomaly_alerts(spark, folder).collect()
    expected = {
        (start_date + timedelta(offset), "broken_money") for offset in anomalies
    }
    assert {
        (row.order_date, row.alert) for row in alerts if row.country == "Malta"
    } == expected
    assert {(row.order_date, row.alert) for row in alerts} == expected


def test_recommendations_use_full_purchase_history(spark, tmp_path):
    day = date(2024, 1, 1)
    peer_lines = [
        make_sales_line(day, 10 * group + i, f"{group}{item}")
        for group in (1, 2, 3, 4)
        for i in range(5)
        for item in "AB"
    ]
    target_lines = [
        make_sales_line(day, 0, product)
        for product in ("1A", "1A", "1A", "2A", "2A", "4A")
    ]
    sales_df = open_layers(
        spark, write_snapshot(tmp_path, {schemas.SALES: peer_lines + target_lines})
    ).silver[schemas.SALES]
    result_df = recommend_products(sales_df, queries.MID_YEAR, places=3).where(
        "customer_id = 0"
    )
    assert_rows(
        result_df.select("recommendation_rank", "product_number"),
        [(1, "1B"), (2, "2B"), (3, "4B")],
    )


def test_shipping_model_fits_lowest_volume_country_among_many(spark, tmp_path):
    orders = [
        (customer, year)
        for customer in range(70)
        for year in [2023] * (30 if customer < 69 else 20) + [2024]
    ]
    lines = [
        (
            f"O{n}",
            "P1",
            customer,
            year * 10_000 + 101,
            year * 10_000 + (103 if customer < 69 else 121),
            0,
            1,
            1,
            1,
        )
        for n, (customer, year) in enumerate(orders)
    ]
    folder = write_snapshot(
        tmp_path,
        {
            schemas.SALES: lines,
            **make_customers_in_countries([f"Land {n}" for n in range(70)]),
        },
    )
    predictions = queries.shipping_days_model(spark, folder).collect()
    assert len(predictions) == 70 and all(
        abs(row.predicted_days - row.actual_days) < 1 for row in predictions
    )


def test_forecast_uses_old_history_and_ignores_outlier_dates(spark, tmp_path):
    def run_forecast(name: str, extra_lines: list[tuple]) -> dict[int, float]:
        base_lines = [
            make_sales_line(date(year, month, 1), quantity=100)
            for year in range(2014, 2025)
            for month in range(1, 13)
        ]
        tables = {
            schemas.SALES: base_lines + extra_lines,
            schemas.PRODUCTS: [(1, "PK-DP-P1", *[None] * 5)],
            schemas.CATEGORIES: [("PK_DP", "Packs", None, None)],
        }
        forecast_df = queries.category_demand_forecast(
            spark, write_snapshot(tmp_path / name, tables)
        )
        return {
            row.forecast_month.month: row.forecast_quantity
            for row in forecast_df.collect()
        }

    assert list(
        run_forecast(
            "stray", [make_sales_line(date(1900, 12, 1), quantity=900)]
        ).values()
    ) == pytest.approx([100] * 6)
    seasonal = run_forecast(
        "peaked",
        [
            make_sales_line(date(year, 12, 1), quantity=900)
            for year in (2015, 2016, 2017)
        ],
    )
    assert seasonal[12] > 1.5 * seasonal[11]
