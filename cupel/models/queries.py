"""Train and apply models on a snapshot or warehouse, returning held-out actuals alongside predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.layers import open_layers
from cupel.models.anomalies import detect_sales_anomalies
from cupel.models.categories import suggest_categories
from cupel.models.customers import predict_repeat_purchases, segments
from cupel.models.demand import category_forecast
from cupel.models.recommendations import recommend_products
from cupel.models.shipping import shipping_days
from cupel.reports.queries import REPORT_DATE
from cupel.schemas import SALES

MID_YEAR = date(2024, 7, 1)


def customer_segments(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, order count and spend (RFM).

    Segment IDs are arbitrary; use the accompanying RFM values to interpret each segment.
    """
    return segments(open_layers(spark, folder).silver[SALES], report_date)


def repeat_purchase_model(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Predict the probability that each buyer orders again within six months.

    The model is trained only on orders before ``cutoff``. ``bought_again`` holds the actual outcome.
    """
    return predict_repeat_purchases(open_layers(spark, folder).silver[SALES], cutoff)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Recommend ten products that each buyer has not purchased yet.

    The model is trained on orders before ``cutoff``. It blends popular products from the clusters that the buyer
    purchases from with the overall best sellers.
    """
    return recommend_products(open_layers(spark, folder).silver[SALES], cutoff)


def category_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Forecast monthly units per category, six months ahead.

    The model is trained on orders before ``cutoff``. Actual and prior-year units are returned alongside the
    forecast.
    """
    return category_forecast(open_layers(spark, folder).star, cutoff)


def shipping_days_model(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict how many days each order will take to ship in full.

    The model is trained on orders before ``cutoff`` and applied to the rest. Actual lead times are returned
    alongside the predictions.
    """
    return shipping_days(open_layers(spark, folder).star, cutoff)


def suggest_product_category(
    spark: SparkSession, folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict a category for uncategorized products and for every fifth key, held out to measure accuracy."""
    products = open_layers(spark, folder).star.dim_product.select(
        "product_key", "product_name", "category"
    )
    is_training = col("category").isNotNull() & (
        col("product_key") % hold_out_every != 0
    )
    return suggest_categories(
        products.filter(is_training), products.filter(~is_training)
    )


def sales_anomaly_alerts(
    spark: SparkSession,
    folder: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Flag days with anomalous sales for a country or category.

    Too few lines, or lines without a positive amount, suggest a faulty load; too many suggest a duplicate load or an
    event. Baselines account for growth, seasonality and weekday. The date range defaults to the whole trading period.
    """
    return detect_sales_anomalies(open_layers(spark, folder).star, first, last)
