"""Customer reports: lifetime purchases, cohort retention, RFM scores and active customer counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    lag,
    lead,
    least,
    lit,
)

from cupel.functions import month_number, month_of, ratio, total
from cupel.operators.cleansing import drop_null_keys, project_rename
from cupel.operators.quantiles import add_quantile_scores, rank_descending
from cupel.plans.star import CUSTOMER, Star
from cupel.reports.daily import MeasureDelta, Period, compute_daily_balances
from cupel.reports.sales import lifetime_measures
from cupel.scratch import store


def filter_valid_purchases(sales: DataFrame) -> DataFrame:
    """Return silver lines with a non-null customer id and order date, even if the customer is not in the CRM."""
    column_mapping = {
        "sls_cust_id": "customer_id",
        "sls_order_dt": "order_date",
        "sls_ord_num": "order_number",
        "sls_prd_key": "product_number",
        "sls_sales": "sales_amount",
    }
    return drop_null_keys(
        project_rename(sales, column_mapping), ["customer_id", "order_date"]
    )


def compute_lifetime_purchases(star: Star) -> DataFrame:
    """Compute purchase metrics and sales rank for every customer dimension row, including those with no orders."""
    measures = [count_distinct("product_key").alias("products"), *lifetime_measures()]
    measure_cols = (
        "orders",
        "products",
        "sales_amount",
        "quantity",
        "first_order_date",
        "last_order_date",
    )
    customers = (
        star.totals_per_member(CUSTOMER, measures, "product_key")
        .select("customer_key", "customer_id", "country", *measure_cols)
        .fillna(0, ["orders", "products", "sales_amount", "quantity"])
        .withColumn("average_order_value", ratio("sales_amount", "orders"))
    )
    return rank_descending(store(customers), "sales_amount", "sales_rank")


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    by_customer_month = filter_valid_purchases(sales).groupBy(
        "customer_id", month_of("order_date").alias("month")
    )
    cohorts = by_customer_month.agg(total("sales_amount").alias("amount")).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = cohorts.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), F.sum("amount").alias("sales_amount")
    )
    # Every customer is active in the cohort's first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "sales_amount",
    )


def compute_rfm_values(sales: DataFrame, report_date: date) -> DataFrame:
    """Compute each customer's recency, order count and total spend from orders before ``report_date``."""
    prior_purchases = filter_valid_purchases(sales).filter(
        col("order_date") < lit(report_date)
    )
    return prior_purchases.groupBy("customer_id").agg(
        datediff(lit(report_date), F.max("order_date")).alias("recency_days"),
        count_distinct("order_number").alias("orders"),
        total("sales_amount").alias("sales_amount"),
    )


def rfm_scores(sales: DataFrame, report_date: date) -> DataFrame:
    """Add a quintile score for each value from ``compute_rfm_values``, where 5 is best."""
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("sales_amount"),
    }
    return add_quantile_scores(
        store(compute_rfm_values(sales, report_date)), score_inputs, levels=5
    )


def count_rolling_active_customers(
    sales: DataFrame, period: Period, windows: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Compute exact daily counts of new customers and of active customers in each trailing window.

    ``windows`` holds the window lengths in days. Each purchase starts an active interval that ends when the window
    expires or at the customer's next purchase, whichever comes first.
    """
    order_date = col("order_date")
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    purchase_dates = (
        filter_valid_purchases(sales).select("customer_id", order_date).distinct()
    )
    intervals = purchase_dates.withColumns(
        {
            "next_day": lead(order_date).over(by_customer),
            "is_first": lag(order_date).over(by_customer).isNull().cast("int"),
        }
    )
    deltas = [
        MeasureDelta(order_date, [1] * len(windows) + [col("is_first")]),
        MeasureDelta(date_add(order_date, 1), [0] * len(windows) + [-col("is_first")]),
    ]
    for days in windows:
        decrements = [-1 if other_days == days else 0 for other_days in windows]
        deltas.append(
            MeasureDelta(
                least("next_day", date_add(order_date, days)), [*decrements, 0]
            )
        )
    return compute_daily_balances(
        intervals,
        deltas,
        [*(f"active_{days}d" for days in windows), "new_customers"],
        period,
    )
