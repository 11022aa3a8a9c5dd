"""Reporting queries for a snapshot or warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import open_layers
from cupel.plans.facts import build_sales_as_of
from cupel.reports import customers, fulfilment, products, sales
from cupel.reports.daily import Period
from cupel.schemas import PRODUCTS, SALES

REPORT_DATE = date(2025, 1, 1)
FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2024, 12, 31)


def sales_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales KPIs per year and overall.

    Distinct counts of orders, customers and products are exact, and are recomputed for ``all`` rather than summed
    across years.
    """
    return sales.compute_key_metrics(open_layers(spark, folder).star)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales for every combination of year, country, category and product line.

    This single table supports any dashboard filter on the four dimensions. ``rolled_up`` distinguishes a rolled-up
    dimension from an actual null value.
    """
    return sales.cube(open_layers(spark, folder).star)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales trends per country.

    Each month includes the year-to-date total, a moving average over three calendar months, and year-over-year
    growth.
    """
    return sales.compute_monthly_trend(open_layers(spark, folder).star)


def category_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subcategory's share of category sales and total sales.

    Orphan sales and uncategorized products are grouped in the null category row, so the shares sum to 1.
    """
    return sales.compute_category_shares(open_layers(spark, folder).star)


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate category sales by gender, marital status and age group.

    Age is calculated as of the order date and bucketed by decade, so a customer may appear in multiple age groups.
    Sales to unknown customers are excluded.
    """
    return sales.compute_sales_by_demographics(open_layers(spark, folder).star)


def gross_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly gross margin per category using point-in-time costs.

    The margin includes only lines with a non-null amount, quantity and cost; ``costed_lines`` counts those lines.
    """
    silver = open_layers(spark, folder).silver
    return sales.compute_gross_margin(
        build_sales_as_of(silver[SALES], silver[PRODUCTS])
    )


def return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly return rates per category."""
    return sales.compute_returns(open_layers(spark, folder).star)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose year-over-year sales changes into volume, price, and gained and lost products."""
    return sales.compute_revenue_bridge(open_layers(spark, folder).silver[SALES])


def top_products_by_market(
    spark: SparkSession, folder: str, top_n: int = 5
) -> DataFrame:
    """Rank the best-selling products per country and category.

    Returns the ``top_n`` products by sales amount in each market. Ranks are unique within a market.
    """
    return products.rank_top_products_by_market(open_layers(spark, folder).star, top_n)


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime sales for every current product.

    Unsold products appear with zero totals, which helps identify products to discontinue.
    """
    return products.compute_lifetime_sales(open_layers(spark, folder).star)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales.

    Top sellers accounting for the first 80% of sales are class A, and those up to 95% are class B. Retired and
    unknown products are included.
    """
    return products.assign_abc_classes(open_layers(spark, folder).silver[SALES])


def basket_pairs(spark: SparkSession, folder: str, min_orders: int = 3) -> DataFrame:
    """Find pairs of products that are frequently ordered together.

    A pair must appear in at least ``min_orders`` orders. ``confidence`` is the fraction of the first product's
    orders that also contain the second, and a ``lift`` above 1 means they co-occur more often than by chance.
    """
    return products.find_frequent_pairs(
        open_layers(spark, folder).silver[SALES], min_orders
    )


def frequent_product_sets(
    spark: SparkSession, folder: str, min_orders: int = 10
) -> DataFrame:
    """Find frequent itemsets of products ordered together.

    Returns every set of two or more products that appears in at least ``min_orders`` orders, with its exact order
    count.
    """
    return products.find_frequent_itemsets(
        open_layers(spark, folder).silver[SALES], min_orders
    )


def shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days from order to shipment per country and month.

    The median and 95th percentile are exact. Unshipped lines and lines shipped before their order date are
    excluded.
    """
    return fulfilment.compute_shipping_times(open_layers(spark, folder).star)


def open_order_backlog(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Compute the daily backlog of lines ordered but not yet shipped.

    Returns one row per day from ``start`` to ``end``, inclusive. A line without a shipping date stays open.
    """
    return fulfilment.compute_daily_backlog(
        open_layers(spark, folder).silver[SALES], Period(start, end)
    )


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime purchases and sales rank for every customer.

    Customers with no purchases appear with zero totals. Equal amounts share a rank.
    """
    return customers.compute_lifetime_purchases(open_layers(spark, folder).star)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention by cohort.

    Returns one row per first-purchase month and number of months since, with the fraction of the cohort that made
    a purchase in that month.
    """
    return customers.compute_cohort_retention(open_layers(spark, folder).silver[SALES])


def rfm_scores(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for every customer with purchases.

    Scores range from 1 to 5, where 5 is best, and use only orders before ``report_date``. Equal values get equal
    scores.
    """
    return customers.rfm_scores(open_layers(spark, folder).silver[SALES], report_date)


def rolling_active_customers(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Count new customers and 1-day, 30-day and 365-day active customers for each day.

    Returns one row per day from ``start`` to ``end``, inclusive. All counts are exact.
    """
    return customers.count_rolling_active_customers(
        open_layers(spark, folder).silver[SALES], Period(start, end)
    )
