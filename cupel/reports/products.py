"""Product reports: top sellers, lifetime sales, ABC classification and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, row_number, size, when

from cupel.functions import match_key, ratio, total
from cupel.operators.itemsets import Baskets
from cupel.operators.numbering import add_running_totals
from cupel.plans.star import PRODUCT, Star
from cupel.reports.sales import lifetime_measures


def rank_top_products_by_market(star: Star, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by sales per country and category, breaking ties by lowest product key."""
    product_cols = ("product_key", "product_number", "product_name")
    lines = star.sales_with("country", "product_key").filter(
        col("product_key").isNotNull()
    )
    product_sales = lines.groupBy("country", "product_key").agg(
        total("sales_amount").alias("sales_amount")
    )
    window = Window.partitionBy("country", "category").orderBy(
        desc("sales_amount"), "product_key"
    )
    ranked = product_sales.join(star.dim_product, "product_key").withColumn(
        "sales_rank", row_number().over(window)
    )
    top_products = ranked.filter(col("sales_rank") <= top_n)
    return top_products.select(
        "country", "category", "sales_rank", *product_cols, "sales_amount"
    )


def compute_lifetime_sales(star: Star) -> DataFrame:
    """Compute lifetime sales metrics for every product dimension row, including unsold products."""
    measures = [count_distinct("customer_id").alias("customers"), *lifetime_measures()]
    measure_cols = (
        "orders",
        "customers",
        "sales_amount",
        "quantity",
        "first_order_date",
        "last_order_date",
    )
    return (
        star.totals_per_member(PRODUCT, measures, "customer_id")
        .select("product_key", "product_number", "category", "cost", *measure_cols)
        .fillna(0, ["orders", "customers", "sales_amount", "quantity"])
        .withColumn("average_price", ratio("sales_amount", "quantity"))
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive silver sales as A, B or C by the cumulative share of higher-ranked products."""
    product_sales = (
        sales.filter(col("sls_prd_key").isNotNull())
        .groupBy(match_key("sls_prd_key").alias("product_number"))
        .agg(F.sum("sls_sales").alias("sales_amount"))
        .filter(col("sales_amount") > 0)
    )
    running_total_inputs = {"sales_rank": lit(1), "through": col("sales_amount")}
    ranked = add_running_totals(
        product_sales, [desc("sales_amount"), "product_number"], running_total_inputs
    )
    with_grand_total = ranked.withColumn(
        "whole", ranked.agg(F.sum("sales_amount")).scalar()
    )

    def is_prior_share_below(percent: int) -> Column:
        prior_total = col("through") - col("sales_amount")
        return (
            prior_total.cast("decimal(20)") * 100
            < col("whole").cast("decimal(20)") * percent
        )

    abc_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return with_grand_total.select(
        *product_sales.columns,
        "sales_rank",
        (col("through") / col("whole")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def _baskets(sales: DataFrame, min_orders: int) -> Baskets:
    return Baskets(
        sales.withColumn("product", match_key("sls_prd_key")),
        "sls_ord_num",
        "product",
        min_orders,
    )


def find_frequent_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    baskets = _baskets(sales, min_orders)
    pairs = baskets.frequent_pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    pair_count = col("pair_orders").cast("double")
    marginal_product = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumns(
        {
            "confidence": pair_count / col("orders_a"),
            "lift": pair_count * baskets.count().scalar() / marginal_product,
        }
    )


def find_frequent_itemsets(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Find product itemsets of any size that appear in at least ``min_orders`` orders."""
    return (
        _baskets(sales, min_orders)
        .frequent_sets()
        .select(
            col("items").alias("products"),
            size("items").alias("set_size"),
            col("baskets").alias("orders"),
        )
    )
