"""Data quality checks for sales lines: dates, repairs, order consistency and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    xxhash64,
)

from cupel.functions import (
    derive_unit_price,
    is_impossible_date,
    match_key,
    month_of,
    parse_int_date,
    reconcile_amount,
    total,
)
from cupel.layers import Layers
from cupel.operators.cleansing import drop_null_keys
from cupel.operators.quantiles import exact_medians
from cupel.operators.skew import skewed_join
from cupel.schemas import SALES, SALES_COLUMNS, SALES_DATES
from cupel.scratch import store, materialize_if_large


def impossible_dates(raw_sales: DataFrame) -> DataFrame:
    """Return each invalid date value that a strict load rejects, with its line count and lowest order number."""
    dates = raw_sales.unpivot("sls_ord_num", SALES_DATES, "column_name", "raw_value")
    return (
        dates.filter(is_impossible_date(col("raw_value")))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("line_count"), F.min("sls_ord_num").alias("first_order"))
    )


def summarize_repairs(raw_sales: DataFrame) -> DataFrame:
    """Summarize lines by amount and price issue, with change counts and total sales before and after repair."""
    amount = col("sls_sales")
    quantity = col("sls_quantity")
    price = col("sls_price")
    clean_amount = reconcile_amount(amount, quantity, price)
    amount_case = (
        when(amount.isNull(), "missing")
        .when(amount <= 0, "not_positive")
        .when(quantity.isNull() | price.isNull(), "unchecked")
        .when(amount != clean_amount, "mismatch")
        .otherwise("ok")
    )
    price_case = (
        when(price.isNull(), "missing")
        .when(price == 0, "zero")
        .when(price < 0, "negative")
        .otherwise("ok")
    )
    return raw_sales.groupBy(
        amount_case.alias("amount_case"), price_case.alias("price_case")
    ).agg(
        count("*").alias("line_count"),
        count_if(~clean_amount.eqNullSafe(amount)).alias("amounts_changed"),
        count_if(~derive_unit_price(amount, quantity, price).eqNullSafe(price)).alias(
            "prices_changed"
        ),
        total(amount).alias("raw_amount"),
        total(clean_amount).alias("clean_amount"),
    )


def find_inconsistent_orders(raw_sales: DataFrame) -> DataFrame:
    """Find orders with duplicate lines, multiple customers or multiple valid order dates.

    Most orders are consistent, so compact hashes prefilter candidate orders. Only their lines are compared on all
    columns, so a hash collision adds a little work but cannot change the result.
    """
    lines = drop_null_keys(raw_sales, ["sls_ord_num"]).withColumn(
        "order_hash", xxhash64("sls_ord_num")
    )
    customer_id = col("sls_cust_id")
    order_date = col("sls_order_dt")
    has_conflict = (F.min(customer_id) < F.max(customer_id)) | (
        F.min(order_date) < F.max(order_date)
    )
    conflicts = (
        lines.groupBy("order_hash").agg(has_conflict.alias("varies")).filter("varies")
    )
    duplicates = (
        lines.groupBy("order_hash", F.hash(*SALES_COLUMNS))
        .count()
        .filter(col("count") > 1)
    )
    candidates = store(
        conflicts.select("order_hash").union(duplicates.select("order_hash")).distinct()
    )

    distinct_lines = (
        skewed_join(lines, candidates, "order_hash", "left_semi")
        .groupBy(*SALES_COLUMNS)
        .count()
    )
    orders = distinct_lines.groupBy(col("sls_ord_num").alias("order_number")).agg(
        F.sum("count").alias("line_count"),
        F.sum(col("count") - 1).alias("repeated_lines"),
        count_distinct("sls_cust_id").alias("customers"),
        count_distinct(parse_int_date(col("sls_order_dt"))).alias("order_dates"),
    )
    return orders.filter(
        (col("repeated_lines") > 0) | (col("customers") > 1) | (col("order_dates") > 1)
    )


def find_price_outliers(sales: DataFrame, factor: float = 10) -> DataFrame:
    """Find silver lines priced more than ``factor`` times above or below their product's median price."""
    lines = sales.filter(
        col("sls_prd_key").isNotNull() & (col("sls_price") > 0)
    ).select(
        col("sls_ord_num").alias("order_number"),
        match_key("sls_prd_key").alias("product_number"),
        col("sls_order_dt").alias("order_date"),
        col("sls_quantity").alias("quantity"),
        col("sls_price").alias("price"),
    )
    medians = materialize_if_large(
        exact_medians(lines, "product_number", "price", "median_price")
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        median > price * factor, "low"
    )
    with_medians = skewed_join(lines, medians, "product_number")
    return with_medians.filter(direction.isNotNull()).select(
        *lines.columns, median, direction.alias("direction")
    )


def reconcile_layers(layers: Layers) -> DataFrame:
    """Compute monthly sales per layer, with the differences caused by repairs and join fan-out."""
    bronze = layers.bronze[SALES].select(
        month_of(parse_int_date(col("sls_order_dt"))).alias("order_month"),
        lit(1).alias("source_rows"),
        col("sls_sales").alias("bronze_amount"),
    )
    silver = layers.silver[SALES].select(
        month_of("sls_order_dt").alias("order_month"),
        col("sls_sales").alias("silver_amount"),
    )
    is_orphan = col("customer_id").isNull() | col("product_number").isNull()
    gold = layers.star.sales_with("customer_id", "product_number").select(
        month_of("order_date").alias("order_month"),
        lit(1).alias("gold_rows"),
        col("sales_amount").alias("gold_amount"),
        when(is_orphan, col("sales_amount")).alias("orphan_amount"),
    )
    measures = (
        "source_rows",
        "gold_rows",
        "bronze_amount",
        "silver_amount",
        "gold_amount",
        "orphan_amount",
    )
    combined = bronze.unionByName(silver, allowMissingColumns=True).unionByName(
        gold, allowMissingColumns=True
    )
    monthly_totals = combined.groupBy("order_month").agg(
        *(total(name).alias(name) for name in measures)
    )
    return monthly_totals.withColumns(
        {
            "repair_delta": col("silver_amount") - col("bronze_amount"),
            "join_delta": col("gold_amount") - col("silver_amount"),
        }
    )
