"""Variants of the sales fact for queries that the star schema does not support."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cupel.functions import match_key, total
from cupel.operators.cleansing import drop_null_keys, project_rename
from cupel.operators.numbering import assign_surrogate_key
from cupel.operators.sequences import add_running_total_by_key
from cupel.operators.temporal import as_of_join
from cupel.schemas import SALES_COLUMNS

SALES_KEY_ORDER = (
    "sls_order_dt",
    *(name for name in SALES_COLUMNS if name != "sls_order_dt"),
)


def build_sales_as_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per silver sales line, joined to the product version valid on its order date.

    Unlike the star schema, this preserves retired products and historical costs.
    """
    joined = as_of_join(
        sales.withColumn("product", match_key("sls_prd_key")),
        products.withColumn("product", match_key("prd_key")),
        key="product",
        day="sls_order_dt",
        start="prd_start_dt",
        end="prd_end_dt",
        columns=["prd_id", "prd_cost", "cat_id"],
    )
    column_map = {
        "sls_ord_num": "order_number",
        "sls_prd_key": "product_number",
        "sls_cust_id": "customer_id",
        "sls_order_dt": "order_date",
        "sls_sales": "sales_amount",
        "sls_quantity": "quantity",
        "prd_id": "product_id",
        "cat_id": "category_id",
        "prd_cost": "cost",
        "prd_start_dt": "version_start",
    }
    return project_rename(joined, column_map)


def assign_sales_keys(sales: DataFrame) -> DataFrame:
    """Add a gapless ``sales_key`` and a per-order ``line_number`` to silver sales. The CRM provides neither."""
    keyed = assign_surrogate_key(
        sales.select(*SALES_COLUMNS), SALES_KEY_ORDER, "sales_key"
    )
    has_order = col("sls_ord_num").isNotNull()
    numbered = add_running_total_by_key(
        keyed.filter(has_order), "sls_ord_num", ["sales_key"], lit(1), "line_number"
    )
    lines = numbered.unionByName(keyed.filter(~has_order), allowMissingColumns=True)
    return lines.select("sales_key", col("line_number").cast("int"), *SALES_COLUMNS)


def build_order_fact(sales: DataFrame) -> DataFrame:
    """Aggregate silver sales lines to one row per order, with totals and shipping status.

    ``status`` is ``open``, ``partly_shipped`` or ``shipped``, and only a shipped order has a ``completed_date``.
    ``customer_id`` is null if the order has multiple customers. Lines without an order number are excluded.
    """
    customer_id = col("sls_cust_id")
    ship_date = col("sls_ship_dt")
    is_complete = count(ship_date) == count("*")
    status = (
        when(is_complete, "shipped")
        .when(count(ship_date) > 0, "partly_shipped")
        .otherwise("open")
    )
    orders = drop_null_keys(sales, ["sls_ord_num"]).groupBy(
        col("sls_ord_num").alias("order_number")
    )
    return orders.agg(
        when(F.min(customer_id) == F.max(customer_id), F.min(customer_id)).alias(
            "customer_id"
        ),
        F.min("sls_order_dt").alias("order_date"),
        F.min(ship_date).alias("first_shipping_date"),
        when(is_complete, F.max(ship_date)).alias("completed_date"),
        status.alias("status"),
        count("*").alias("line_count"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("sales_amount"),
        total(when(ship_date.isNull(), col("sls_sales"))).alias("unshipped_amount"),
    )
