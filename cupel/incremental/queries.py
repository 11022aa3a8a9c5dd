"""Queries that apply a snapshot's updates to its initial load, using a scratch warehouse where storage is needed."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cupel import incremental, jobs
from cupel.functions import timestamp_literal
from cupel.incremental.customers import (
    SILVER_CUSTOMERS,
    find_changed_fields,
    build_customer_versions,
    apply_customer_updates,
)
from cupel.incremental.keys import COMPLETE_DIMENSION, KEY_MAP, ORIGIN, PLACEHOLDER
from cupel.incremental.products import BRONZE_PRODUCTS, SILVER_PRODUCTS
from cupel.incremental.sales import MONTHLY_TOTALS, SILVER_SALES, compute_restatements
from cupel.incremental.screening import validate_updates
from cupel.jobs.silver import load_silver_table
from cupel.layers import Layers, open_layers, read_stored_layers
from cupel.operators.joins import Lookup, lookup_attributes
from cupel.operators.skew import skewed_join
from cupel.schemas import (
    CATEGORIES,
    CUSTOMER_COLUMNS,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    LOAD_TIME,
    ORDER_MONTH,
    PRODUCT_UPDATES,
    PRODUCTS,
    RECEIVED_AT,
    SALES,
    SALES_COLUMNS,
    SALES_UPDATES,
    UPDATE_SCHEMAS,
)
from cupel.scratch import store
from cupel.settings import SNAPSHOT_SETTINGS
from cupel.sources.snapshot import read_table
from cupel.warehouse import Warehouse, scratch_warehouse

_INITIAL_LOAD_SETTINGS = replace(SNAPSHOT_SETTINGS, sales_by_month=True)
_MERGE_KWARGS = {"batch": "snapshot", "load_time": SNAPSHOT_SETTINGS.load_time}
_MEASURES = ("order_number", "order_date", "sales_amount", "quantity")
_ATTRIBUTES = ("customer_id", "last_name", "country", "product_id", "category", "cost")


def _build_warehouse_with_products(spark: SparkSession, layers: Layers) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    tables = {
        BRONZE_PRODUCTS: layers.bronze[PRODUCTS],
        SILVER_PRODUCTS: layers.silver[PRODUCTS],
        f"silver.{CATEGORIES}": layers.silver[CATEGORIES],
    }
    warehouse.publish_tables(tables)
    return warehouse


def _get_updated_customers(
    spark: SparkSession, folder: str, layers: Layers
) -> DataFrame:
    accepted_df = validate_updates(
        read_table(spark, folder, CUSTOMER_UPDATES), CUSTOMER_UPDATES
    ).accepted
    return apply_customer_updates(
        layers.silver[CUSTOMERS], accepted_df, SNAPSHOT_SETTINGS.load_time
    )


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver customers after the upsert, each marked as inserted, updated or kept.

    An update is applied only if its record is at least as recent as the existing one. Updates with a null ID or
    an oversized string are quarantined.
    """
    warehouse = scratch_warehouse(spark)
    initial_load = warehouse.full_refresh(
        SILVER_CUSTOMERS, open_layers(spark, folder).silver[CUSTOMERS]
    )
    incremental.upsert_customers(
        warehouse, read_table(spark, folder, CUSTOMER_UPDATES), **_MERGE_KWARGS
    )
    initial_ids_df = warehouse.read_staged(initial_load).select(
        "cst_id", lit(True).alias("was_stored")
    )
    outcome = when(col("was_stored").isNull(), "inserted").when(
        col(RECEIVED_AT).isNull(), "kept"
    )
    customers_df = warehouse.read(SILVER_CUSTOMERS).join(
        initial_ids_df, "cst_id", "left"
    )
    return customers_df.select(
        *CUSTOMER_COLUMNS, RECEIVED_AT, outcome.otherwise("updated").alias("outcome")
    )


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver products after merging their updates.

    The result is equivalent to reprocessing the merged raw history, so a new version can end-date an existing one
    that was not resent.
    """
    warehouse = _build_warehouse_with_products(spark, open_layers(spark, folder))
    incremental.merge_product_versions(
        warehouse, read_table(spark, folder, PRODUCT_UPDATES), **_MERGE_KWARGS
    )
    return warehouse.read(SILVER_PRODUCTS).drop(LOAD_TIME)


def merge_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver sales after replacing each updated order with its latest delivery.

    Only order-month partitions with added or removed lines are rewritten. ``received_at`` is null for lines from
    the initial load.
    """
    warehouse = scratch_warehouse(spark)
    load_silver_table(
        warehouse, SALES, read_table(spark, folder, SALES), _INITIAL_LOAD_SETTINGS
    )
    incremental.merge_sales_orders(
        warehouse, read_table(spark, folder, SALES_UPDATES), **_MERGE_KWARGS
    )
    return warehouse.read(SILVER_SALES).select(*SALES_COLUMNS, RECEIVED_AT)


def refresh_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per month and product after the sales updates, with the change in each amount.

    Totals are adjusted incrementally from the removed and added lines; unchanged orders are not re-aggregated.
    """
    warehouse = scratch_warehouse(spark)
    load_silver_table(
        warehouse, SALES, read_table(spark, folder, SALES), _INITIAL_LOAD_SETTINGS
    )
    initial_totals = incremental.build_monthly_totals(warehouse)
    incremental.merge_sales_orders(
        warehouse, read_table(spark, folder, SALES_UPDATES), **_MERGE_KWARGS
    )
    group_key = struct(ORDER_MONTH, "product_number").alias("group")
    opening_df = warehouse.read_staged(initial_totals).select(
        group_key, col("sales_amount").alias("opening")
    )
    amount_change = col("sales_amount") - coalesce("opening", lit(0))
    totals_df = warehouse.read(MONTHLY_TOTALS).select(
        group_key, "line_count", "quantity", "sales_amount"
    )
    return totals_df.join(opening_df, "group", "left").select(
        "group.*", *totals_df.columns[1:], amount_change.alias("amount_change")
    )


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order months that the sales updates would restate, without merging them."""
    existing_df = open_layers(spark, folder).silver[SALES]
    updates_df = read_table(spark, folder, SALES_UPDATES)
    return compute_restatements(existing_df, updates_df, SNAPSHOT_SETTINGS.load_time)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's names and codes.

    Silver keeps only the latest record. Here each customer's versions have contiguous validity ranges, and the
    current version is open-ended.
    """
    return build_customer_versions(
        read_table(spark, folder, CUSTOMERS),
        read_table(spark, folder, CUSTOMER_UPDATES),
    )


def customer_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a field-level change feed for the customer updates.

    There is one row per customer and changed field, with the old and new values as strings, so that a downstream
    system can sync without a full copy.
    """
    layers = open_layers(spark, folder)
    updated_df = _get_updated_customers(spark, folder, layers).filter(
        col(RECEIVED_AT).isNotNull()
    )
    return find_changed_fields(layers.silver[CUSTOMERS], updated_df)


def stable_customer_keys(
    spark: SparkSession, folder: str, second_load: datetime = datetime(2025, 1, 15)
) -> DataFrame:
    """Return the key map after the initial load and two incremental loads, split at ``second_load``.

    Each load assigns keys only to new IDs. Unlike the dimension's row numbers, these keys never change, so facts
    that reference them do not need to be rebuilt.
    """
    warehouse = scratch_warehouse(spark)
    updates_df = read_table(spark, folder, CUSTOMER_UPDATES)
    is_before_cutoff = col(RECEIVED_AT) < timestamp_literal(second_load)
    load_dfs = [
        read_table(spark, folder, CUSTOMERS),
        updates_df.filter(is_before_cutoff),
        updates_df.filter(~is_before_cutoff),
    ]
    for load_no, records_df in enumerate(load_dfs):
        incremental.extend_key_map(warehouse, records_df, load_no)
    return warehouse.read(KEY_MAP).select("customer_id", "customer_key", "load_no")


def late_arriving_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder customers with their sales line counts, backfilled where a matching update exists.

    A placeholder gives orphaned sales a dimension row immediately and keeps its key when the CRM record arrives.
    """
    warehouse = scratch_warehouse(spark)
    layers = open_layers(spark, folder)
    incremental.add_placeholders(
        warehouse, layers.star.dim_customer, layers.bronze[SALES]
    )
    incremental.resolve_placeholders(
        warehouse, _get_updated_customers(spark, folder, layers)
    )
    placeholders_df = warehouse.read(COMPLETE_DIMENSION).filter(
        col(ORIGIN) == PLACEHOLDER
    )
    line_counts_df = (
        layers.bronze[SALES]
        .groupBy("sls_cust_id")
        .count()
        .toDF("customer_id", "line_count")
    )
    return placeholders_df.join(line_counts_df, "customer_id").select(
        "customer_id",
        "customer_key",
        "resolved",
        "first_name",
        "last_name",
        "create_date",
        "line_count",
    )


def incremental_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table with selected dimension attributes after applying all three update feeds.

    Gold is rebuilt from the merged silver tables, so previously orphaned sales match late-arriving customers, and
    sales of an end-dated product no longer match a product.
    """
    star = read_stored_layers(_build_updated_warehouse(spark, folder)).star
    return star.sales_with(*_ATTRIBUTES, of_line=_MEASURES, bucketed=True)


def replay_warehouse(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 1, 15)
) -> DataFrame:
    """Rebuild a fully updated warehouse from its raw layer as of ``cutoff`` and return the fact table.

    Records, versions and orders replaced by later deliveries are restored, and those added later are removed. Use
    this to roll back a bad delivery. ``received_at`` is null for lines from the initial load.
    """
    warehouse = _build_updated_warehouse(spark, folder)
    jobs.replay_warehouse(warehouse, cutoff)
    # All lines of an order come from the same delivery.
    arrival_times_df = (
        warehouse.read(SILVER_SALES)
        .select("sls_ord_num", RECEIVED_AT)
        .dropna()
        .distinct()
    )
    sales_df = read_stored_layers(warehouse).star.sales_with(
        *_ATTRIBUTES, of_line=_MEASURES, bucketed=True
    )
    joined_df = skewed_join(
        sales_df,
        store(arrival_times_df.toDF("order_number", RECEIVED_AT)),
        "order_number",
        "left",
        bucketed=True,
    )
    return joined_df.select(*_MEASURES, RECEIVED_AT, *_ATTRIBUTES)


def _build_updated_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    bronze = open_layers(spark, folder).bronze
    warehouse.publish_tables({f"bronze.{feed}": df for feed, df in bronze.items()})
    jobs.load_silver(warehouse, _INITIAL_LOAD_SETTINGS)
    incremental.apply_updates(
        warehouse,
        {feed: read_table(spark, folder, feed) for feed in UPDATE_SCHEMAS},
        **_MERGE_KWARGS,
    )
    return warehouse
