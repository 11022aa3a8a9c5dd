"""Queries that write snapshot data to a scratch warehouse and read it back by table or view name."""

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import open_layers
from cupel.schemas import (
    BIGINT,
    DATE,
    FEEDS,
    INT,
    PRODUCT_UPDATES,
    PRODUCTS,
    TEXT,
    build_schema,
)
from cupel.sources.snapshot import read_table
from cupel.warehouse import scratch_warehouse
from cupel.warehouse.declared import load_with_schema, quarantine_table_name

INCOMING_PRODUCTS_SCHEMA = build_schema(
    prd_id=BIGINT,
    prd_key=TEXT,
    prd_nm=TEXT,
    prd_line=TEXT,
    prd_cost=INT,
    prd_start_dt=DATE,
    prd_end_dt=DATE,
)


def conform_product_updates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Conform product updates to the target schema and quarantine rows with oversized strings.

    Returns both valid and quarantined rows. ``too_wide`` names the first oversized column and is null for valid
    rows. Strings are never truncated.
    """
    warehouse = scratch_warehouse(spark)
    table = "bronze.incoming_products"
    load_with_schema(
        warehouse,
        table,
        read_table(spark, snapshot_dir, PRODUCT_UPDATES),
        INCOMING_PRODUCTS_SCHEMA,
    )
    return warehouse.read(table).unionByName(
        warehouse.read(quarantine_table_name(table)), allowMissingColumns=True
    )


def current_costs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write silver products, publish a view of their current costs with column comments, and return its rows."""
    warehouse = scratch_warehouse(spark)
    products_table = f"silver.{PRODUCTS}"
    warehouse.full_refresh(
        products_table, open_layers(spark, snapshot_dir).silver[PRODUCTS]
    )
    warehouse.publish_view(
        "gold.current_costs",
        f"SELECT prd_key, prd_cost FROM {warehouse.name(products_table)} WHERE prd_end_dt IS NULL",
        {
            "product_number": "The number by which sales lines name the product",
            "cost": "Unit cost today",
        },
    )
    return warehouse.read("gold.current_costs")
