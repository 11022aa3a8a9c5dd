"""Tests that incremental merges are idempotent, independent of batching and order, and safe to retry after failure."""

from dataclasses import replace
from datetime import datetime

import pytest

from cupel import incremental
from cupel.incremental.customers import SILVER_CUSTOMERS
from cupel.incremental.keys import KEY_MAP
from cupel.incremental.products import BRONZE_PRODUCTS, SILVER_PRODUCTS
from cupel.incremental.sales import MONTHLY_TOTALS, SILVER_SALES
from cupel.jobs.silver import load_silver_table
from cupel.layers import open_layers
from cupel.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SALES,
    SALES_UPDATES,
    SILVER_SCHEMAS,
    UPDATE_SCHEMAS,
)
from cupel.settings import SNAPSHOT_SETTINGS
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_rows,
    assert_table_matches,
    create_df,
    collect_sorted_rows,
)

LOAD_TIME = SNAPSHOT_SETTINGS.load_time
MONTHLY_PARTITION_SETTINGS = replace(SNAPSHOT_SETTINGS, sales_by_month=True)


@pytest.fixture
def layers(spark, snapshots):
    return open_layers(spark, snapshots["odd"])


def merge_out_of_order_with_retries(warehouse, merge_fn, feed, batches, target_table):
    """Merge the second batch, inject a failure while merging the first, retry it, then replay the second."""
    first_df, second_df = (
        create_df(warehouse.spark, rows, UPDATE_SCHEMAS[feed]) for rows in batches
    )
    merge_fn(warehouse, second_df, "second", LOAD_TIME)
    rows_before = collect_sorted_rows(warehouse.read(target_table))
    with warehouse.failing_on(target_table):
        merge_fn(warehouse, first_df, "first", LOAD_TIME)
    assert collect_sorted_rows(warehouse.read(target_table)) == rows_before
    merge_fn(warehouse, first_df, "first", LOAD_TIME)
    merge_fn(warehouse, second_df, "second", LOAD_TIME)


def test_upserts_customer_updates(warehouse, layers, snapshots):
    updates = EDGE_CASE_TABLES[CUSTOMER_UPDATES]
    warehouse.full_refresh(SILVER_CUSTOMERS, layers.silver[CUSTOMERS])
    batches = updates[1::2], updates[::2]
    merge_out_of_order_with_retries(
        warehouse,
        incremental.upsert_customers,
        CUSTOMER_UPDATES,
        batches,
        SILVER_CUSTOMERS,
    )
    assert_table_matches(
        warehouse.read(SILVER_CUSTOMERS),
        "upsert_customers",
        snapshots["odd"],
        without=["outcome"],
    )
    assert_rows(
        warehouse.read(f"quarantine.{CUSTOMER_UPDATES}").select(
            "reason", "column_name"
        ),
        [
            ("null_key", "cst_id"),
            ("too_long", "cst_firstname"),
            ("too_long", "cst_marital_status"),
        ],
    )


def test_merges_product_updates(warehouse, layers, snapshots):
    updates = EDGE_CASE_TABLES[PRODUCT_UPDATES]
    warehouse.publish_tables(
        {
            BRONZE_PRODUCTS: layers.bronze[PRODUCTS],
            SILVER_PRODUCTS: layers.silver[PRODUCTS],
        }
    )
    batches = updates[1::2], updates[::2]
    merge_out_of_order_with_retries(
        warehouse,
        incremental.merge_product_versions,
        PRODUCT_UPDATES,
        batches,
        SILVER_PRODUCTS,
    )
    assert_table_matches(
        warehouse.read(SILVER_PRODUCTS), "merge_product_versions", snapshots["odd"]
    )
    assert warehouse.read(f"quarantine.{PRODUCT_UPDATES}").count() == 2


@pytest.mark.parametrize(
    "settings",
    [MONTHLY_PARTITION_SETTINGS, SNAPSHOT_SETTINGS],
    ids=["by month", "unpartitioned"],
)
def test_merges_sales_updates_and_refreshes_monthly_totals(
    warehouse, layers, snapshots, settings
):
    load_silver_table(warehouse, SALES, layers.bronze[SALES], settings)
    incremental.build_monthly_totals(warehouse)
    batches = [
        [
            row
            for row in EDGE_CASE_TABLES[SALES_UPDATES]
            if (row[-1].day >= 15) == is_late
        ]
        for is_late in (False, True)
    ]
    merge_out_of_order_with_retries(
        warehouse,
        incremental.merge_sales_orders,
        SALES_UPDATES,
        batches,
        MONTHLY_TOTALS,
    )
    assert_table_matches(
        warehouse.read(SILVER_SALES), "merge_sales_orders", snapshots["odd"]
    )
    totals_df = warehouse.read(MONTHLY_TOTALS)
    assert_table_matches(
        totals_df, "refresh_monthly_totals", snapshots["odd"], without=["amount_change"]
    )
    assert warehouse.read(f"quarantine.{SALES_UPDATES}").count() == 3


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse, layers):
    load_silver_table(
        warehouse, SALES, layers.bronze[SALES], MONTHLY_PARTITION_SETTINGS
    )
    partitions_before = warehouse.version(SILVER_SALES).partitions
    updates_df = create_df(
        spark,
        [("O6", "P2", 3, 20240201, 0, 0, 1, 1, 1, datetime(2025, 1, 2))],
        UPDATE_SCHEMAS[SALES_UPDATES],
    )
    incremental.merge_sales_orders(warehouse, updates_df, "moved", LOAD_TIME)
    partitions_after = warehouse.version(SILVER_SALES).partitions
    assert {
        month for month, _ in partitions_before.items() ^ partitions_after.items()
    } == {"2024-08-01", "2024-02-01"}
    assert "2024-08-01" not in partitions_after


def test_merge_refreshes_stale_monthly_totals_after_full_load(
    spark, warehouse, layers, snapshots
):
    load_silver_table(
        warehouse,
        SALES,
        layers.bronze[SALES].filter("sls_cust_id = 1"),
        MONTHLY_PARTITION_SETTINGS,
    )
    incremental.build_monthly_totals(warehouse)
    load_silver_table(
        warehouse, SALES, layers.bronze[SALES], MONTHLY_PARTITION_SETTINGS
    )
    updates_df = create_df(
        spark, EDGE_CASE_TABLES[SALES_UPDATES], UPDATE_SCHEMAS[SALES_UPDATES]
    )
    incremental.merge_sales_orders(warehouse, updates_df, "all", LOAD_TIME)
    totals_df = warehouse.read(MONTHLY_TOTALS)
    assert_table_matches(
        totals_df, "refresh_monthly_totals", snapshots["odd"], without=["amount_change"]
    )


def test_surrogate_keys_are_stable_across_batches_and_retries(spark, warehouse):
    first_df, second_df = (
        create_df(spark, zip(ids), "cst_id bigint")
        for ids in ([30, 10, 10, None], [20, 30, -1])
    )
    incremental.extend_key_map(warehouse, first_df, 0)
    with warehouse.failing_on(KEY_MAP):
        incremental.extend_key_map(warehouse, second_df, 1)
    for _ in range(2):
        incremental.extend_key_map(warehouse, second_df, 1)
    assert_rows(
        warehouse.read(KEY_MAP).drop("batch"),
        [(10, 1, 0), (30, 2, 0), (-1, 3, 1), (20, 4, 1)],
    )


def test_order_update_split_across_batches_preserves_all_lines(spark, warehouse):
    def merge_batch(batch_id: str, *products: str) -> None:
        lines = [
            ("O1", product, 1, 20240201, 0, 0, 1, 1, 1, datetime(2025, 1, 2))
            for product in products
        ]
        incremental.merge_sales_orders(
            warehouse,
            create_df(spark, lines, UPDATE_SCHEMAS[SALES_UPDATES]),
            batch_id,
            LOAD_TIME,
        )

    warehouse.publish(warehouse.stage_empty(SILVER_SALES, SILVER_SCHEMAS[SALES]))
    incremental.build_monthly_totals(warehouse)
    for _ in range(2):
        merge_batch("first", "P1", "P3")
        merge_batch("second", "P2", "P3", "P3")
        assert_rows(
            warehouse.read(SILVER_SALES).select("sls_prd_key"),
            zip(["P1", "P2", "P3", "P3"]),
        )
        assert_rows(
            warehouse.read(f"quarantine.{SALES_UPDATES}").select(
                "sls_prd_key", "reason"
            ),
            [("P3", "resent")],
        )
        assert_rows(warehouse.read(MONTHLY_TOTALS).groupBy().sum("line_count"), [(4,)])
