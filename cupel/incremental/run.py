"""Merge the CRM update feeds and rebuild the star schema in a single logged run."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from cupel.incremental.customers import upsert_customers
from cupel.incremental.products import merge_product_versions
from cupel.incremental.sales import merge_sales_orders
from cupel.jobs.gold import materialize_gold
from cupel.schemas import CUSTOMERS, PRODUCTS, SALES, UPDATE_TARGET_TABLES
from cupel.warehouse import Run, Warehouse
from cupel.warehouse.audit import RowCounts

_MERGE_FUNCTIONS = {
    CUSTOMERS: upsert_customers,
    PRODUCTS: merge_product_versions,
    SALES: merge_sales_orders,
}


def apply_updates(
    warehouse: Warehouse,
    updates: Mapping[str, DataFrame],
    batch: str,
    load_time: datetime,
) -> Run:
    """Merge any of the three update feeds, keyed by feed name, into silver, then materialize gold.

    Each merge is idempotent, so an interrupted run can safely be retried. Gold is fully rebuilt because a single
    new customer or end-dated product can change the surrogate keys and orphaned sales in any year.
    """

    def merge_feed(target: str, updates_df: DataFrame) -> RowCounts:
        _MERGE_FUNCTIONS[target](warehouse, updates_df, batch, load_time)
        return RowCounts(updates_df.count(), warehouse.read(f"silver.{target}").count())

    run = Run(warehouse)
    updates_by_target = {UPDATE_TARGET_TABLES[feed]: df for feed, df in updates.items()}
    with run.logged():
        run.steps(
            "silver",
            {
                target: partial(merge_feed, target, df)
                for target, df in updates_by_target.items()
            },
        )
        materialize_gold(warehouse, run)
    return run
