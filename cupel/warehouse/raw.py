"""History retained in the bronze layer alongside its six tables: all accepted raw updates and the rows they replaced."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.functions import timestamp_literal
from cupel.schemas import (
    BRONZE_SCHEMAS,
    PRODUCTS,
    RECEIVED_AT,
    UPDATE_TARGET_TABLES,
    UPDATE_SCHEMAS,
)
from cupel.warehouse.tables import Warehouse

# Product updates are merged directly into the bronze table, so the full-load rows are preserved under this name.
LOADED_PRODUCTS = f"bronze.{PRODUCTS}_as_loaded"

_UPDATE_FEEDS = {
    feed: update_feed for update_feed, feed in UPDATE_TARGET_TABLES.items()
}


def loaded_rows(warehouse: Warehouse, feed: str) -> DataFrame:
    """Return a feed's raw rows as of its last full load."""
    is_merged = feed == PRODUCTS and warehouse.has(LOADED_PRODUCTS)
    return warehouse.read(LOADED_PRODUCTS if is_merged else f"bronze.{feed}").select(
        BRONZE_SCHEMAS[feed].names
    )


def read_accepted_updates(
    warehouse: Warehouse, feed: str, received_before: datetime | None = None
) -> DataFrame | None:
    """Return the updates accepted for a feed since its last full load, or None if none have been merged."""
    update_feed = _UPDATE_FEEDS.get(feed)
    if not update_feed or not warehouse.has(f"bronze.{update_feed}"):
        return None
    updates_df = warehouse.read(f"bronze.{update_feed}").select(
        UPDATE_SCHEMAS[update_feed].names
    )
    return (
        updates_df.filter(col(RECEIVED_AT) < timestamp_literal(received_before))
        if received_before
        else updates_df
    )


def tables_invalidated_by_load(feed: str) -> list[str]:
    """Return the tables to drop on a full load of the feed, since its extracts already include earlier updates."""
    update_tables = [f"bronze.{_UPDATE_FEEDS[feed]}"] if feed in _UPDATE_FEEDS else []
    return [*update_tables, LOADED_PRODUCTS] if feed == PRODUCTS else update_tables
