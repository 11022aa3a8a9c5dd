"""Refresh the silver layer from bronze."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from cupel.operators.conform import conform_schema
from cupel.plans.deliveries import merge_raw_deliveries, build_merged_silver
from cupel.plans.silver import build_silver_table, with_order_month
from cupel.quality.sales import impossible_dates
from cupel.schemas import (
    CUSTOMERS,
    FEEDS,
    ORDER_MONTH,
    RECEIVED_AT,
    SALES,
    SILVER_SCHEMAS,
)
from cupel.scratch import scratch_scope
from cupel.settings import LoadSettings
from cupel.sizes import estimate_scan_tasks
from cupel.warehouse import Run, Warehouse
from cupel.warehouse.audit import RowCounts, counted
from cupel.warehouse.raw import read_accepted_updates, loaded_rows

INVALID_DATES_TABLE = "quarantine.impossible_dates"

_SETTINGS_KEY = "silver_settings"


def load_silver_table(
    warehouse: Warehouse, feed: str, raw: DataFrame, settings: LoadSettings
) -> RowCounts:
    """Overwrite one silver table with the cleaned ``raw`` rows. An initial load fails on over-length strings."""
    if RECEIVED_AT in raw.columns:
        cleaned_df = build_merged_silver(feed, raw, settings)
    else:
        cleaned_df = conform_schema(
            build_silver_table(feed, raw, settings), SILVER_SCHEMAS[feed]
        )
    rows_written = store_silver_table(warehouse, feed, cleaned_df, settings)
    # Cleaning only drops rows from the customers feed.
    return RowCounts(raw.count() if feed == CUSTOMERS else rows_written, rows_written)


def store_silver_table(
    warehouse: Warehouse, feed: str, cleaned_df: DataFrame, settings: LoadSettings
) -> int:
    """Overwrite one silver table using the configured partitioning and return its row count."""
    partition_by = ORDER_MONTH if feed == SALES and settings.sales_by_month else None
    df, get_row_count = counted(
        _partition_by_month(cleaned_df) if partition_by else cleaned_df
    )
    warehouse.full_refresh(f"silver.{feed}", df, partition_by)
    return get_row_count()


def _partition_by_month(sales: DataFrame) -> DataFrame:
    """Add the order month and rebalance small tables to one file per month. Large tables write files per task."""
    with_month_df = with_order_month(sales)
    return (
        with_month_df
        if estimate_scan_tasks(sales) > 1
        else with_month_df.hint("rebalance", ORDER_MONTH)
    )


def load_silver(
    warehouse: Warehouse,
    settings: LoadSettings,
    run: Run | None = None,
    bronze: Mapping[str, DataFrame] | None = None,
    cutoff: datetime | None = None,
    feeds: Sequence[str] = FEEDS,
) -> Run:
    """Overwrite the silver tables for ``feeds`` (all six by default) with the cleaned rows of ``bronze``.

    ``bronze`` defaults to the warehouse's raw layer merged with its accepted updates, limited to those received
    before ``cutoff`` if given.
    """
    run = run or Run(warehouse)

    def load_feed(feed: str) -> RowCounts:
        raw = bronze[feed] if bronze else loaded_rows(warehouse, feed)
        if (
            not bronze
            and (updates_df := read_accepted_updates(warehouse, feed, cutoff))
            is not None
        ):
            raw = merge_raw_deliveries(feed, raw, updates_df, bucketed=True)
        return load_silver_table(warehouse, feed, raw, settings)

    if warehouse.note(_SETTINGS_KEY) != settings.as_note():
        warehouse.publish(notes={_SETTINGS_KEY: settings.as_note()})
    with scratch_scope():
        run.steps("silver", {feed: partial(load_feed, feed) for feed in feeds})
    return run


def silver_settings(warehouse: Warehouse) -> LoadSettings:
    """Return the settings used for the latest silver load."""
    if (stored_settings := warehouse.note(_SETTINGS_KEY)) is None:
        raise ValueError(f"silver has never been loaded at {warehouse.location}")
    return LoadSettings.from_note(stored_settings)


def load_sales_strictly(
    warehouse: Warehouse, raw_sales: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Overwrite silver sales only if there are no invalid dates. Return the values that block the load, if any.

    Unlike ``LoadSettings.strict_dates``, which fails on the first invalid date, this reports all of them.
    """
    warehouse.full_refresh(INVALID_DATES_TABLE, impossible_dates(raw_sales))
    if warehouse.read(INVALID_DATES_TABLE).isEmpty():
        load_sales = partial(
            load_silver_table,
            warehouse,
            SALES,
            raw_sales,
            replace(settings, strict_dates=True),
        )
        Run(warehouse).steps("silver", {SALES: load_sales})
    return warehouse.read(INVALID_DATES_TABLE)
