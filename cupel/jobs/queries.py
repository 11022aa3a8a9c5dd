"""Queries that run each load job on a snapshot in a scratch warehouse and read back the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import jobs
from cupel.functions import total
from cupel.incremental import upsert_customers
from cupel.jobs.bronze import record_rejects
from cupel.layers import open_layers, read_stored_layers
from cupel.operators.joins import resolve_surrogate_keys
from cupel.plans.star import (
    CUSTOMER,
    DIMENSIONS,
    FACT_COLUMNS,
    GOLD_TABLES,
    SALES_COLUMN_MAP,
)
from cupel.schemas import (
    BRONZE_SCHEMAS,
    BUSINESS_UNIT,
    CUSTOMER_UPDATES,
    ERASURE_REQUESTS,
    EXTRACT_LINES,
    FEEDS,
    SALES,
)
from cupel.scratch import scratch_scope, store
from cupel.session import run_concurrently
from cupel.settings import SNAPSHOT_SETTINGS
from cupel.sources.delimited import Extract, get_archived_lines
from cupel.sources.landing import restore_extract_files
from cupel.sources.snapshot import read_table
from cupel.warehouse import Run, Warehouse, scratch_warehouse
from cupel.warehouse.audit import summarize_load

_PROFILE_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")


def _restore_source_folder(spark: SparkSession, folder: str) -> str:
    return restore_extract_files(read_table(spark, folder, EXTRACT_LINES))


def _build_warehouse_with_silver(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    jobs.load_silver(
        warehouse, SNAPSHOT_SETTINGS, bronze=open_layers(spark, folder).bronze
    )
    return warehouse


def run_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract files through to gold and return the fact table with selected dimension attributes.

    This is the end-to-end nightly load: the archived lines are restored as files, which are the only input.
    Malformed lines and rejected files are skipped without failing the run.
    """
    warehouse = scratch_warehouse(spark)
    jobs.run_warehouse(
        warehouse, _restore_source_folder(spark, folder), SNAPSHOT_SETTINGS
    )
    attributes = (
        "customer_id",
        "country",
        "gender",
        "birthdate",
        "product_number",
        "category",
        "cost",
    )
    sales = read_stored_layers(warehouse).star.sales_with(
        "product_key", "customer_key", *attributes
    )
    return sales.select(*FACT_COLUMNS, *attributes)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze from the extract files and return a per-file load report.

    Each row has a file's data and malformed line counts, whether it was loaded or rejected, and the number of rows
    loaded from it, so that a broken export can be sent back to its source.
    """
    return jobs.load_bronze(
        scratch_warehouse(spark), _restore_source_folder(spark, folder)
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze and silver from the extract files in one run and return its audit log summary.

    There is one row per table, one per layer and one for the whole run, with the input, output and dropped row
    counts and the duration in seconds.
    """
    run = Run(scratch_warehouse(spark))
    jobs.load_bronze(run.warehouse, _restore_source_folder(spark, folder), run=run)
    jobs.load_silver(run.warehouse, SNAPSHOT_SETTINGS, run)
    return summarize_load(run.warehouse, run.run_id)


def strict_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt a strict load of silver sales and return the invalid dates that block it.

    Silver sales are written only if the result is empty. Use this when a date such as 20230230 must be corrected at
    the source instead of becoming null.
    """
    raw_sales = open_layers(spark, folder).bronze[SALES]
    return jobs.load_sales_strictly(
        scratch_warehouse(spark), raw_sales, SNAPSHOT_SETTINGS
    )


def consolidate_business_units(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables and the extract files as two business units and return the consolidated fact table.

    The result includes selected dimension attributes. The raw tables take precedence, so a customer or product
    present in both units does not duplicate its sales rows.
    """
    warehouse = scratch_warehouse(spark)
    units = [open_layers(spark, folder).bronze, _restore_source_folder(spark, folder)]
    jobs.consolidate_units(warehouse, units, SNAPSHOT_SETTINGS)
    layers = read_stored_layers(warehouse)
    columns = (
        BUSINESS_UNIT,
        *FACT_COLUMNS,
        "customer_id",
        "country",
        "product_number",
        "category",
        "cost",
    )
    lookups = [
        dimension.lookup(layers.star.dimension(dimension), columns)
        for dimension in DIMENSIONS
    ]
    sales = resolve_surrogate_keys(warehouse.read(f"silver.{SALES}"), *lookups)
    return sales.withColumnsRenamed(SALES_COLUMN_MAP).select(*columns)
