"""Consolidate business units with overlapping customers, products and categories into one warehouse."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cupel.functions import match_key, parse_integer
from cupel.jobs.bronze import record_rejects, require_feeds
from cupel.jobs.gold import publish_gold_views
from cupel.jobs.silver import store_silver_table
from cupel.operators.conform import conform_schema
from cupel.operators.skew import skewed_join
from cupel.plans.silver import build_silver_table
from cupel.schemas import (
    BRONZE_SCHEMAS,
    BUSINESS_UNIT,
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from cupel.scratch import scratch_scope, store
from cupel.settings import LoadSettings
from cupel.sources.delimited import Extract, split_rejects
from cupel.sources.landing import find_feed_paths
from cupel.warehouse import Run, Warehouse
from cupel.warehouse.audit import RowCounts, counted

# Either a source folder of extract files or a mapping from feed name to an already typed raw DataFrame.
Unit = str | Mapping[str, DataFrame]


def consolidate_units(
    warehouse: Warehouse, units: Sequence[Unit], settings: LoadSettings
) -> Run:
    """Load the units, given in order of precedence, into one silver layer and publish the gold views over it.

    Each unit has its own bronze tables, such as ``bronze.crm_cust_info_unit_2``, and is cleaned separately. All sales
    are kept and tagged with their ``business_unit``. Other rows are dropped if an earlier unit has the same key, so
    shared customers and products do not fan out sales joins. Cleaned and retained counts are logged per unit and table.
    """
    run = Run(warehouse)
    suffixes = [f"_unit_{unit_number}" for unit_number in range(1, len(units) + 1)]
    with run.logged(), scratch_scope():
        for folder in (unit for unit in units if isinstance(unit, str)):
            require_feeds(run, folder, settings.required_feeds)
        for unit, suffix in zip(units, suffixes, strict=True):
            _load_business_unit(run, unit, suffix, settings)
        run.steps(
            "silver",
            {
                feed: partial(_consolidate_feed, run, feed, suffixes, settings)
                for feed in FEEDS
            },
        )
        publish_gold_views(warehouse, run=run)
    return run


def _load_business_unit(
    run: Run, unit: Unit, suffix: str, settings: LoadSettings
) -> None:
    warehouse = run.warehouse
    spark = run.warehouse.spark
    extracts: dict[str, Extract] = {}

    def load_feed(feed: str) -> RowCounts:
        if isinstance(unit, str):
            extracts[feed] = split_rejects(
                spark,
                find_feed_paths(spark, unit, feed),
                BRONZE_SCHEMAS[feed],
                settings.max_bad_lines,
            )
        bronze_df, get_row_count = counted(
            (extracts[feed].rows if feed in extracts else unit[feed]).select(
                BRONZE_SCHEMAS[feed].names
            )
        )
        warehouse.full_refresh(f"bronze.{feed}{suffix}", bronze_df)
        return RowCounts(
            extracts[feed].count_data_lines() if feed in extracts else get_row_count(),
            get_row_count(),
        )

    run.steps("bronze", {feed + suffix: partial(load_feed, feed) for feed in FEEDS})
    if extracts:
        record_rejects(warehouse, extracts, suffix)


def _cross_unit_key(feed: str) -> Column:
    keys_by_feed = {
        CUSTOMERS: col("cst_id"),
        PRODUCTS: match_key("prd_key"),
        CATEGORIES: match_key("id"),
    }
    return keys_by_feed.get(feed, parse_integer(col("cid"))).alias("_key")


def _consolidate_feed(
    run: Run, feed: str, suffixes: Sequence[str], settings: LoadSettings
) -> RowCounts:
    unit_dfs: list[DataFrame] = []
    cleaned_row_count = 0
    for unit_number, suffix in enumerate(suffixes, 1):
        with run.logged("consolidation", feed + suffix) as counts:
            bronze_df = run.warehouse.read(f"bronze.{feed}{suffix}")
            unit_df = conform_schema(
                build_silver_table(feed, bronze_df, settings), SILVER_SCHEMAS[feed]
            )
            unit_df = (
                unit_df.withColumn(BUSINESS_UNIT, lit(unit_number))
                if feed == SALES
                else store(unit_df)
            )
            counts.rows_in = counts.rows_out = unit_df.count()
            if unit_dfs and feed != SALES:
                existing_keys_df = store(
                    reduce(DataFrame.union, unit_dfs)
                    .select(_cross_unit_key(feed))
                    .distinct()
                )
                unit_df = store(
                    skewed_join(
                        unit_df.select("*", _cross_unit_key(feed)),
                        existing_keys_df,
                        "_key",
                        "left_anti",
                    ).drop("_key")
                )
                counts.rows_out = unit_df.count()
        unit_dfs.append(unit_df)
        cleaned_row_count += counts.rows_in
    return RowCounts(
        cleaned_row_count,
        store_silver_table(
            run.warehouse, feed, reduce(DataFrame.union, unit_dfs), settings
        ),
    )
