"""Data quality queries for a snapshot or warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.layers import open_layers
from cupel.quality import drift, keys, masters, rules, sales
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES, UPDATE_TARGET_TABLES
from cupel.settings import SNAPSHOT_SETTINGS
from cupel.sources.snapshot import read_table


def silver_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the silver rows that fail each data quality rule.

    The rules cover issues that cleansing does not fix, so use this as a quality gate before publishing gold.
    """
    return rules.check_silver(open_layers(spark, folder).silver)


def code_mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the standardized value for each raw code or spelling.

    Frequent ``unmapped`` values should be added to the code mappings.
    """
    return rules.summarize_code_mappings(open_layers(spark, folder).bronze)


def key_suffix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ERP ids that collide when truncated to the default id width.

    Returns one row per ERP table and suffix shared by multiple full ids, with the customer that would be
    incorrectly matched to their data.
    """
    return keys.find_suffix_collisions(
        open_layers(spark, folder).bronze, SNAPSHOT_SETTINGS.id_width
    )


def repeated_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lookup keys that cause join fan-out in dimension and fact tables.

    ``extra_rows`` is the number of rows a key adds to its join and can be used to rank keys by impact.
    """
    return keys.find_duplicate_lookup_keys(open_layers(spark, folder).silver)


def orphan_keys_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """List the customer ids and product numbers of orphan sales by cause.

    The cause is ``null_key``, ``unknown``, or ``not_current`` for a retired product. Line count, sales amount and
    last order date help prioritize fixes.
    """
    return keys.find_orphan_keys(open_layers(spark, folder).silver)


def customer_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers missing from any of the three master tables.

    Includes each customer's row counts in the CRM, both ERP tables and sales, so gaps affecting customers with
    purchases can be fixed first.
    """
    layers = open_layers(spark, folder)
    return keys.check_source_coverage(layers.bronze, layers.silver)


def gender_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare customer gender between the CRM and the ERP.

    Returns one row per combination of source values, with the gender used in the dimension and the customer count.
    """
    silver = open_layers(spark, folder).silver
    return masters.count_gender_conflicts(silver[CUSTOMERS], silver[DEMOGRAPHICS])


def dropped_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw customer records dropped from silver, with the reason for each.

    The reason is ``null_id``, ``repeat``, ``tie`` or ``superseded``. These rows and the silver rows together account
    for the entire raw table.
    """
    return masters.find_dropped_customer_rows(
        open_layers(spark, folder).bronze[CUSTOMERS]
    )


def product_history_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, overlaps and unclosed versions in product histories.

    These remain because cleansing only repairs inverted end dates. Each row pairs a version with its successor,
    even if the category changed.
    """
    return masters.find_history_violations(open_layers(spark, folder).silver[PRODUCTS])


def sales_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales amounts and prices changed by cleansing.

    Returns one row per combination of amount issue and price issue, with total sales before and after repair.
    """
    return sales.summarize_repairs(open_layers(spark, folder).bronze[SALES])


def order_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with duplicate or conflicting lines.

    The source has no line-level key, so only this check detects duplicate lines or orders with multiple customers.
    """
    return sales.find_inconsistent_orders(open_layers(spark, folder).bronze[SALES])


def price_outliers(spark: SparkSession, folder: str, factor: float = 10) -> DataFrame:
    """Find sales lines whose price is an outlier relative to the product's median.

    The amount repair does not catch a price that is ``factor`` times too high or too low, because the amount still
    equals quantity times price.
    """
    return sales.find_price_outliers(open_layers(spark, folder).silver[SALES], factor)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly sales across bronze, silver and gold.

    ``repair_delta`` is the change from cleansing and ``join_delta`` is the amount added by duplicate dimension keys.
    Together they explain any difference between source and dashboard totals.
    """
    return sales.reconcile_layers(open_layers(spark, folder))


def update_feed_drift(
    spark: SparkSession, folder: str, threshold: float = 4.0
) -> DataFrame:
    """Detect per-column null rate drift between the update feeds and the initial load."""

    def detect_feed_drift(feed: str) -> DataFrame:
        baseline = read_table(spark, folder, UPDATE_TARGET_TABLES[feed])
        updates = read_table(spark, folder, feed)
        return drift.detect_null_drift(baseline, updates, threshold).select(
            lit(feed).alias("feed"), "*"
        )

    return reduce(DataFrame.union, map(detect_feed_drift, UPDATE_TARGET_TABLES))
