"""Queries that run each silver and gold transformation in isolation, to inspect its effect on a table."""

from pyspark.sql import DataFrame, SparkSession

from cupel.functions import match_key
from cupel.layers import open_layers
from cupel.operators import cleansing, history, joins
from cupel.operators.numbering import assign_surrogate_key
from cupel.plans.silver import (
    PRODUCT_KEY_PARTS,
    PRODUCT_TIEBREAK,
    get_latest_customer_records,
)
from cupel.plans.star import CUSTOMER_COLUMN_MAP, DIMENSIONS
from cupel.schemas import (
    CATEGORIES,
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIME,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.settings import SNAPSHOT_SETTINGS


def renamed_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer records with columns renamed to their business names."""
    column_map = {
        old: new for old, new in CUSTOMER_COLUMN_MAP.items() if old in CUSTOMER_COLUMNS
    }
    return cleansing.project_rename(
        open_layers(spark, data_dir).bronze[CUSTOMERS], column_map
    )


def identified_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer records with a non-null id."""
    return cleansing.drop_null_keys(
        open_layers(spark, data_dir).bronze[CUSTOMERS], ["cst_id"]
    )


def trimmed_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer records with first and last names trimmed."""
    return cleansing.trim_text(
        open_layers(spark, data_dir).bronze[CUSTOMERS],
        ["cst_firstname", "cst_lastname"],
    )


def newest_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer."""
    return get_latest_customer_records(open_layers(spark, data_dir).bronze[CUSTOMERS])


def split_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product version's composite key into product number and category code."""
    keys = open_layers(spark, data_dir).bronze[PRODUCTS].select("prd_id", "prd_key")
    return cleansing.split_composite_key(keys, "prd_key", PRODUCT_KEY_PARTS)


def costed_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each raw product version, defaulting missing costs to 0."""
    costs = (
        open_layers(spark, data_dir)
        .bronze[PRODUCTS]
        .select("prd_id", "prd_key", "prd_cost")
    )
    return cleansing.fill_missing(costs, {"prd_cost": 0})


def dated_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions with start and end timestamps truncated to dates."""
    return cleansing.truncate_to_date(
        open_layers(spark, data_dir).bronze[PRODUCTS], ["prd_start_dt", "prd_end_dt"]
    )


def repaired_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions, repairing end dates that precede their start dates."""
    raw_df = open_layers(spark, data_dir).bronze[PRODUCTS]
    return history.repair_end_dates(
        raw_df, match_key("prd_key"), "prd_start_dt", "prd_end_dt", PRODUCT_TIEBREAK
    )


def current_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver product versions with a null end date."""
    return history.filter_current_versions(
        open_layers(spark, data_dir).silver[PRODUCTS], "prd_end_dt"
    )


def categorized_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver product versions, including historical ones, joined to their categories."""
    silver = open_layers(spark, data_dir).silver
    category_lookup = joins.Lookup(
        silver[CATEGORIES], "id", via="cat_id", columns=["cat", "subcat", "maintenance"]
    )
    return joins.lookup_attributes(silver[PRODUCTS], category_lookup)


def stamped_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales lines with the load timestamp added."""
    return cleansing.add_load_timestamp(
        open_layers(spark, data_dir).bronze[SALES], SNAPSHOT_SETTINGS.load_time
    )


def keyed_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales lines with surrogate keys in place of product number and customer id."""
    layers = open_layers(spark, data_dir)
    lookups = [
        dimension.lookup(layers.star.dimension(dimension), [dimension.key])
        for dimension in DIMENSIONS
    ]
    return joins.resolve_surrogate_keys(layers.bronze[SALES], *lookups)


def integrated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers enriched with the columns of both ERP tables."""
    silver = open_layers(spark, data_dir).silver
    erp_sources = [
        (silver[feed].drop(LOAD_TIME), "cid") for feed in (DEMOGRAPHICS, LOCATIONS)
    ]
    return joins.integrate_sources(silver[CUSTOMERS], "cst_id", erp_sources)


def numbered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers with surrogate keys assigned from 1 in customer id order."""
    return assign_surrogate_key(
        open_layers(spark, data_dir).silver[CUSTOMERS], ["cst_id"], "customer_key"
    )
