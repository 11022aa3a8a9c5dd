"""Query entry points for the silver and gold tables of a snapshot or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import open_layers
from cupel.plans.dates import build_date_dimension
from cupel.plans.facts import assign_sales_keys, build_order_fact, build_sales_as_of
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest CRM record for each customer, with names trimmed and codes mapped to labels.

    Records without an id are dropped. Missing values in the latest record are not filled from older ones.
    """
    return open_layers(spark, folder).silver[CUSTOMERS]


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return all product versions, with the composite key split and inverted end dates repaired.

    No rows are dropped. A missing cost defaults to 0 and the product line code is mapped to its label.
    """
    return open_layers(spark, folder).silver[PRODUCTS]


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales lines, with dates parsed and amounts and prices repaired.

    No rows are dropped: unparseable dates become null, and returns keep their negative quantity.
    """
    return open_layers(spark, folder).silver[SALES]


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return ERP birth dates and genders, with ids normalized to match the CRM.

    Birth dates after the load time become null. Duplicate ids are kept.
    """
    return open_layers(spark, folder).silver[DEMOGRAPHICS]


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return ERP customer countries, with ids normalized to match the CRM.

    Known codes are mapped to country names and blanks become ``N/A``. Duplicate ids are kept.
    """
    return open_layers(spark, folder).silver[LOCATIONS]


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ERP categories unchanged, with a load timestamp added."""
    return open_layers(spark, folder).silver[CATEGORIES]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return CRM customers with their ERP attributes and a gapless surrogate key.

    A customer with multiple ERP matches has one row per combination. A customer with no match has a null country
    and birth date.
    """
    return open_layers(spark, folder).star.dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return current products with their categories and a gapless surrogate key.

    A version is current if it has no end date. Products with no matching category are kept, with null category names.
    """
    return open_layers(spark, folder).star.dim_product


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines that reference the dimensions by surrogate key.

    A line with no matching customer or current product is kept with a null key. A line with multiple matches
    appears once per combination.
    """
    return open_layers(spark, folder).star.fact_sales


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows with no matching customer or no matching current product.

    Columns from any dimension that does match are included, prefixed with ``c_`` or ``p_``.
    """
    return open_layers(spark, folder).star.orphans()


def fact_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines joined to the product version valid on their order date.

    Every line appears exactly once, with no join fan-out, and retired products and historical costs are preserved.
    Product columns are null if the order date falls in a gap between versions.
    """
    silver = open_layers(spark, folder).silver
    return build_sales_as_of(silver[SALES], silver[PRODUCTS])


def number_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines with a gapless surrogate key and a per-order line number.

    The CRM has no line key. Both are assigned by sorting on the order date and then all other columns, so they do
    not depend on input order.
    """
    return assign_sales_keys(open_layers(spark, folder).silver[SALES])


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return a date dimension that covers every date in the sales fact."""
    return build_date_dimension(open_layers(spark, folder).silver[SALES])


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, with totals and shipping status."""
    return build_order_fact(open_layers(spark, folder).silver[SALES])
