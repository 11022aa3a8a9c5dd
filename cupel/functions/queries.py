"""Queries that preview each cleaning function on its target column, with raw and cleaned values side by side."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions import (
    derive_unit_price,
    key_suffix,
    null_future_dates,
    parse_int_date,
    prefer_source,
    reconcile_amount,
)
from cupel.layers import open_layers
from cupel.operators.joins import integrate_sources
from cupel.plans.silver import standardize_code
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from cupel.settings import SNAPSHOT_SETTINGS


def _sales_measure_columns() -> tuple[Column, Column, Column]:
    return col("sls_sales"), col("sls_quantity"), col("sls_price")


def decoded_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product version's line code and its label."""
    products = open_layers(spark, folder).bronze[PRODUCTS]
    return products.select(
        "prd_id", "prd_line", standardize_code("prd_line").alias("product_line")
    )


def normalized_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ERP location's raw and standardised country."""
    return (
        open_layers(spark, folder)
        .bronze[LOCATIONS]
        .withColumn("country", standardize_code("cntry"))
    )


def id_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ERP id's suffix at the default width and at the snapshot's id width."""
    cid = col("cid")
    suffixes = {
        "default_suffix": key_suffix(cid),
        "full_suffix": key_suffix(cid, SNAPSHOT_SETTINGS.id_width),
    }
    return (
        open_layers(spark, folder)
        .bronze[DEMOGRAPHICS]
        .select(cid)
        .withColumns(suffixes)
    )


def parsed_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales line's order date as a raw integer and as a parsed date."""
    sales = open_layers(spark, folder).bronze[SALES]
    return sales.select(
        "sls_ord_num",
        "sls_order_dt",
        parse_int_date(col("sls_order_dt")).alias("order_date"),
    )


def past_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ERP birth date before and after future dates are set to null."""
    birthdate = null_future_dates(col("bdate"), SNAPSHOT_SETTINGS.load_time)
    return (
        open_layers(spark, folder)
        .bronze[DEMOGRAPHICS]
        .select("cid", "bdate", birthdate.alias("birthdate"))
    )


def reconciled_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales line's raw measures and its reconciled amount."""
    sales = open_layers(spark, folder).bronze[SALES]
    return sales.select(
        "sls_ord_num",
        *_sales_measure_columns(),
        reconcile_amount(*_sales_measure_columns()).alias("sales_amount")
    )


def derived_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales line's raw measures and its derived unit price."""
    sales = open_layers(spark, folder).bronze[SALES]
    return sales.select(
        "sls_ord_num",
        *_sales_measure_columns(),
        derive_unit_price(*_sales_measure_columns()).alias("price")
    )


def preferred_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's CRM gender, ERP gender and the resolved value."""
    silver = open_layers(spark, folder).silver
    joined = integrate_sources(
        silver[CUSTOMERS],
        "cst_id",
        [(silver[DEMOGRAPHICS].select("cid", "gen"), "cid")],
    )
    return joined.select(
        "cst_id",
        "cst_gndr",
        "gen",
        prefer_source(col("cst_gndr"), col("gen")).alias("gender"),
    )
