"""Data quality checks for the star schema's join keys.

Rows are aggregated per key before any join, so hot keys such as the counter account and best sellers cause no skew.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    when,
)

from cupel.functions import key_suffix, match_key, parse_integer, total
from cupel.operators.history import filter_current_versions
from cupel.plans.star import build_product_members
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.settings import ID_WIDTH


def find_suffix_collisions(
    bronze: Mapping[str, DataFrame], full_width: int, width: int = ID_WIDTH
) -> DataFrame:
    """Find suffixes of ``width`` characters shared by multiple ERP ids, and the customer each would match."""
    cid = col("cid")
    sources = (
        bronze[feed].select(lit(feed).alias("source_table"), cid)
        for feed in (DEMOGRAPHICS, LOCATIONS)
    )
    collisions = (
        reduce(DataFrame.union, sources)
        .filter(cid.isNotNull())
        .groupBy("source_table", key_suffix(cid, width).alias("suffix"))
        .agg(
            count_distinct(key_suffix(cid, full_width)).alias("id_count"),
            count("*").alias("row_count"),
        )
        .filter(col("id_count") > 1)
    )
    customers_in_range = bronze[CUSTOMERS].filter(
        col("cst_id").between(-(10**width), 10**width)
    )
    customers = customers_in_range.select(col("cst_id").alias("customer_id")).distinct()
    return collisions.join(
        customers, parse_integer(col("suffix")) == col("customer_id"), "left"
    )


def find_duplicate_lookup_keys(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate lookup keys and count the extra dimension or fact rows caused by their join fan-out."""
    customer_ids = silver[CUSTOMERS].select("cst_id")
    erp_id = parse_integer(col("cid"))
    join_sides = {
        "demographics": (silver[DEMOGRAPHICS].select(erp_id), customer_ids),
        "locations": (silver[LOCATIONS].select(erp_id), customer_ids),
        "categories": (
            silver[CATEGORIES].select(match_key("id")),
            filter_current_versions(silver[PRODUCTS], "prd_end_dt").select(
                match_key("cat_id")
            ),
        ),
        "products": (
            build_product_members(silver[PRODUCTS], silver[CATEGORIES]).select(
                match_key("product_number")
            ),
            silver[SALES].select(match_key("sls_prd_key")),
        ),
    }

    def tag_keys(name: str, keys: DataFrame, is_lookup: bool) -> DataFrame:
        key = col("lookup_key").cast("string")
        return keys.toDF("lookup_key").select(
            lit(name).alias("lookup_name"), key, lit(is_lookup).alias("held")
        )

    tagged_keys = (
        tag_keys(name, lookup_keys, True).union(tag_keys(name, left_keys, False))
        for name, (lookup_keys, left_keys) in join_sides.items()
    )
    return (
        reduce(DataFrame.union, tagged_keys)
        .groupBy("lookup_name", "lookup_key")
        .agg(
            count_if("held").alias("lookup_rows"),
            count_if(~col("held")).alias("left_rows"),
        )
        .filter(col("lookup_key").isNotNull() & (col("lookup_rows") > 1))
        .withColumn("extra_rows", col("left_rows") * (col("lookup_rows") - 1))
    )


def find_orphan_keys(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Find customer ids and product numbers in sales that match no dimension row, with the cause and sales amount."""

    def aggregate_sales(key: Column) -> DataFrame:
        return (
            silver[SALES]
            .groupBy(key.alias("natural_key"))
            .agg(
                count("*").alias("line_count"),
                total("sls_sales").alias("sales_amount"),
                F.max("sls_order_dt").alias("last_order_date"),
            )
        )

    def find_unmatched(
        dimension: str, sales_totals: DataFrame, known_keys: DataFrame
    ) -> DataFrame:
        key = col("natural_key")
        is_current = col("is_current")
        cause = (
            when(key.isNull(), "null_key")
            .when(is_current.isNull(), "unknown")
            .otherwise("not_current")
        )
        unmatched = sales_totals.join(known_keys, "natural_key", "left").filter(
            ~is_current.eqNullSafe(True)
        )
        name = lit(dimension).alias("dimension_name")
        return unmatched.select(
            name, key.cast("string"), cause.alias("cause"), *sales_totals.columns[1:]
        )

    customers = silver[CUSTOMERS].select(
        col("cst_id").alias("natural_key"), lit(True).alias("is_current")
    )
    versions = silver[PRODUCTS].groupBy(match_key("prd_key").alias("natural_key"))
    products = versions.agg(bool_or(col("prd_end_dt").isNull()).alias("is_current"))
    return find_unmatched(
        "customer", aggregate_sales(col("sls_cust_id")), customers
    ).union(
        find_unmatched("product", aggregate_sales(match_key("sls_prd_key")), products)
    )


def check_source_coverage(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Find customer ids missing from the CRM or either ERP table, with row counts for each source and for sales."""
    erp_id = parse_integer(col("cid"))
    source_ids = {
        "crm_rows": bronze[CUSTOMERS].select("cst_id"),
        "demographics_rows": silver[DEMOGRAPHICS].select(erp_id),
        "location_rows": silver[LOCATIONS].select(erp_id),
        "sales_lines": bronze[SALES].select("sls_cust_id"),
    }
    tagged_ids = (
        df.toDF("customer_id").withColumn("place", lit(idx))
        for idx, df in enumerate(source_ids.values())
    )
    return (
        reduce(DataFrame.union, tagged_ids)
        .groupBy("customer_id")
        .agg(
            *(
                count_if(col("place") == idx).alias(name)
                for idx, name in enumerate(source_ids)
            )
        )
        .filter(
            col("customer_id").isNotNull()
            & (least("crm_rows", "demographics_rows", "location_rows") == 0)
        )
    )
