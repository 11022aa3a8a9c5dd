"""Approximate distinct counts, overlaps, quantiles and heavy hitters using Spark's mergeable sketches."""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
)

from cupel.functions import key_suffix, match_key, month_of, parse_integer
from cupel.plans.star import Star
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from cupel.sizes import estimate_scan_tasks

# Sketches of 2**14 entries have a standard error of about 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def monthly_buyer_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of non-null customer ids per ``category`` and ``order_month``."""
    sales_df = star.sales_with("customer_id", "category")
    return (
        sales_df.filter(col("customer_id").isNotNull() & col("order_date").isNotNull())
        .groupBy("category", month_of("order_date").alias("order_month"))
        .agg(hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category for each month, each year and ``all`` by merging the monthly sketches."""
    month = col("order_month").cast("string")
    periods = array(left(month, lit(7)), left(month, lit(4)), lit("all"))
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_source_overlap(
    bronze: Mapping[str, DataFrame], id_width: int
) -> DataFrame:
    """Estimate the distinct and shared customer id counts for each pair of sources using theta sketches."""
    erp_id = parse_integer(key_suffix(col("cid"), id_width))
    id_cols = {
        CUSTOMERS: col("cst_id"),
        SALES: col("sls_cust_id"),
        DEMOGRAPHICS: erp_id,
        LOCATIONS: erp_id,
    }
    sketches = (
        _build_id_sketch(bronze[feed], id_col).withColumn("feed", lit(feed))
        for feed, id_col in id_cols.items()
    )
    pivoted_df = (
        reduce(DataFrame.union, sketches)
        .groupBy()
        .pivot("feed", list(id_cols))
        .agg(F.max("sketch"))
    )

    def estimate_overlap(source_a: str, source_b: str) -> Column:
        return struct(
            lit(source_a).alias("source_a"),
            lit(source_b).alias("source_b"),
            theta_sketch_estimate(source_a).alias("ids_a"),
            theta_sketch_estimate(source_b).alias("ids_b"),
            theta_sketch_estimate(theta_intersection(source_a, source_b)).alias(
                "shared_ids"
            ),
        )

    return pivoted_df.select(
        inline(
            array(
                *(estimate_overlap(*pair) for pair in combinations(sorted(id_cols), 2))
            )
        )
    )


def _build_id_sketch(df: DataFrame, id_col: Column) -> DataFrame:
    """Build a theta ``sketch`` of the ids in two stages, so that no task merges a sketch from every scan task."""
    merge_group = spark_partition_id() % (math.isqrt(estimate_scan_tasks(df)) + 1)
    partials_df = (
        df.withColumn("merger", merge_group)
        .groupBy("merger")
        .agg(theta_sketch_agg(id_col, _SKETCH_BITS))
    )
    # An empty table has no partial sketches, in which case the union returns an empty sketch.
    return partials_df.toDF("merger", "part").agg(
        theta_union_agg("part", _SKETCH_BITS).alias("sketch")
    )


def estimate_order_value_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value from silver sales, by the year of each order's earliest line."""
    orders_df = (
        sales_df.filter(col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
        .dropna()
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return orders_df.groupBy("order_year").agg(
        count("*").alias("orders"),
        *(quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)),
    )


def find_heavy_hitters(raw_sales_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the customers and products that account for at least ``share`` of all sales lines.

    A frequent-items pass selects a few hundred candidates, and a second scan counts only those. This avoids
    shuffling the full set of keys.
    """
    keys_df = raw_sales_df.select(
        col("sls_cust_id").cast("string"), match_key("sls_prd_key").alias("sls_prd_key")
    )
    candidates = zip(
        keys_df.columns,
        keys_df.freqItems(keys_df.columns, share / 2).first(),
        strict=True,
    )
    candidates_df = keys_df.select(
        *(
            when(col(name).isin(values), col(name)).alias(name)
            for name, values in candidates
        )
    )
    counts_df = (
        candidates_df.unpivot([], keys_df.columns, "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_lines"))
    )
    return counts_df.filter(
        col("estimated_lines") / raw_sales_df.agg(count("*")).scalar() >= share
    )
