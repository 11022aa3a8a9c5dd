"""Data quality rules for silver tables and a summary of raw code mappings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from cupel.functions import code_of, is_blank, parse_integer
from cupel.plans.silver import CODE_LABELS, standardize_code
from cupel.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count failing rows per rule in a single scan. Each rule is a failure predicate; a null result passes."""
    failure_counts = (
        count_if(predicate).alias(name) for name, predicate in rules.items()
    )
    counts = df.agg(count("*").alias("checked_rows"), *failure_counts)
    by_rule = counts.unpivot("checked_rows", list(rules), "rule_name", "failed_rows")
    return by_rule.select(
        "rule_name",
        "checked_rows",
        "failed_rows",
        (col("failed_rows") == 0).alias("passed"),
    )


def get_silver_rules() -> dict[str, dict[str, Column]]:
    """Return failure predicates, keyed by table and rule name, for issues that cleansing does not fix."""
    is_invalid_id = parse_integer(col("cid")).isNull()
    return {
        CUSTOMERS: {"missing_customer_number": is_blank(col("cst_key"))},
        PRODUCTS: {
            "negative_cost": col("prd_cost") < 0,
            "end_before_start": col("prd_end_dt") < col("prd_start_dt"),
        },
        SALES: {
            "missing_order_date": col("sls_order_dt").isNull(),
            "shipped_before_order": col("sls_ship_dt") < col("sls_order_dt"),
            "due_before_order": col("sls_due_dt") < col("sls_order_dt"),
            "missing_amount": col("sls_sales").isNull(),
            "amount_mismatch": col("sls_sales")
            != col("sls_quantity") * col("sls_price"),
        },
        DEMOGRAPHICS: {"bad_demographics_id": is_invalid_id},
        LOCATIONS: {"bad_location_id": is_invalid_id},
    }


def check_silver(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every rule from ``get_silver_rules`` against the silver tables."""
    return reduce(
        DataFrame.union,
        (
            check_rules(silver[feed], rules)
            for feed, rules in get_silver_rules().items()
        ),
    )


def summarize_code_mappings(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """List each raw value in the code columns with its label and outcome: missing, mapped or unmapped."""

    def summarize_column(feed: str, column: str) -> DataFrame:
        raw = col(column)
        is_mapped = code_of(raw).isin(*CODE_LABELS[column])
        return (
            bronze[feed]
            .groupBy(column)
            .count()
            .select(
                lit(column).alias("column_name"),
                raw.alias("raw_value"),
                standardize_code(column).alias("clean_value"),
                when(is_blank(raw), "missing")
                .when(is_mapped, "mapped")
                .otherwise("unmapped")
                .alias("outcome"),
                col("count").alias("row_count"),
            )
        )

    code_cols = [
        (feed, name)
        for feed, schema in BRONZE_SCHEMAS.items()
        for name in schema.names
        if name in CODE_LABELS
    ]
    return reduce(
        DataFrame.union, (summarize_column(feed, column) for feed, column in code_cols)
    )
