"""Full recomputation of a raw table merged with all later deliveries, instead of merging batch by batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cupel.operators.cleansing import drop_null_keys, add_load_timestamp
from cupel.operators.history import keep_latest
from cupel.operators.skew import skewed_join
from cupel.plans.silver import (
    CUSTOMER_TIEBREAK,
    clean_customer_records,
    clean_sales_lines,
    build_silver_table,
)
from cupel.schemas import (
    CUSTOMERS,
    PRODUCT_COLUMNS,
    PRODUCTS,
    RECEIVED_AT,
    SILVER_SCHEMAS,
)
from cupel.scratch import materialize_if_large
from cupel.settings import LoadSettings

# Ties are broken on raw values, which cleaning overwrites, so merged customers keep them to compare with later batches.
RAW_VALUES = "raw_values"
CUSTOMER_RECENCY = ("cst_create_date", RECEIVED_AT)


def merge_raw_deliveries(
    feed: str, existing: DataFrame, incoming: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Merge deliveries into a raw table and return the resulting rows with their ``received_at``.

    Customer records are appended. Product versions and whole orders are upserted from their latest delivery.

    Args:
        bucketed: Reduce disk usage when the full result will be consumed; see ``skewed_join``.
    """
    if feed == CUSTOMERS:
        return existing.unionByName(incoming, allowMissingColumns=True)
    merge_key = "prd_id" if feed == PRODUCTS else "sls_ord_num"
    latest_per_key = materialize_if_large(
        incoming.groupBy(merge_key).agg(F.max(RECEIVED_AT).alias(RECEIVED_AT))
    )
    if feed == PRODUCTS:
        upserts = keep_latest(incoming, [merge_key], [RECEIVED_AT], PRODUCT_COLUMNS)
    else:
        upserts = skewed_join(
            incoming, latest_per_key, [merge_key, RECEIVED_AT], "left_semi"
        )
    unchanged = skewed_join(
        existing, latest_per_key, merge_key, "left_anti", bucketed=bucketed
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def build_merged_silver(feed: str, raw: DataFrame, settings: LoadSettings) -> DataFrame:
    """Build silver rows from the output of ``merge_raw_deliveries``, with the extra columns later merges need."""
    if feed == PRODUCTS:
        return build_silver_table(feed, raw, settings)
    if feed == CUSTOMERS:
        latest = keep_latest(
            drop_null_keys(raw, ["cst_id"]),
            ["cst_id"],
            CUSTOMER_RECENCY,
            CUSTOMER_TIEBREAK,
        )
        raw_values = when(col(RECEIVED_AT).isNotNull(), struct(*CUSTOMER_TIEBREAK))
        cleaned = clean_customer_records(latest.withColumn(RAW_VALUES, raw_values))
        extra_cols = [RAW_VALUES]
    else:
        cleaned = clean_sales_lines(raw, settings.strict_dates)
        extra_cols = []
    return add_load_timestamp(cleaned, settings.load_time).select(
        *SILVER_SCHEMAS[feed].names, RECEIVED_AT, *extra_cols
    )
