"""Stable customer surrogate keys: an append-only key map and placeholders for late-arriving customers."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cupel.operators.cleansing import drop_null_keys, project_rename
from cupel.operators.numbering import assign_surrogate_key
from cupel.plans.star import CUSTOMER_COLUMN_MAP
from cupel.schemas import CUSTOMER_COLUMNS
from cupel.scratch import scratch_scope
from cupel.warehouse import Warehouse

KEY_MAP = "control.customer_keys"
COMPLETE_DIMENSION = "gold.dim_customer_complete"

# The complete dimension is partitioned by origin: members from the CRM and members inferred from sales.
ORIGIN = "origin"
FROM_CRM = "crm"
PLACEHOLDER = "placeholder"


def _assign_surrogate_keys(
    ids_df: DataFrame, existing_keys_df: DataFrame | None
) -> DataFrame:
    """Assign surrogate keys to unmapped IDs in ascending ID order, starting after the current maximum key."""
    new_ids_df = drop_null_keys(ids_df.toDF("customer_id"), ["customer_id"]).distinct()
    max_key = 0
    if existing_keys_df is not None:
        new_ids_df = new_ids_df.join(
            existing_keys_df.select("customer_id").distinct(),
            "customer_id",
            "left_anti",
        )
        max_key = existing_keys_df.agg(F.max("customer_key")).first()[0] or 0
    return assign_surrogate_key(
        new_ids_df, ["customer_id"], "customer_key", start=max_key + 1
    )


def extend_key_map(warehouse: Warehouse, records_df: DataFrame, load_no: int) -> None:
    """Append a surrogate key for each ``cst_id`` missing from the key map. Existing keys never change."""
    with scratch_scope():
        new_keys_df = _assign_surrogate_keys(
            records_df.select("cst_id"),
            warehouse.read(KEY_MAP) if warehouse.has(KEY_MAP) else None,
        )
        entries_df = new_keys_df.select(
            "customer_id", "customer_key", lit(load_no).alias("load_no")
        )
        # Use a unique batch label so that rerunning a load does not overwrite the keys it already added.
        warehouse.publish(
            warehouse.stage_batch(KEY_MAP, entries_df, f"load-{uuid4().hex}")
        )


def add_placeholders(
    warehouse: Warehouse, dim_customer_df: DataFrame, sales_df: DataFrame
) -> None:
    """Write the customer dimension with an unresolved placeholder for each unmatched customer ID in sales."""
    members_df = dim_customer_df.withColumns(
        {"resolved": lit(True), ORIGIN: lit(FROM_CRM)}
    )
    with scratch_scope():
        unmatched_df = _assign_surrogate_keys(
            sales_df.select("sls_cust_id"), dim_customer_df
        )
        placeholders_df = unmatched_df.withColumns(
            {"resolved": lit(False), ORIGIN: lit(PLACEHOLDER)}
        )
        complete_df = members_df.unionByName(placeholders_df, allowMissingColumns=True)
        warehouse.full_refresh(COMPLETE_DIMENSION, complete_df, partition_by=ORIGIN)


def resolve_placeholders(warehouse: Warehouse, customers_df: DataFrame) -> None:
    """Backfill placeholders from matching silver customers. Surrogate keys and other members are unchanged."""
    column_map = {
        old: new for old, new in CUSTOMER_COLUMN_MAP.items() if old in CUSTOMER_COLUMNS
    } | {"cst_gndr": "gender"}
    lookup_df = project_rename(customers_df, column_map).select(
        "customer_id", struct("*").alias("record")
    )
    placeholders_df = warehouse.read(COMPLETE_DIMENSION).filter(
        col(ORIGIN) == PLACEHOLDER
    )
    has_record = col("record").isNotNull()
    backfill_exprs = {
        name: when(has_record, col("record")[name]).otherwise(col(name))
        for name in column_map.values()
    }
    backfilled_df = placeholders_df.join(lookup_df, "customer_id", "left").withColumns(
        {**backfill_exprs, "resolved": col("resolved") | has_record}
    )
    output_df = backfilled_df.select(*placeholders_df.columns)
    warehouse.publish(
        warehouse.stage_partitions(COMPLETE_DIMENSION, output_df, ORIGIN, [PLACEHOLDER])
    )
