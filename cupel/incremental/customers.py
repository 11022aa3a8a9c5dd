"""Incremental customer processing: silver upserts, SCD Type 2 history and a field-level change feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cupel.incremental.screening import validate_updates
from cupel.operators.cleansing import drop_null_keys, add_load_timestamp
from cupel.operators.history import build_scd2_versions, keep_latest
from cupel.plans.deliveries import CUSTOMER_RECENCY, RAW_VALUES
from cupel.plans.silver import CUSTOMER_TIEBREAK, clean_customer_records
from cupel.plans.star import CUSTOMER_COLUMN_MAP
from cupel.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    RECEIVED_AT,
    SILVER_SCHEMAS,
)
from cupel.scratch import scratch_scope, materialize_if_large
from cupel.warehouse import Staged, Warehouse
from cupel.warehouse.buckets import KeyedTable

SILVER_CUSTOMERS = f"silver.{CUSTOMERS}"


def apply_customer_updates(
    existing_df: DataFrame, accepted_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Apply validated updates to silver customers, keeping the latest record per ID by date, then arrival time.

    Only existing rows that have an update are ranked; the rest pass through unchanged.
    """
    cleaned_df = clean_customer_records(
        accepted_df.withColumn(RAW_VALUES, struct(*CUSTOMER_TIEBREAK))
    )
    updated_ids_df = materialize_if_large(accepted_df.select("cst_id").distinct())
    matched_df = existing_df.join(updated_ids_df, "cst_id", "left_semi")
    candidates_df = matched_df.unionByName(
        add_load_timestamp(cleaned_df, load_time), allowMissingColumns=True
    )
    latest_df = keep_latest(candidates_df, ["cst_id"], CUSTOMER_RECENCY, [RAW_VALUES])
    return latest_df.unionByName(
        existing_df.join(updated_ids_df, "cst_id", "left_anti"),
        allowMissingColumns=True,
    )


def stage_customer_updates(
    warehouse: Warehouse, updates: DataFrame, batch: str, load_time: datetime
) -> list[Staged]:
    """Stage the affected silver customer buckets, the accepted updates and the rejected rows."""
    validated = validate_updates(updates, CUSTOMER_UPDATES)
    customer_table = KeyedTable(
        warehouse, SILVER_CUSTOMERS, "cst_id", SILVER_SCHEMAS[CUSTOMERS]
    )
    affected_buckets = customer_table.buckets_of(validated.accepted)
    merged_df = apply_customer_updates(
        customer_table.rows(affected_buckets), validated.accepted, load_time
    )
    return validated.stage_with(
        warehouse, batch, partial(customer_table.stage, merged_df, affected_buckets)
    )


def upsert_customers(
    warehouse: Warehouse, updates: DataFrame, batch: str, load_time: datetime
) -> None:
    """Upsert customer updates into the silver table."""
    with scratch_scope():
        warehouse.publish(*stage_customer_updates(warehouse, updates, batch, load_time))


def find_changed_fields(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row per changed field of each customer in ``after_df``, with old and new values as strings."""
    fields = CUSTOMER_COLUMNS[1:]
    old_df = before_df.select("cst_id", struct(*fields).alias("old"))
    new_df = after_df.select("cst_id", struct(*fields).alias("new"))

    def build_change_struct(field: str) -> Column:
        return struct(
            lit(field).alias("column_name"),
            when(col("old").isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            col("old")[field].cast("string").alias("old_value"),
            col("new")[field].cast("string").alias("new_value"),
        )

    changes_df = new_df.join(old_df, "cst_id", "left").select(
        "cst_id", inline(array(*map(build_change_struct, fields)))
    )
    return changes_df.filter(~col("old_value").eqNullSafe(col("new_value")))


def build_customer_versions(raw_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's names and codes, with no gaps or overlaps."""
    dedup_keys = ["cst_id", "cst_create_date"]
    records_df = drop_null_keys(
        raw_df.unionByName(updates, allowMissingColumns=True), dedup_keys
    )
    daily_df = clean_customer_records(
        keep_latest(records_df, dedup_keys, [RECEIVED_AT], CUSTOMER_TIEBREAK)
    )
    renamed_df = daily_df.withColumnsRenamed(
        {**CUSTOMER_COLUMN_MAP, "cst_gndr": "gender"}
    )
    return build_scd2_versions(
        renamed_df,
        "customer_id",
        "create_date",
        ["first_name", "last_name", "marital_status", "gender"],
    )
