"""Merge new and corrected product versions into the stored history."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cupel.functions import match_key
from cupel.incremental.screening import validate_updates, with_arrival_time
from cupel.operators.cleansing import add_load_timestamp
from cupel.operators.history import keep_latest
from cupel.operators.skew import find_hot_keys, skewed_join
from cupel.plans.silver import PRODUCT_KEY_PARTS, clean_product_versions
from cupel.schemas import PRODUCT_COLUMNS, PRODUCT_UPDATES, PRODUCTS, RECEIVED_AT
from cupel.scratch import scratch_scope, materialize_if_large
from cupel.warehouse import Staged, Warehouse
from cupel.warehouse.raw import LOADED_PRODUCTS

BRONZE_PRODUCTS = f"bronze.{PRODUCTS}"
SILVER_PRODUCTS = f"silver.{PRODUCTS}"


def merge_product_versions(
    warehouse: Warehouse, updates: DataFrame, batch: str, load_time: datetime
) -> None:
    """Upsert product versions by ``prd_id``, publishing bronze and silver together.

    A corrected end date depends on the next version and is indistinguishable from one supplied by the source.
    Updates are therefore merged into bronze, and the affected products are reprocessed from there.
    """
    validated = validate_updates(updates, PRODUCT_UPDATES)
    bronze_df = with_arrival_time(warehouse.read(BRONZE_PRODUCTS))
    with scratch_scope():
        updated_ids_df = materialize_if_large(
            validated.accepted.select("prd_id").distinct()
        )
        join_updated_ids = partial(
            skewed_join,
            bronze_df,
            updated_ids_df,
            "prd_id",
            left_hot=find_hot_keys(bronze_df, "prd_id"),
        )
        candidates_df = join_updated_ids("left_semi").unionByName(validated.accepted)
        latest_df = keep_latest(
            candidates_df, ["prd_id"], [RECEIVED_AT], PRODUCT_COLUMNS
        )
        merged_df = join_updated_ids("left_anti").unionByName(latest_df)
        staged_bronze, *other_staged = validated.stage_with(
            warehouse, batch, partial(warehouse.stage, BRONZE_PRODUCTS, merged_df)
        )

        silver_df = _reprocess_changed_products(
            warehouse.read(SILVER_PRODUCTS),
            warehouse.read_staged(staged_bronze),
            candidates_df,
            load_time,
        )
        staged_silver = warehouse.stage(SILVER_PRODUCTS, silver_df)
    if not warehouse.has(LOADED_PRODUCTS):
        other_staged.append(Staged(LOADED_PRODUCTS, warehouse.version(BRONZE_PRODUCTS)))
    warehouse.publish(staged_bronze, staged_silver, *other_staged)


def _reprocess_changed_products(
    silver_df: DataFrame,
    bronze_df: DataFrame,
    changed_df: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Return silver with every product in the raw ``changed_df`` rows rebuilt from bronze."""
    raw_product_number = PRODUCT_KEY_PARTS["prd_key"].of("prd_key")

    def add_join_key(df: DataFrame, product_number: Column) -> DataFrame:
        return df.withColumn("_product", coalesce(match_key(product_number), lit("")))

    changed_keys_df = materialize_if_large(
        add_join_key(changed_df, raw_product_number).select("_product").distinct()
    )
    unchanged_df = skewed_join(
        add_join_key(silver_df, col("prd_key")),
        changed_keys_df,
        "_product",
        "left_anti",
    )
    history_df = skewed_join(
        add_join_key(bronze_df, raw_product_number),
        changed_keys_df,
        "_product",
        "left_semi",
    )
    reprocessed_df = add_load_timestamp(
        clean_product_versions(materialize_if_large(history_df)), load_time
    )
    return unchanged_df.select(*silver_df.columns).union(
        reprocessed_df.select(*silver_df.columns)
    )
