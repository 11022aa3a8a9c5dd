"""Customer streams: upsert the latest customer records and reconcile sales with late-arriving customers."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from cupel.functions import timestamp_literal
from cupel.incremental.customers import stage_customer_updates
from cupel.operators.cleansing import drop_null_keys, project_rename
from cupel.operators.skew import isin_null_safe, skewed_join
from cupel.schemas import CUSTOMER_UPDATES, RECEIVED_AT, SALES_UPDATES
from cupel.scratch import store, materialize_if_large
from cupel.streaming.batches import (
    CATCH_UP,
    Pace,
    run_stream,
    read_updates,
    stored_rows,
)
from cupel.session import run_concurrently
from cupel.warehouse import Staged, Warehouse
from cupel.warehouse.buckets import KeyedTable

HELD_SALES = "silver.held_sales"
CUSTOMER_ARRIVALS = "control.customer_arrivals"
FEED_WATERMARK = "control.customer_feed_clock"
PENDING, ORPHAN = "pending", "orphan"
SALE_DAY = "sale_day"

_SALE_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    RECEIVED_AT: "sale_received_at",
}


def follow_customers(warehouse: Warehouse, inbox: str, pace: Pace = CATCH_UP) -> None:
    """Upsert each micro-batch of customer records into the silver customers table, creating it if needed."""

    def stage_micro_batch(batch_df: DataFrame, batch_id: str) -> list[Staged]:
        return stage_customer_updates(
            warehouse, batch_df, batch_id, datetime.now(UTC).replace(tzinfo=None)
        )

    run_stream(
        warehouse,
        "customers",
        read_updates(warehouse.spark, inbox, CUSTOMER_UPDATES, pace),
        stage_micro_batch,
        pace,
    )


def follow_pending_sales(
    warehouse: Warehouse,
    sales_inbox: str,
    customer_inbox: str,
    known_customers_df: DataFrame,
    grace_period: timedelta = timedelta(hours=24),
    pace: Pace = CATCH_UP,
) -> None:
    """Track the match status of each sale whose customer ID is not a ``cst_id`` in ``known_customers_df``.

    A sale is ``known`` if the customer's first record was received at or before the sale, and ``waited`` if it was
    received within ``grace_period`` afterwards. Otherwise the sale is ``pending`` until the customer feed's watermark
    passes its deadline, when it becomes an ``orphan``. Status depends only on received timestamps, so a record that
    is processed late can revise it. Each micro-batch reads and rewrites only the sale-day partitions it can affect
    and the buckets of its customers.
    """
    spark = warehouse.spark
    known_ids_df = materialize_if_large(
        known_customers_df.select(col("cst_id").alias("customer_id")).distinct()
    )
    sales_df = project_rename(
        read_updates(spark, sales_inbox, SALES_UPDATES, pace), _SALE_COLUMN_MAP
    )
    customer_updates_df = read_updates(spark, customer_inbox, CUSTOMER_UPDATES, pace)
    arrivals_df = project_rename(
        customer_updates_df, {"cst_id": "customer_id", RECEIVED_AT: "arrived_at"}
    )
    events_df = drop_null_keys(
        sales_df.unionByName(arrivals_df, allowMissingColumns=True), ["customer_id"]
    )

    def stage_micro_batch(batch_df: DataFrame, batch_id: str) -> list[Staged]:
        is_sale = col("arrived_at").isNull()
        new_arrivals_df = store(
            batch_df.filter(~is_sale)
            .groupBy("customer_id")
            .agg(*_time_bounds("arrived_at", "arrived_at"))
        )
        new_sales_df = store(
            skewed_join(
                batch_df.filter(is_sale), known_ids_df, "customer_id", "left_anti"
            ).drop("arrived_at")
        )
        previous_watermark_df = stored_rows(
            warehouse, FEED_WATERMARK, new_arrivals_df.select("last_at")
        )
        watermark_df = previous_watermark_df.union(
            new_arrivals_df.select("last_at")
        ).agg(F.max("last_at").alias("last_at"))

        candidates_df = new_sales_df.withColumn(SALE_DAY, to_date("sale_received_at"))
        affected_days = []
        if warehouse.has(HELD_SALES):
            candidates_df, affected_days = _select_sales_to_evaluate(
                warehouse.read(HELD_SALES),
                candidates_df,
                new_arrivals_df,
                previous_watermark_df,
                grace_period,
            )
        arrivals_table = KeyedTable(
            warehouse, CUSTOMER_ARRIVALS, "customer_id", new_arrivals_df.schema
        )

        def merge_arrivals(buckets: list[int] | None) -> DataFrame:
            history_df = arrivals_table.rows(buckets).union(new_arrivals_df)
            return history_df.groupBy("customer_id").agg(
                *_time_bounds("first_at", "last_at")
            )

        affected_buckets = arrivals_table.buckets_of(new_arrivals_df)
        status_df = _assign_match_status(
            candidates_df,
            materialize_if_large(
                merge_arrivals(arrivals_table.buckets_of(candidates_df))
            ),
            watermark_df,
            grace_period,
        )
        writes = [
            partial(
                arrivals_table.stage, merge_arrivals(affected_buckets), affected_buckets
            ),
            partial(warehouse.stage, FEED_WATERMARK, watermark_df),
            partial(
                warehouse.stage_partitions,
                HELD_SALES,
                status_df,
                SALE_DAY,
                affected_days,
            ),
        ]
        return run_concurrently(spark, writes)

    run_stream(warehouse, "pending_sales", events_df, stage_micro_batch, pace)


def settle_pending_sales(warehouse: Warehouse) -> None:
    """Mark all pending sales as orphans, for example once the feeds have ended."""
    held_df = warehouse.read(HELD_SALES)
    affected_days = _collect_sale_days(held_df.filter(col("status") == PENDING))
    settled_df = held_df.filter(isin_null_safe(col(SALE_DAY), affected_days)).replace(
        PENDING, ORPHAN, "status"
    )
    warehouse.publish(
        warehouse.stage_partitions(HELD_SALES, settled_df, SALE_DAY, affected_days)
    )


def _time_bounds(first_column: str, last_column: str) -> tuple[Column, Column]:
    return F.min(first_column).alias("first_at"), F.max(last_column).alias("last_at")


def _collect_sale_days(sales_df: DataFrame) -> list:
    return [row[SALE_DAY] for row in sales_df.select(SALE_DAY).distinct().collect()]


def _select_sales_to_evaluate(
    held_df: DataFrame,
    new_sales_df: DataFrame,
    new_arrivals_df: DataFrame,
    watermark_df: DataFrame,
    grace_period: timedelta,
) -> tuple[DataFrame, list]:
    """Return the new sales combined with the held sales of all affected days, and the list of those days.

    A day is affected if it has a new sale, a pending sale, or a sale whose customer has a new record. A sale whose
    deadline precedes both the watermark and all new records cannot change status, so such older days are pruned.
    """
    watermark = coalesce(
        F.max("last_at"), timestamp_literal(datetime.min + grace_period)
    )
    timestamps_df = watermark_df.agg(watermark.alias("moment")).union(
        new_arrivals_df.select("first_at")
    )
    (cutoff_day,) = timestamps_df.agg(
        to_date(F.min("moment") - lit(grace_period))
    ).first()
    recent_df = held_df.filter(
        col(SALE_DAY) >= lit(cutoff_day.isoformat()).cast("date")
    )
    matched_df = skewed_join(recent_df, new_arrivals_df, "customer_id", "left_semi")
    recheck_df = recent_df.filter(col("status") == PENDING).unionByName(matched_df)
    affected_days = _collect_sale_days(
        recheck_df.select(SALE_DAY).union(new_sales_df.select(SALE_DAY))
    )
    return (
        held_df.filter(isin_null_safe(col(SALE_DAY), affected_days))
        .select(*new_sales_df.columns)
        .union(new_sales_df),
        affected_days,
    )


def _assign_match_status(
    sales_df: DataFrame,
    arrivals_df: DataFrame,
    watermark_df: DataFrame,
    grace_period: timedelta,
) -> DataFrame:
    sale_received_at = col("sale_received_at")
    customer_received_at = col("first_at")
    deadline = sale_received_at + lit(grace_period)
    watermark = coalesce(watermark_df.scalar(), timestamp_literal(datetime.min))
    status = (
        when(customer_received_at <= sale_received_at, "known")
        .when(customer_received_at <= deadline, "waited")
        .when(watermark <= deadline, PENDING)
        .otherwise(ORPHAN)
    )
    return skewed_join(sales_df, arrivals_df, "customer_id", "left").select(
        *_SALE_COLUMN_MAP.values(),
        when(customer_received_at <= deadline, customer_received_at).alias(
            "customer_received_at"
        ),
        status.alias("status"),
        SALE_DAY,
    )
