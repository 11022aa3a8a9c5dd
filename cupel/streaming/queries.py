"""Queries that replay a snapshot's deliveries through each stream into a scratch warehouse.

The input is split into several waves. The stream stops after each wave and restarts from its checkpoint.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel import streaming
from cupel.incremental.customers import SILVER_CUSTOMERS
from cupel.layers import open_layers
from cupel.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    EXTRACT_LINES,
    RECEIVED_AT,
    SALES,
    SALES_UPDATES,
    UPDATE_SCHEMAS,
)
from cupel.sizes import estimate_source_bytes
from cupel.sources.landing import replay_extract_files, replay_updates
from cupel.sources.snapshot import read_table
from cupel.streaming.customers import HELD_SALES, SALE_DAY
from cupel.streaming.health import FEED_HEALTH
from cupel.streaming.sales import (
    DAILY_SALES,
    DISTINCT_LINES,
    SALES_FROM_FILES,
    STREAMED_FACT,
)
from cupel.warehouse import scratch_warehouse
from cupel.warehouse.tables import BATCH

WAVES = 3

# A replay's input size is known up front, so it can be used to estimate the state size.
_BYTES_PER_STATE_PARTITION = 32 * 1024 * 1024


def _replay_feed(spark: SparkSession, snapshot_dir: str, feed: str) -> Iterator[str]:
    return replay_updates(read_table(spark, snapshot_dir, feed), WAVES)


def stream_files_to_silver(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest each sales extract file exactly once and return the cleaned lines.

    Files are validated as in a batch load: bad lines are quarantined, and a rejected file does not stop the stream.
    """
    warehouse = scratch_warehouse(spark)
    for inbox in replay_extract_files(
        read_table(spark, snapshot_dir, EXTRACT_LINES).filter(col("feed") == SALES),
        WAVES,
    ):
        streaming.follow_sales_files(warehouse, inbox)
    return warehouse.read(SALES_FROM_FILES).drop(BATCH)


def stream_latest_customers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the latest cleaned record for each customer in the update feed.

    The table starts empty and is up to date after every micro-batch. A late-arriving older record never overwrites a
    newer one.
    """
    warehouse = scratch_warehouse(spark)
    for inbox in _replay_feed(spark, snapshot_dir, CUSTOMER_UPDATES):
        streaming.follow_customers(warehouse, inbox)
    return warehouse.read(SILVER_CUSTOMERS).select(*CUSTOMER_COLUMNS, RECEIVED_AT)


def stream_dedup_sales(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the deduplicated lines of the sales feed.

    Duplicates are dropped no matter how late they arrive. A corrected line differs in some column, so it is kept.
    """
    warehouse = scratch_warehouse(spark)
    updates_df = read_table(spark, snapshot_dir, SALES_UPDATES)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_source_bytes(updates_df) // _BYTES_PER_STATE_PARTITION,
    )
    for inbox in replay_updates(updates_df, WAVES):
        streaming.follow_distinct_lines(
            warehouse, inbox, state_partitions=num_partitions
        )
    return warehouse.read(DISTINCT_LINES).drop(BATCH)


def stream_fact_sales(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return fact rows built by joining every line of the sales feed to the dimensions from the initial load.

    The table is append-only, so corrections appear as additional rows. Orphans are flagged and also written to a
    separate table with their natural keys.
    """
    warehouse = scratch_warehouse(spark)
    star = open_layers(spark, snapshot_dir).star
    for inbox in _replay_feed(spark, snapshot_dir, SALES_UPDATES):
        streaming.follow_fact_sales(warehouse, inbox, star)
    return warehouse.read(STREAMED_FACT).drop(BATCH)


def stream_daily_sales(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return daily totals for the sales feed, counting only the latest delivery of each order.

    A correction retracts the order's previous contribution, no matter how old the order date is.
    """
    warehouse = scratch_warehouse(spark)
    for inbox in _replay_feed(spark, snapshot_dir, SALES_UPDATES):
        streaming.follow_daily_sales(warehouse, inbox)
    return warehouse.read(DAILY_SALES)


def stream_feed_health(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return hourly volume and data quality metrics for the three update feeds.

    A drop in volume, or a rise in null-key or stale rows, indicates a problem with the CRM export.
    """
    warehouse = scratch_warehouse(spark)
    for inboxes in zip(
        *(_replay_feed(spark, snapshot_dir, feed) for feed in UPDATE_SCHEMAS),
        strict=True
    ):
        streaming.follow_feed_health(
            warehouse, dict(zip(UPDATE_SCHEMAS, inboxes, strict=True))
        )
    return warehouse.read(FEED_HEALTH)


def stream_pending_sales(
    spark: SparkSession, snapshot_dir: str, grace_period_hours: int = 24
) -> DataFrame:
    """Return the final match status of each incoming sale whose customer is missing from the initial load.

    A sale is ``known`` if the customer record arrived first, ``waited`` if it arrived within ``grace_period_hours``,
    and an ``orphan`` otherwise.
    """
    warehouse = scratch_warehouse(spark)
    known_customers_df = read_table(spark, snapshot_dir, CUSTOMERS)
    for inboxes in zip(
        _replay_feed(spark, snapshot_dir, SALES_UPDATES),
        _replay_feed(spark, snapshot_dir, CUSTOMER_UPDATES),
        strict=True,
    ):
        streaming.follow_pending_sales(
            warehouse, *inboxes, known_customers_df, timedelta(hours=grace_period_hours)
        )
    streaming.settle_pending_sales(warehouse)
    return warehouse.read(HELD_SALES).drop(SALE_DAY)
