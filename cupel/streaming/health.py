"""Hourly health metrics for the CRM update feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, lit, to_date, window

from cupel.functions import parse_int_date
from cupel.incremental.screening import UPDATE_KEYS
from cupel.schemas import CUSTOMER_UPDATES, PRODUCT_UPDATES, RECEIVED_AT, SALES_UPDATES
from cupel.session import with_shuffle_partitions
from cupel.streaming.batches import CATCH_UP, Pace, run_stream, read_updates
from cupel.warehouse import Warehouse

FEED_HEALTH = "control.feed_health"

# Keep this low: each micro-batch commits every state partition, and the state is tiny regardless of cluster size.
_STATE_PARTITIONS = 4


def follow_feed_health(
    warehouse: Warehouse,
    inboxes: Mapping[str, str],
    pace: Pace = CATCH_UP,
    max_age_days: int = 1,
) -> None:
    """Maintain counts of total, null-key, undated and stale rows per feed and hour received.

    A row is stale if its event date is more than ``max_age_days`` before the date it was received. The state holds
    one row per feed and hour regardless of volume, so each micro-batch rewrites the full result.

    Args:
        inboxes: The input directory of each update feed to monitor.
    """
    spark = with_shuffle_partitions(warehouse.spark, _STATE_PARTITIONS)
    event_dates = {
        CUSTOMER_UPDATES: col("cst_create_date"),
        PRODUCT_UPDATES: to_date("prd_start_dt"),
        SALES_UPDATES: parse_int_date(col("sls_order_dt")),
    }

    def read_health_indicators(feed: str) -> DataFrame:
        return read_updates(spark, inboxes[feed], feed, pace).select(
            lit(feed).alias("feed"),
            RECEIVED_AT,
            col(UPDATE_KEYS[feed]).isNull().alias("lacks_key"),
            datediff(to_date(RECEIVED_AT), event_dates[feed]).alias("age_days"),
        )

    indicators_df = reduce(
        DataFrame.union, map(read_health_indicators, sorted(inboxes))
    )
    hourly_metrics_df = indicators_df.groupBy(
        "feed", window(RECEIVED_AT, "1 hour")["start"].alias("window_start")
    ).agg(
        count("*").alias("row_count"),
        count_if("lacks_key").alias("null_key_rows"),
        count_if(col("age_days").isNull()).alias("undated_rows"),
        count_if(col("age_days") > max_age_days).alias("stale_rows"),
    )
    run_stream(
        warehouse,
        "feed_health",
        hourly_metrics_df,
        lambda batch_df, _: [warehouse.stage(FEED_HEALTH, batch_df)],
        pace,
        "complete",
    )
