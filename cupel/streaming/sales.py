"""Sales streams: extract file ingestion, deduplication, fact rows and daily totals."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    desc,
    explode,
    lit,
    rank,
)

from cupel.functions import total
from cupel.operators.cleansing import drop_null_keys
from cupel.operators.joins import lookup_attributes
from cupel.plans.silver import clean_sales_lines
from cupel.plans.star import DIMENSIONS, FACT_COLUMNS, SALES_COLUMN_MAP, Star
from cupel.schemas import (
    BRONZE_SCHEMAS,
    RECEIVED_AT,
    SALES,
    SALES_COLUMNS,
    SALES_UPDATES,
)
from cupel.scratch import store, materialize_if_large
from cupel.session import run_concurrently, with_shuffle_partitions
from cupel.settings import MAX_BAD_LINES
from cupel.sources.delimited import (
    get_files_starting_in_batch,
    list_files,
    split_rejects,
)
from cupel.streaming.batches import (
    CATCH_UP,
    Pace,
    run_stream,
    read_updates,
    stored_rows,
)
from cupel.warehouse import Staged, Warehouse
from cupel.warehouse.buckets import KeyedTable

SALES_FROM_FILES = "silver.streamed_sales"
REJECTED_SALES_LINES = "quarantine.streamed_lines"
SALES_FILE_REPORT = "control.streamed_files"
DISTINCT_LINES = "bronze.distinct_sales_lines"
STREAMED_FACT = "gold.streamed_fact_sales"
STREAMED_ORPHANS = "control.streamed_orphans"
DAILY_SALES = "gold.daily_sales"
DELIVERY_LEDGER = "control.order_deliveries"

_LINE_MEASURES = ("line_count", "quantity", "sales_amount")


def follow_sales_files(
    warehouse: Warehouse,
    inbox: str,
    pace: Pace = CATCH_UP,
    max_bad_lines: int = MAX_BAD_LINES,
) -> None:
    """Clean and append the valid lines of each incoming sales extract, and quarantine its bad lines.

    A multi-part extract directory is validated as a whole, in the micro-batch that picks up its first part file.
    """

    def stage_micro_batch(part_files_df: DataFrame, batch_id: str) -> list[Staged]:
        extract = split_rejects(
            warehouse.spark,
            get_files_starting_in_batch(part_files_df),
            BRONZE_SCHEMAS[SALES],
            max_bad_lines,
        )
        outputs = {
            SALES_FROM_FILES: clean_sales_lines(extract.rows),
            REJECTED_SALES_LINES: extract.rejects,
            SALES_FILE_REPORT: extract.files,
        }
        return _append(warehouse, outputs, batch_id)

    run_stream(
        warehouse,
        "sales_files",
        list_files(pace.reader(warehouse.spark), inbox),
        stage_micro_batch,
        pace,
    )


def follow_distinct_lines(
    warehouse: Warehouse,
    inbox: str,
    pace: Pace = CATCH_UP,
    state_partitions: int | None = None,
) -> None:
    """Deduplicate raw sales lines across micro-batches, appending only the first occurrence of each.

    ``dropDuplicates`` would send every duplicate of a line to one task, whereas an aggregation combines duplicates
    before the shuffle. A line is new if its min and max batch timestamps match, meaning only this batch contains it.

    Args:
        state_partitions: The number of state store partitions. Defaults to the session's shuffle partitions.
            Every micro-batch commits all of them, and Spark fixes the count when the query first starts.
    """
    spark = (
        with_shuffle_partitions(warehouse.spark, state_partitions)
        if state_partitions
        else warehouse.spark
    )
    lines_df = read_updates(spark, inbox, SALES_UPDATES, pace).withColumn(
        "batch_time", current_timestamp()
    )
    flagged_df = lines_df.groupBy(*SALES_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def stage_micro_batch(batch_df: DataFrame, batch_id: str) -> list[Staged]:
        return [
            warehouse.stage_batch(
                DISTINCT_LINES, batch_df.filter("is_new").drop("is_new"), batch_id
            )
        ]

    run_stream(
        warehouse,
        "distinct_lines",
        flagged_df,
        stage_micro_batch,
        pace,
        output_mode="update",
    )


def follow_fact_sales(
    warehouse: Warehouse, inbox: str, star: Star, pace: Pace = CATCH_UP
) -> None:
    """Join incoming sales lines to the dimensions, append the fact rows, and also write orphans to a separate table."""
    lookups = [
        dimension.lookup(star.dimension(dimension), [dimension.key])
        for dimension in DIMENSIONS
    ]
    natural_keys = {"sls_prd_key": "product_number", "sls_cust_id": "customer_id"}
    is_orphan = col("product_key").isNull() | col("customer_key").isNull()

    def stage_micro_batch(batch_df: DataFrame, batch_id: str) -> list[Staged]:
        enriched_df = store(
            lookup_attributes(batch_df, *lookups).withColumnsRenamed(
                SALES_COLUMN_MAP | natural_keys
            )
        )
        outputs = {
            STREAMED_FACT: enriched_df.select(
                *FACT_COLUMNS, RECEIVED_AT, is_orphan.alias("is_orphan")
            ),
            STREAMED_ORPHANS: enriched_df.filter(is_orphan),
        }
        return _append(warehouse, outputs, batch_id)

    cleaned_df = clean_sales_lines(
        read_updates(warehouse.spark, inbox, SALES_UPDATES, pace)
    )
    run_stream(warehouse, "fact_sales", cleaned_df, stage_micro_batch, pace)


def follow_daily_sales(warehouse: Warehouse, inbox: str, pace: Pace = CATCH_UP) -> None:
    """Incrementally maintain totals per order date, counting only the latest delivery of each order.

    A ledger table stores the daily sums of each order's latest delivery. For orders in a micro-batch, the previous
    contribution is retracted and the current one is added. Only their ledger buckets are read and rewritten.
    """

    def stage_micro_batch(batch_df: DataFrame, batch_id: str) -> list[Staged]:
        deliveries_df = batch_df.groupBy(
            "sls_ord_num", RECEIVED_AT, col("sls_order_dt").alias("order_date")
        ).agg(
            count("*").alias("line_count"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
        incoming_df = store(deliveries_df)
        ledger = KeyedTable(
            warehouse, DELIVERY_LEDGER, "sls_ord_num", incoming_df.schema
        )
        affected_buckets = ledger.buckets_of(incoming_df)
        order_keys_df = incoming_df.select("sls_ord_num").distinct()
        existing_df = ledger.rows(affected_buckets).join(
            order_keys_df, "sls_ord_num", "left_semi"
        )
        changelog_df = materialize_if_large(
            _build_signed_changelog(existing_df, incoming_df)
        )
        unchanged_df = ledger.rows(affected_buckets).join(
            order_keys_df, "sls_ord_num", "left_anti"
        )
        updated_ledger_df = unchanged_df.unionByName(
            changelog_df.filter(col("sign") > 0).drop("sign")
        )
        deltas_df = _compute_total_deltas(changelog_df)
        grouped_by_date = deltas_df.union(
            stored_rows(warehouse, DAILY_SALES, deltas_df)
        ).groupBy("order_date")
        totals_df = grouped_by_date.agg(
            *(F.sum(name).alias(name) for name in ("orders", *_LINE_MEASURES))
        ).filter("line_count > 0")
        writes = [
            partial(ledger.stage, updated_ledger_df, affected_buckets),
            partial(warehouse.stage, DAILY_SALES, totals_df),
        ]
        return run_concurrently(warehouse.spark, writes)

    lines_df = drop_null_keys(
        read_updates(warehouse.spark, inbox, SALES_UPDATES, pace), ["sls_ord_num"]
    )
    run_stream(
        warehouse, "daily_sales", clean_sales_lines(lines_df), stage_micro_batch, pace
    )


def _build_signed_changelog(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return each order's latest ledger rows before (``sign`` -1) and after (``sign`` 1) applying the incoming rows."""
    signed_df = existing_df.withColumn("sign", explode(lit([-1, 1]))).union(
        incoming_df.withColumn("sign", lit(1))
    )
    recency_window = Window.partitionBy("sign", "sls_ord_num").orderBy(
        desc(RECEIVED_AT)
    )
    return (
        signed_df.withColumn("rank", rank().over(recency_window))
        .filter(col("rank") == 1)
        .drop("rank")
    )


def _compute_total_deltas(changelog_df: DataFrame) -> DataFrame:
    deltas_df = changelog_df.groupBy("order_date", "sign").agg(
        (col("sign") * count_distinct("sls_ord_num")).alias("orders"),
        *((col("sign") * F.sum(name)).alias(name) for name in _LINE_MEASURES),
    )
    return deltas_df.drop("sign")


def _append(
    warehouse: Warehouse, outputs: dict[str, DataFrame], batch_id: str
) -> list[Staged]:
    writes = [
        partial(warehouse.stage_batch, table, df, batch_id)
        for table, df in outputs.items()
    ]
    return run_concurrently(warehouse.spark, writes)
