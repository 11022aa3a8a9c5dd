"""Validate update feeds and quarantine rows that cannot be merged."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cupel.operators.conform import cast_to_schema, first_oversized_column
from cupel.schemas import (
    CUSTOMER_UPDATES,
    PRODUCT_UPDATES,
    RECEIVED_AT,
    SALES_UPDATES,
    TIMESTAMP,
    UPDATE_SCHEMAS,
)
from cupel.session import run_concurrently
from cupel.warehouse import Staged, Warehouse

UPDATE_KEYS = {
    CUSTOMER_UPDATES: "cst_id",
    PRODUCT_UPDATES: "prd_id",
    SALES_UPDATES: "sls_ord_num",
}


@dataclass(frozen=True)
class ValidatedUpdates:
    """An update feed's accepted and rejected rows. ``rejected`` has a ``reason`` and the invalid ``column_name``."""

    feed: str
    accepted: DataFrame
    rejected: DataFrame

    def stage_with(
        self, warehouse: Warehouse, batch: str, *writes: Callable[[], Staged]
    ) -> list[Staged]:
        """Run ``writes`` concurrently with the bronze and quarantine writes. Results of ``writes`` come first."""
        dfs_by_layer = {"bronze": self.accepted, "quarantine": self.rejected}
        batch_writes = [
            partial(warehouse.stage_batch, f"{layer}.{self.feed}", df, batch)
            for layer, df in dfs_by_layer.items()
        ]
        return run_concurrently(warehouse.spark, [*writes, *batch_writes])


def validate_updates(updates_df: DataFrame, feed: str) -> ValidatedUpdates:
    """Reject rows with a null key, and customer or product rows with strings that exceed the column length.

    Sales lines are not rejected for length, since that would leave their orders incomplete.
    """
    key = UPDATE_KEYS[feed]
    schema = UPDATE_SCHEMAS[feed]
    invalid_column = when(col(key).isNull(), key)
    if feed != SALES_UPDATES:
        invalid_column = invalid_column.otherwise(first_oversized_column(schema))
    typed_df = cast_to_schema(updates_df, schema)
    reason = when(col(key).isNull(), "null_key").otherwise("too_long")
    rejected_df = typed_df.filter(invalid_column.isNotNull()).withColumns(
        {"reason": reason, "column_name": invalid_column}
    )
    return ValidatedUpdates(feed, typed_df.filter(invalid_column.isNull()), rejected_df)


def with_arrival_time(df: DataFrame) -> DataFrame:
    """Add a null ``received_at`` column if it is missing, as it is right after a full load."""
    return (
        df
        if RECEIVED_AT in df.columns
        else df.withColumn(RECEIVED_AT, lit(None).cast(TIMESTAMP))
    )
