"""Hash-partitioned tables for upserts by key, so that a small batch reads and rewrites only the affected buckets.

Each table is partitioned by a hash of its key into buckets of about ``spark.sql.files.maxPartitionBytes``. A full
rewrite is needed only when the table outgrows its buckets, at which point the bucket count is quadrupled. The count is
encoded in the partition column name. A table that fits in one bucket is not partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cupel.operators.literals import create_literal_df
from cupel.sizes import estimate_scan_tasks
from cupel.warehouse.tables import Staged, Warehouse

_BUCKET_PREFIX = "bucket_of_"


class KeyedTable:
    """A snapshot of a hash-partitioned warehouse table. It is empty if the table has not been published yet."""

    def __init__(
        self, warehouse: Warehouse, table: str, key: str, schema: StructType
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._key = key
        # Higher compression would put more rows in each bucket, increasing the rows rewritten by every batch.
        warehouse.pack_lightly(table)
        exists = warehouse.has(table)
        self._stored = (
            warehouse.read(table, measured=True)
            if exists
            else create_literal_df(warehouse.spark, [], schema)
        )
        partition_column = warehouse.version(table).partition_by if exists else None
        self._buckets = (
            int(partition_column.removeprefix(_BUCKET_PREFIX))
            if partition_column and partition_column.startswith(_BUCKET_PREFIX)
            else 1
        )
        self._layout = [partition_column] if partition_column else []
        self._next_buckets, num_scan_tasks = self._buckets, estimate_scan_tasks(
            self._stored
        )
        while num_scan_tasks > self._next_buckets:
            self._next_buckets *= 4

    def buckets_of(self, keys_df: DataFrame) -> list[int] | None:
        """Return the buckets to rewrite when updating these keys, or None if the whole table must be rewritten."""
        if self._buckets == 1 or self._next_buckets != self._buckets:
            return None
        return [
            bucket
            for (bucket,) in keys_df.select(self._bucket(self._buckets))
            .distinct()
            .collect()
        ]

    def rows(self, buckets: list[int] | None) -> DataFrame:
        """Return the stored rows in the given buckets, or all rows if ``buckets`` is None."""
        selected_df = (
            self._stored
            if buckets is None
            else self._stored.filter(col(*self._layout).isin(buckets))
        )
        return selected_df.drop(*self._layout)

    def stage(self, df: DataFrame, buckets: list[int] | None) -> Staged:
        """Stage an overwrite of the given buckets, or of the whole table if ``buckets`` is None."""
        if self._next_buckets == 1:
            return self._warehouse.stage(self._table, df)
        partition_column = f"{_BUCKET_PREFIX}{self._next_buckets}"
        bucketed_df = df.withColumn(
            partition_column, self._bucket(self._next_buckets)
        ).hint("rebalance", partition_column)
        if buckets is None:
            return self._warehouse.stage(self._table, bucketed_df, partition_column)
        return self._warehouse.stage_partitions(
            self._table, bucketed_df, partition_column, buckets
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self._key), lit(num_buckets)).cast("int")
