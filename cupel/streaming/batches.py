"""Run streaming queries with exactly-once writes to the warehouse.

Spark may replay a micro-batch after a restart. To keep writes idempotent, the last batch id is committed together
with the tables that the batch changed, and batches that are already committed are skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cupel.operators.literals import create_literal_df
from cupel.schemas import UPDATE_SCHEMAS
from cupel.scratch import scratch_scope
from cupel.warehouse import Staged, Warehouse

# Takes a micro-batch and its unique label, and stages the resulting table changes.
BatchWriter = Callable[[DataFrame, str], Sequence[Staged]]

FOLD_AT = 16


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        every: A trigger interval such as ``"1 minute"``, to run until stopped. By default the stream processes
            the available files and returns; the next run resumes from the checkpoint.
        files_per_batch: Maximum number of files per micro-batch; remaining files go into later batches.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with recursive file lookup and the configured rate limit."""
        # By default Spark ignores files modified more than a week before the newest file it has seen.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


CATCH_UP = Pace()


def read_updates(spark: SparkSession, inbox: str, feed: str, pace: Pace) -> DataFrame:
    """Read an update feed's Parquet files as a stream, with the feed's declared schema."""
    return pace.reader(spark).schema(UPDATE_SCHEMAS[feed]).parquet(inbox)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    stage_batch: BatchWriter,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Commit the changes from ``stage_batch`` for each micro-batch, resuming stream ``name`` from its checkpoint."""
    metadata_key = f"stream.{name}"
    if warehouse.note(metadata_key) is None:
        warehouse.publish(
            notes={metadata_key: {"id": f"{name}-{uuid4().hex[:8]}", "last_batch": -1}}
        )
    stream_id = warehouse.note(metadata_key)["id"]

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            staged_writes = stage_batch(batch_df, f"{stream_id}-{batch_id}")
        warehouse.publish(
            *staged_writes,
            notes={metadata_key: {"id": stream_id, "last_batch": batch_id}},
        )
        for staged_write in staged_writes:
            _compact_batches(warehouse, staged_write.table, stream_id)

    def commit_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.note(metadata_key)["last_batch"]:
            commit_batch(batch_df, batch_id)
        else:
            # A replayed batch must still be computed for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch_if_new)
        .outputMode(output_mode)
        .queryName(stream_id)
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{stream_id}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if warehouse.note(metadata_key)["last_batch"] < 0:
        # No data has arrived yet. Commit an empty batch so that the output tables exist for readers.
        commit_batch(create_literal_df(warehouse.spark, [], stream_df.schema), -1)


def _compact_batches(warehouse: Warehouse, table: str, stream_id: str) -> None:
    """Run tiered compaction on a stream's batch partitions, merging a tier once it has ``FOLD_AT`` partitions.

    The table's partition count and the number of rewrites per row grow only logarithmically with the batch count.
    """
    tier_prefix = stream_id
    while True:
        labels = [
            label
            for label in warehouse.version(table).partitions
            if label.startswith(f"{tier_prefix}-")
        ]
        if len(labels) < FOLD_AT:
            return
        tier_prefix += ".fold"
        warehouse.compact(table, labels, into=f"{tier_prefix}-{uuid4().hex[:8]}")


def stored_rows(warehouse: Warehouse, table: str, template_df: DataFrame) -> DataFrame:
    """Read the columns of ``template_df`` from a table, or return an empty DataFrame if it does not exist yet."""
    if warehouse.has(table):
        return warehouse.read(table).select(*template_df.columns)
    return create_literal_df(warehouse.spark, [], template_df.schema)
