"""DataFrame size estimates based on query plan statistics, available without running the query.

``spark.sql.autoBroadcastJoinThreshold`` is used as the limit on how much data a single task can handle.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from cupel.session import get_shuffle_partitions, tuned

# Input size a task can sort without spilling, given that rows take about 15 times their on-disk size in memory.
SORTABLE_BYTES = 24 * 1024 * 1024
# Input size per task for distinct counts, which expand each row into several entries.
COUNTABLE_BYTES = 4 * 1024 * 1024
# Approximate ratio of shuffle size to on-disk size.
_SHUFFLE_EXPANSION_FACTOR = 4
_MAX_TASKS = 100_000


def _threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the plan's sources. A source of unknown size is treated as very large."""
    return _leaf_bytes(df._jdf.queryExecution().analyzed())


def _leaf_bytes(plan: JavaObject) -> int:
    leaves = plan.collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to scan the plan's input at the maximum partition size."""
    return -(
        -estimate_source_bytes(df) // df.sparkSession._jconf.filesMaxPartitionBytes()
    )


def estimate_sort_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort the plan's input in memory."""
    return -(-estimate_source_bytes(df) // SORTABLE_BYTES)


@contextmanager
def small_scans(df: DataFrame) -> Iterator[None]:
    """Temporarily limit file scan partitions to a size that a task can sort in memory."""
    spark = df.sparkSession
    sql_conf = df.sparkSession._jconf
    with (
        tuned(
            spark,
            "spark.sql.files.maxPartitionBytes",
            min(SORTABLE_BYTES, sql_conf.filesMaxPartitionBytes()),
        ),
        # Pack small files into the same task, or each write would split them into even smaller files.
        tuned(
            spark,
            "spark.sql.files.openCostInBytes",
            min(SORTABLE_BYTES // 100, sql_conf.filesOpenCostInBytes()),
        ),
    ):
        yield


def estimate_distinct_count_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed for a distinct count over the plan's input.

    Falls back to the session's number of shuffle partitions if the input size is unknown or very large.
    """
    # Use the optimized plan, because a view's CTEs have no size statistics before optimization.
    num_tasks = -(
        -_leaf_bytes(df._jdf.queryExecution().optimizedPlan()) // COUNTABLE_BYTES
    )
    return (
        num_tasks
        if num_tasks <= _MAX_TASKS
        else get_shuffle_partitions(df.sparkSession)
    )


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes, so that the task count scales with the plan's input.

    This also applies to shuffles inside a view, and lowers the threshold for splitting skewed join partitions.
    """
    spark = df.sparkSession
    initial_num_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = max(
        estimate_distinct_count_tasks(df),
        int(spark.conf.get(initial_num_key, None) or get_shuffle_partitions(spark)),
    )
    with small_scans(df), tuned(
        spark, initial_num_key, num_partitions
    ), ExitStack() as stack:
        for name in (
            "advisoryPartitionSizeInBytes",
            "skewJoin.skewedPartitionThresholdInBytes",
        ):
            key = f"spark.sql.adaptive.{name}"
            current_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                    spark.conf.get(key)
                )
            )
            stack.enter_context(
                tuned(
                    spark,
                    key,
                    min(current_bytes, _SHUFFLE_EXPANSION_FACTOR * COUNTABLE_BYTES),
                )
            )
        yield


def fits_single_task(df: DataFrame) -> bool:
    """Return whether the plan's entire input fits in a single task."""
    return estimate_source_bytes(df) <= _threshold(df)


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast the DataFrame as the lookup side of a join."""
    return _estimated_bytes(df) <= _threshold(df)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of the DataFrame fits in memory, assuming no key skew."""
    return _estimated_bytes(df) <= _threshold(df) * get_shuffle_partitions(
        df.sparkSession
    )
