"""Global row numbers and running totals without a single-partition sort.

The table is range-partitioned by its sort order. Each partition is aggregated independently, and only one
total per partition is needed to compute the offsets of the partitions that follow.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cupel.functions import total
from cupel.scratch import store

_RANGE_ID = "_range"
_POSITION_IN_RANGE = "_place"


def assign_surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], key_col: str, start: int = 1
) -> DataFrame:
    """Prepend a surrogate key column ``key_col`` that numbers the rows consecutively in the given order.

    The sorted rows are materialized, so the keys are stable across downstream reads and task retries.
    """
    sorted_df = _materialize_sorted_ranges(df, order_by)
    range_stats = sorted_df.groupBy(_RANGE_ID).agg(
        F.min(_POSITION_IN_RANGE), count("*")
    )
    offsets, next_key = {}, start
    for range_id, first_position, row_count in sorted(range_stats.collect()):
        offsets[range_id] = next_key - first_position
        next_key += row_count
    return sorted_df.select(
        (col(_POSITION_IN_RANGE) + _lookup_by_range(offsets)).alias(key_col),
        *df.columns,
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each integer expression in ``measures``."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    totals_df = sorted_df.groupBy(_RANGE_ID).agg(
        *(total(value).alias(name) for name, value in measures.items())
    )
    range_totals = sorted(totals_df.collect())
    window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(_POSITION_IN_RANGE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        offsets, cumulative = {}, 0
        for row in range_totals:
            offsets[row[_RANGE_ID]] = cumulative
            cumulative += row[name]
        return F.sum(coalesce(measures[name], lit(0))).over(window) + _lookup_by_range(
            offsets
        )

    return sorted_df.withColumns(
        {name: build_running_total(name) for name in measures}
    ).drop(_RANGE_ID, _POSITION_IN_RANGE)


def _materialize_sorted_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize rows with their range id (one per shuffle partition) and position within the range."""
    # Using the input partition id as the last range key lets many rows with equal sort keys span several ranges.
    partitioned = df.withColumn(_RANGE_ID, spark_partition_id()).repartitionByRange(
        *order_by, _RANGE_ID
    )
    position_cols = {
        _RANGE_ID: spark_partition_id(),
        _POSITION_IN_RANGE: monotonically_increasing_id(),
    }
    return store(partitioned.sortWithinPartitions(*order_by).withColumns(position_cols))


def _lookup_by_range(values: Mapping[int, int]) -> Column:
    """Look up each row's value by range id. The mapping is embedded in the query plan as a single literal."""
    dense = [values.get(range_id, 0) for range_id in range(max(values, default=0) + 1)]
    return from_json(lit(json.dumps(dense)), "array<bigint>")[col(_RANGE_ID)]


def surrogate_key_sql(query: str, order_by: Sequence[str], key_col: str) -> str:
    """Build the Spark SQL equivalent of ``assign_surrogate_key`` for views, which cannot materialize rows.

    The last row of each range holds that range's row count and is duplicated as a summary row (``is_courier``).
    A cumulative sum over the summary rows gives each range's offset, which is then applied to the whole range.
    The query is read once, so it does not matter that Spark picks different range boundaries on every read.
    """
    sort_cols = ", ".join(order_by)
    # The lower 33 bits of this id are the row index within the partition.
    row_index = f"monotonically_increasing_id() % {2**33}"
    return f"""
        WITH ranged AS (
            SELECT /*+ REPARTITION_BY_RANGE({sort_cols}, origin) */ *, spark_partition_id() AS origin FROM ({query})
        ), placed AS (
            SELECT *, spark_partition_id() AS range_no, {row_index} + 1 AS place
            FROM (SELECT * FROM ranged SORT BY {sort_cols})
        ), marked AS (
            SELECT *, {row_index} = 0 AS is_last FROM (SELECT * FROM placed SORT BY place DESC)
        ), met AS (
            SELECT *, -place + sum(if(is_courier, place, NULL)) OVER meeting AS earlier_rows
            FROM marked LATERAL VIEW explode(if(is_last, array(false, true), array(false))) AS is_courier
            WINDOW meeting AS (PARTITION BY if(is_courier, -1, range_no) ORDER BY range_no ROWS UNBOUNDED PRECEDING)
        ), numbered AS (
            SELECT place + max(earlier_rows) OVER (PARTITION BY range_no) AS {key_col}, * FROM met
        )
        SELECT * EXCEPT (origin, range_no, place, is_last, is_courier, earlier_rows) FROM numbered WHERE NOT is_courier
    """
