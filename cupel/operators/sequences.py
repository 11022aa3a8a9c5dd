"""Skew-aware window functions.

Regular keys use a Spark window. A window would sort all the rows of a hot key in one task, so hot keys use a
distributed sort instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lead, lit, min_by

from cupel.operators.numbering import assign_surrogate_key, add_running_totals
from cupel.operators.skew import find_hot_keys, isin_null_safe


def _split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows. The latter is ``None`` if there are no hot keys."""
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df, None
    is_hot = isin_null_safe(col(key), hot_keys)
    return df.filter(~is_hot), df.filter(is_hot)


def with_lead_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``lead`` columns from the next row of the same group; they are null in a group's last row.

    Args:
        key: The grouping column. Nulls form one group.
        columns: Maps each output column to its source column.
    """
    regular_df, hot_df = _split_by_hot_keys(df, key)
    window = Window.partitionBy(key).orderBy(*order_by)
    result = regular_df.withColumns(
        {name: lead(source).over(window) for name, source in columns.items()}
    )
    if hot_df is None:
        return result

    numbered = assign_surrogate_key(hot_df, [key, *order_by], "_row")
    next_rows = numbered.select(
        (col("_row") - 1).alias("_row_before"),
        col(key).alias("_next_key"),
        *(col(source).alias(name) for name, source in columns.items()),
    )
    is_next = (col("_row") == col("_row_before")) & col(key).eqNullSafe(
        col("_next_key")
    )
    return result.unionByName(
        numbered.join(next_rows, is_next, "left").select(*result.columns)
    )


def add_running_total_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the per-key cumulative sum of a non-null integer ``value``, including the current row."""
    regular_df, hot_df = _split_by_hot_keys(df, key)
    window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = regular_df.withColumn(output_col, F.sum(value).over(window))
    if hot_df is None:
        return result

    global_totals = add_running_totals(
        hot_df, [key, *order_by], {"_row": lit(1), output_col: value}
    )
    # Safe to broadcast: there is one row per hot key, and hot keys are few by definition.
    offsets = global_totals.groupBy(col(key).alias("_key")).agg(
        min_by(col(output_col) - value, "_row").alias("_base")
    )
    joined = global_totals.join(broadcast(offsets), col(key).eqNullSafe(col("_key")))
    return result.unionByName(
        joined.withColumn(output_col, col(output_col) - col("_base")).select(
            *result.columns
        )
    )
