"""Operators for versioned records: deduplication, validity period repair and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from cupel.operators.sequences import with_lead_columns


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the first row per key by ``order_by`` descending (nulls last), then ``tiebreak`` ascending.

    ``order_by`` must name date, timestamp or numeric columns. Remaining ties are broken by the other columns in
    ascending order, so the result is deterministic. This uses an aggregation rather than a window: each task
    pre-aggregates hot keys before the shuffle, and Spark skips the ranking altogether if only the keys are read.
    """
    value_cols = list(
        dict.fromkeys(name for name in (*tiebreak, *df.columns) if name not in keys)
    )
    sort_keys = (
        expr
        for name in order_by
        for expr in (col(name).isNull(), _reverse_sort_key(df.schema[name]))
    )
    latest = df.groupBy(*keys).agg(
        F.min(struct(struct(*sort_keys).alias("_age"), *value_cols)).alias("_row")
    )
    return latest.select(
        *(
            name if name in keys else col("_row")[name].alias(name)
            for name in df.columns
        )
    )


def _reverse_sort_key(field: StructField) -> Column:
    """Invert a column's sort order by subtracting it from a fixed origin."""
    origin = 0 if isinstance(field.dataType, NumericType) else "1970-01-01"
    return lit(origin).cast(field.dataType) - col(field.name)


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the versions with a null end date. A version with a future end date counts as closed."""
    return df.filter(col(end_col).isNull())


def repair_end_dates(
    df: DataFrame,
    key: Column,
    start_col: str,
    end_col: str,
    tiebreak: Sequence[Column | str] = (),
) -> DataFrame:
    """Replace an end date that precedes its start date with the day before the next version starts.

    If there is no next version, the end date becomes null. Other end dates are kept, so gaps and overlaps are
    preserved. The comparison of start and end includes the time of day; the output end column is a date.
    """
    versions = with_lead_columns(
        df.withColumn("_history", key),
        "_history",
        [start_col, *tiebreak],
        {"_next": start_col},
    )
    day_before_next = date_sub(col("_next").cast("date"), 1)
    repaired_end = when(col(end_col) < col(start_col), day_before_next).otherwise(
        col(end_col).cast("date")
    )
    return versions.withColumn(end_col, repaired_end).drop("_history", "_next")


def build_scd2_versions(
    df: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from dated records, starting a new version whenever a tracked column changes.

    The input must have one record per key and day, so the date range bounds the size of each window partition.
    The result has the key, ``version_no``, the tracked columns, ``valid_from`` and the inclusive ``valid_to``.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*tracked_cols)
    changes = df.withColumn(
        "_opens", ~state.eqNullSafe(lag(state).over(window))
    ).filter("_opens")
    return changes.select(
        key,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        col(date_col).alias("valid_from"),
        date_sub(lead(date_col).over(window), 1).alias("valid_to"),
    )
