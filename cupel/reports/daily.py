"""Daily running balances over a reporting period.

A value that spans multiple days is encoded as one increment and one decrement, to avoid exploding rows per day.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from cupel.functions import total
from cupel.operators.literals import build_calendar


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date


class MeasureDelta(NamedTuple):
    """Per-measure increments (``steps``) that take effect on ``day``. Deltas with a null day are ignored."""

    day: Column
    steps: Sequence[Column | int]


def compute_daily_balances(
    df: DataFrame,
    deltas: Sequence[MeasureDelta],
    measures: Sequence[str],
    period: Period,
) -> DataFrame:
    """Compute each measure's running balance per ``report_date`` by applying ``deltas`` for every input row."""

    def to_struct(delta: MeasureDelta) -> Column:
        steps = (
            lit(step).cast("bigint").alias(name)
            for name, step in zip(measures, delta.steps, strict=True)
        )
        return struct(delta.day.alias("day"), *steps)

    delta_rows = df.select(inline(array(*map(to_struct, deltas)))).filter(
        col("day") <= lit(period.last)
    )
    clamped = delta_rows.withColumn("report_date", greatest("day", lit(period.first)))
    all_dates = clamped.unionByName(
        build_calendar(df.sparkSession, *period, "report_date"),
        allowMissingColumns=True,
    )
    daily_deltas = all_dates.groupBy("report_date").agg(
        *(total(name).alias(name) for name in measures)
    )
    # An unpartitioned window is safe here: there is only one row per day of the period.
    cumulative_window = Window.orderBy("report_date")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )
