"""Exact ranks and quantiles computed from value counts, so that no task has to hold all the values of a group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    posexplode,
    when,
)

from cupel.functions import divide_whole
from cupel.operators.numbering import add_running_totals
from cupel.operators.sequences import add_running_total_by_key
from cupel.operators.skew import find_hot_keys, skewed_join
from cupel.scratch import materialize_if_large


def exact_medians(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of the non-null values per non-null key, averaging the middle two for an even count."""
    counts = materialize_if_large(
        df.filter(col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(count("*").alias("_rows"))
    )
    cumulative = add_running_total_by_key(
        counts, key, [value_col], col("_rows"), "_through"
    )
    group_sizes = counts.groupBy(key).agg(F.sum("_rows").alias("_size"))
    with_size = skewed_join(
        cumulative, group_sizes, key, left_hot=find_hot_keys(counts, key)
    )
    is_middle_value = col("_size").between(
        2 * (col("_through") - col("_rows")), 2 * col("_through")
    )
    return (
        with_size.filter(is_middle_value)
        .groupBy(key)
        .agg(avg(value_col).alias(output_col))
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater non-null value. The input is read twice."""
    counts = df.groupBy(value_col).agg(count("*").alias("_rows"))
    cumulative = add_running_totals(
        counts, [desc(value_col)], {"_through": col("_rows")}
    )
    ranks = cumulative.select(
        value_col, (col("_through") - col("_rows") + 1).alias(output_col)
    )
    return skewed_join(df, ranks, value_col, "left").select(*df.columns, output_col)


def add_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each non-null integer measure from 1 to ``levels`` by the fraction of rows with a lower value.

    Ties get the same score. Only the minimum value of each score is collected to the driver. The input is read
    three times.
    """
    row_count = df.count()
    values = df.select(posexplode(array(*measures.values())).alias("measure", "value"))
    counts = values.groupBy("measure", "value").count()
    cumulative = add_running_totals(
        counts, ["measure", "value"], {"through": col("count")}
    )
    rows_below = (
        col("through") - col("count") - col("measure").cast("bigint") * row_count
    )
    score = divide_whole(rows_below * levels, max(row_count, 1)) + 1
    thresholds = sorted(
        cumulative.groupBy("measure", score).agg(F.min("value")).collect(), reverse=True
    )

    def score_measure(measure_index: int, value: Column) -> Column:
        cases = (
            when(value >= threshold, level)
            for i, level, threshold in thresholds
            if i == measure_index
        )
        return coalesce(*cases, lit(1))

    return df.withColumns(
        {
            name: score_measure(index, value)
            for index, (name, value) in enumerate(measures.items())
        }
    )
