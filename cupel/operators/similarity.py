"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison in each group.

Each string gets one blocking key per character and per insertion point, formed by masking that position. Two
distinct strings share a blocking key exactly when they are one edit apart, so the join produces only matches,
regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from cupel.operators.skew import find_hot_keys, skewed_join
from cupel.scratch import materialize_if_large


def find_pairs_within_one_edit(
    df: DataFrame, id_col: str, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Find pairs of rows that match on ``group_cols`` and are within Levenshtein distance 1 on ``text_col``.

    Ids must be unique; rows with a null in any of these columns match nothing. The result has ``id_a`` (the smaller
    id), ``id_b``, the ``group_cols`` and ``edits``, which is 0 or 1. The input is read several times.
    """
    text_and_id = (col(text_col).alias("_text"), col(id_col).alias("_id"))
    records = df.select(
        xxhash64(*group_cols).alias("_group"), *group_cols, *text_and_id
    )
    hot_keys = find_hot_keys(records, "_group")
    multi_row_groups = records.groupBy("_group").count().filter(col("count") > 1)
    records = materialize_if_large(
        skewed_join(records, multi_row_groups, "_group", "left_semi", left_hot=hot_keys)
    )

    text_counts = records.groupBy("_group", "_text").count()
    # Force a sort-merge join: Spark's size estimate ignores the explode into blocking keys and could pick a broadcast.
    blocked = _with_blocking_keys(text_counts.select("_group", "_text")).hint("merge")
    fuzzy_matches = blocked.join(
        blocked.withColumnRenamed("_text", "_other_text"), ["_pattern", "_group"]
    ).filter(
        (col("_text") < col("_other_text")) & (levenshtein("_text", "_other_text") == 1)
    )
    exact_matches = text_counts.filter(col("count") > 1).select(
        "_group", "_text", "_text"
    )
    text_pairs = (
        fuzzy_matches.select("_group", "_text", "_other_text")
        .union(exact_matches)
        .distinct()
    )

    right_df = records.withColumnsRenamed({"_text": "_other_text", "_id": "_other_id"})
    left_df = skewed_join(records, text_pairs, ["_group", "_text"], left_hot=hot_keys)
    pairs = skewed_join(
        left_df,
        right_df,
        ["_group", *group_cols, "_other_text"],
        left_hot=[],
        right_hot=hot_keys,
    )
    edits = (col("_text") != col("_other_text")).cast("int")
    ids = (
        least("_id", "_other_id").alias("id_a"),
        greatest("_id", "_other_id").alias("id_b"),
    )
    return pairs.filter((edits == 1) | (col("_id") < col("_other_id"))).select(
        *ids, *group_cols, edits.alias("edits")
    )


def _with_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each string into hashed blocking keys (``_pattern``). Collisions are safe: pairs are verified later."""
    # Even positions are insertion points; odd positions are characters.
    positions = df.withColumn("_place", explode(sequence(lit(0), 2 * length("_text"))))
    prefix = left("_text", shiftright("_place", 1))
    suffix = substr("_text", shiftright(col("_place") + 1, 1) + 1)
    return positions.select(
        *df.columns, xxhash64("_group", prefix, suffix).alias("_pattern")
    )
