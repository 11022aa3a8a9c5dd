"""Tests for operators that must spread hot keys across tasks: results against brute force, and partition balance."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
)

from cupel.operators.numbering import (
    assign_surrogate_key,
    add_running_totals,
    surrogate_key_sql,
)
from cupel.operators.quantiles import (
    exact_medians,
    add_quantile_scores,
    rank_descending,
)
from cupel.operators.sequences import add_running_total_by_key, with_lead_columns
from cupel.operators.skew import (
    find_hot_keys,
    find_hot_keys_per_column,
    replicate_rows,
    skewed_join,
)
from tests.support import assert_rows, configured, create_df, max_partition_fraction

# A third of the rows have key 7 and a sixth have a null key. IDs are unique, and values repeat.
_random = random.Random(7)
ROWS = [
    (
        _random.choice([7, 7, None, *_random.sample(range(100, 200), 3)]),
        row_id,
        _random.randint(-5, 20),
    )
    for row_id in _random.sample(range(3000), 3000)
]
ROWS_SORTED_BY_ID = sorted(ROWS, key=lambda row: row[1])


@pytest.fixture
def rows(at_scale):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with configured(at_scale, settings):
        yield create_df(
            at_scale, ROWS, "key bigint, id bigint, value bigint"
        ).repartition(32, "id")


def group_rows_by_key() -> dict:
    grouped = defaultdict(list)
    for row in ROWS_SORTED_BY_ID:
        grouped[row[0]].append(row)
    return grouped


def test_finds_hot_keys_only_in_large_skewed_input(spark, rows):
    assert find_hot_keys(rows, "key") == [7, None]
    assert find_hot_keys(rows, "id") == []
    assert find_hot_keys(create_df(spark, ROWS, rows.schema), "key") == []


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(at_scale):
    id_col = col("id")
    df = at_scale.range(100_000, numPartitions=2).select(
        greatest(id_col, lit(49)).alias("key"), id_col
    )
    with configured(at_scale, {"spark.sql.shuffle.partitions": "8000"}):
        assert find_hot_keys_per_column(df, ["key", "id"]) == [[49], []]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_plain_join(rows, how):
    lookup_rows = [
        (7, "a"),
        (7, "b"),
        (None, "c"),
        *((key, "d") for key in range(100, 150)),
    ]
    lookup_df = create_df(rows.sparkSession, lookup_rows, "key bigint, label string")
    assert_rows(
        skewed_join(rows, lookup_df, "key", how),
        rows.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_handles_right_side_hot_keys(rows, how):
    master_df = create_df(rows.sparkSession, zip([7, 7, 8, 100, None]), "key bigint")
    joined_df = skewed_join(
        master_df, rows, "key", how, left_hot=[], right_hot=[7, None]
    )
    assert_rows(joined_df, master_df.join(rows, "key", how).collect())


def test_skewed_join_spreads_hot_key_across_partitions(rows):
    lookup_df = rows.select("key").distinct().withColumn("label", lit("x"))
    with configured(rows.sparkSession, {"spark.sql.shuffle.partitions": "32"}):
        assert max_partition_fraction(rows.join(lookup_df, "key", "left")) > 0.3
        assert (
            max_partition_fraction(skewed_join(rows, lookup_df, "key", "left")) < 0.12
        )


def test_surrogate_keys_are_consecutive_and_follow_sort_order(rows):
    sorted_rows = sorted(
        ROWS_SORTED_BY_ID, key=lambda row: (row[0] is not None, row[0])
    )
    keyed_df = assign_surrogate_key(rows, ["key", "id"], "row", start=5)
    assert_rows(
        keyed_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, start=5)],
    )


def test_identical_rows_are_numbered_by_multiple_tasks(rows):
    keyed_df = assign_surrogate_key(
        rows.select((col("id") * 0).alias("same")), ["same"], "row"
    )
    assert_rows(keyed_df, [(i + 1, 0) for i in range(len(ROWS))])
    assert len(keyed_df.inputFiles()) >= 4


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_surrogate_key_sql_assigns_consecutive_keys_in_sort_order(rows, ranges):
    rows.createOrReplaceTempView("rows_to_number")
    rows.sparkSession.conf.set("spark.sql.shuffle.partitions", ranges)
    keyed_df = rows.sparkSession.sql(
        surrogate_key_sql("SELECT * FROM rows_to_number", ["id"], "row_no")
    )
    expected = [
        (row_number, *row) for row_number, row in enumerate(ROWS_SORTED_BY_ID, start=1)
    ]
    assert_rows(keyed_df, expected)
    # Downstream filters, limits and aggregations must not be pushed down below the row numbering.
    assert_rows(
        keyed_df.filter("key = 7").select("row_no"),
        [row[:1] for row in expected if row[1] == 7],
    )
    assert_rows(keyed_df.orderBy(desc("id")).limit(2), expected[-2:])
    assert_rows(
        keyed_df.agg(count_if(col("row_no") == col("id") + 1)), [(keyed_df.count(),)]
    )


def with_running_sum(group: list) -> list:
    return [
        (*row, total)
        for row, total in zip(group, accumulate(row[2] for row in group), strict=True)
    ]


def test_global_and_per_key_running_totals(rows):
    assert_rows(
        add_running_totals(rows, ["id"], {"through": col("value")}),
        with_running_sum(ROWS_SORTED_BY_ID),
    )
    per_key_df = add_running_total_by_key(rows, "key", ["id"], col("value"), "through")
    assert_rows(
        per_key_df,
        [
            row
            for group in group_rows_by_key().values()
            for row in with_running_sum(group)
        ],
    )


def test_lead_columns_do_not_cross_group_boundaries(rows):
    expected = [
        (*row, next_row[1])
        for group in group_rows_by_key().values()
        for row, next_row in zip(group, [*group[1:], (None, None)], strict=True)
    ]
    assert_rows(with_lead_columns(rows, "key", ["id"], {"next_id": "id"}), expected)


def test_medians_are_exact(rows):
    medians = {
        key: float(statistics.median(row[2] for row in group))
        for key, group in group_rows_by_key().items()
        if key
    }
    assert_rows(exact_medians(rows, "key", "value", "median"), medians.items())


def test_ties_get_same_rank_and_quantile_score(rows):
    values = [row[2] for row in ROWS]
    num_higher = {
        value: sum(other > value for other in values) for value in set(values)
    }
    num_lower = {value: sum(other < value for other in values) for value in set(values)}
    assert_rows(
        rank_descending(rows, "value", "rank"),
        [(*row, 1 + num_higher[row[2]]) for row in ROWS],
    )
    scores_df = add_quantile_scores(
        rows, {"high": col("value"), "low": -col("value")}, levels=5
    )
    assert_rows(
        scores_df,
        [
            (
                *row,
                *(
                    1 + 5 * counts[row[2]] // len(ROWS)
                    for counts in (num_lower, num_higher)
                ),
            )
            for row in ROWS
        ],
    )


def test_replicate_rows_numbers_copies_across_chunks(either):
    replicated_df = replicate_rows(
        create_df(
            either, [("a", 0), ("b", 1), ("c", 250_001)], "name string, times bigint"
        ),
        "times",
    )
    summary_df = replicated_df.groupBy("name").agg(
        count("*"), count_distinct("times"), F.max("times")
    )
    assert_rows(summary_df, [("b", 1, 1, 1), ("c", 250_001, 250_001, 250_001)])
