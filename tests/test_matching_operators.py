"""Tests for as-of joins, fuzzy matching, connected components and frequent itemsets, checked against brute force."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from cupel.operators.components import connected_components
from cupel.operators.itemsets import Baskets
from cupel.operators.similarity import find_pairs_within_one_edit
from cupel.operators.temporal import as_of_join
from tests.support import assert_rows, create_df


def test_as_of_join_selects_latest_version_valid_on_event_date(either):
    rng = random.Random(1)

    def random_date() -> date | None:
        return (
            None
            if rng.random() < 0.05
            else date(2015, 1, 1) + timedelta(100 * rng.randrange(40))
        )

    def random_key() -> str | None:
        return rng.choice(["hot", "hot", None, *"abcd"])

    versions = [
        (random_key(), random_date(), random_date(), version_id)
        for version_id in range(200)
    ]
    days = [random_date() for _ in range(200)]
    events = [
        (random_key(), day and day + timedelta(offset))
        for day in days
        for offset in (-1, 0, 1)
    ]

    def find_latest_valid_version(key: str | None, event_date: date | None) -> tuple:
        candidates = [
            (start, version_id)
            for version_key, start, end, version_id in versions
            if key
            and event_date
            and start
            and version_key == key
            and start <= event_date <= (end or date.max)
        ]
        return max(candidates, default=(None, None))

    versions_df = create_df(
        either, versions, "key string, start date, end date, number int"
    )
    events_df = create_df(either, events, "key string, day date")
    joined_df = as_of_join(
        events_df, versions_df, "key", "day", "start", "end", ["number"]
    )
    assert_rows(
        joined_df, [(*event, *find_latest_valid_version(*event)) for event in events]
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_finds_each_pair_within_one_edit_exactly_once(either):
    rng = random.Random(2)
    people = [
        (
            person_id,
            rng.choice([1, 1, 2, 3, None]),
            "".join(rng.choices("abé𝒳", k=rng.randrange(5))),
        )
        for person_id in range(120)
    ]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(people, 2)
        if left[1] is not None
        and left[1] == right[1]
        and (distance := edit_distance(left[2], right[2])) <= 1
    ]
    people_df = create_df(
        either,
        [*people, (998, 1, None), (999, 1, None)],
        "id bigint, born int, name string",
    )
    assert_rows(find_pairs_within_one_edit(people_df, "id", ["born"], "name"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(-50, 150), 200)
    cycle = [1003, 1001, 1002, 1003]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(cycle, cycle[1:], strict=False),
        *((2999, leaf) for leaf in range(2000, 2200)),
        (5000, 5000),
        (5001, None),
    ]
    nodes_by_component = {
        -50: range(-49, 150),
        1001: [1002, 1003],
        2000: [*range(2001, 2200), 2999],
    }
    components_df = connected_components(
        create_df(spark, edges * 2, "one bigint, other bigint")
    )
    assert_rows(
        components_df,
        [
            (node, min_node)
            for min_node, nodes in nodes_by_component.items()
            for node in nodes
        ],
    )


@pytest.mark.parametrize(
    "chunk_items", [256, 4], ids=["small baskets", "large baskets"]
)
def test_frequent_itemset_counts_are_exact(spark, chunk_items):
    rng, min_support = random.Random(4), 3
    baskets = [
        sorted(rng.sample("abcdefghijkl", size))
        for size in [12, 8, 7, 6, 6, 5, *[3, 2, 1] * 12]
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 13)
        for itemset in combinations(basket, size)
    )
    frequent = {
        itemset: count
        for itemset, count in counts.items()
        if count >= min_support and len(itemset) > 1
    }

    items_df = create_df(
        spark,
        [*basket_items, *basket_items[::5], (None, "a"), (0, None)],
        "basket int, item string",
    )
    miner = Baskets(items_df, "basket", "item", min_support, chunk_items)
    pairs = [
        (*pair, count, counts[pair[:1]], counts[pair[1:]])
        for pair, count in frequent.items()
        if len(pair) == 2
    ]
    assert_rows(miner.count(), [(len(baskets),)])
    assert_rows(miner.frequent_pairs, pairs)
    assert_rows(
        miner.frequent_sets(),
        [(list(itemset), count) for itemset, count in frequent.items()],
    )
