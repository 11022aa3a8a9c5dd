"""Repeated passage removal matches a brute-force comparison of all windows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.blocks import ShuffleRoute, unpack_messages
from cupel.llm.substrings import merge_sketches, remove_repeated_passages
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, create_df, max_partition_fraction, physical_plan


def brute_force_repeated_substrings(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (math.inf if doc_id is None else doc_id, (text or "").split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized, reverse=True):
        first_seen |= {
            tuple(words[i : i + window]): sort_key
            for i in range(len(words) - window + 1)
        }
    results = []
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized, strict=True):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if first_seen[tuple(words[i : i + window])] < sort_key
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize("window", [1, 5, 8])
def test_random_texts_match_brute_force_across_blocks(spark, window):
    rng = random.Random(window)
    ids = [None, -(2**63), *range(-40, 40), 2**62]
    rows = [
        (rng.choice(ids), " ".join(rng.choices("abcé", k=rng.randrange(60))))
        for _ in range(150)
    ]
    rows += [*rows[:10], (3, None)]
    deduped_rows = remove_repeated_passages(
        create_df(spark, rows, "doc_id long, text string"), window, block_bytes=400
    ).collect()
    actual = [
        (row.doc_id, (row.text or "").split(), row.n_words, row.n_removed)
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_substrings(rows, window), key=repr
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        ("x", "a b c", 1),
        ("y", " Keep\tthis\n a  b\nc\n\nand  this ", 2),
        ("z", None, 3),
    ]
    deduped_df = remove_repeated_passages(
        create_df(spark, rows, "block string, text string, doc_id long"), 3
    )
    assert_rows(
        deduped_df,
        [
            ("x", "a b c", 1, 3, 0),
            ("y", " Keep\tthis\n and  this ", 2, 7, 3),
            ("z", None, 3, 0, 0),
        ],
    )


def test_merged_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).choice(2**32, 20_000, replace=False)
    blocks = [hashes[:10_100], hashes[9_900:]]
    messages = [
        ShuffleRoute().send(i, np.zeros(len(block)), block, np.ones(len(block)))
        for i, block in enumerate(blocks)
    ]
    (estimates,), _ = unpack_messages(merge_sketches(pa.concat_tables(messages)), 1)
    is_duplicate = np.isin(np.concatenate(blocks), hashes[9_900:10_100])
    assert (estimates[is_duplicate] == 2).all() and (
        estimates[~is_duplicate] == 2
    ).mean() < 0.02


def test_shared_passage_causes_no_skew_and_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(
        session,
        [f"{generate_text(0, 50)} {generate_text(i + 1, 5)}" for i in range(400)],
    )
    deduped_df = remove_repeated_passages(docs, block_bytes=2000)
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0] + [50] * 399
    assert physical_plan(deduped_df).count("ReusedExchange") >= 2
    assert max_partition_fraction(deduped_df) < 0.35
