"""Tests that benchmark contamination is detected despite edits and formatting, without false positives."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.cgk import walks_for_recall
from cupel.llm.decontamination import find_leaks, min_substring_edit_distance
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, create_df

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt the text with random word deletions, substitutions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = generate_text(rng.getrandbits(40), 1)
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert min_substring_edit_distance(item, text) == reference_edit_distance(
        item, text
    )


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    words = np.random.default_rng(0).integers(1, 2**64, 41, np.uint64)
    embedded = walks_for_recall(40, 6, 0.99).embed(
        np.stack([words[:40], np.delete(words, 3)])
    )
    assert np.median((embedded[..., 0] != embedded[..., 1]).mean(axis=0)) < 0.2


@pytest.mark.parametrize("shard_bytes", [1 << 20, 4000])
def test_high_recall_at_edit_limit_without_false_positives(spark, shard_bytes):
    rng = random.Random(0)
    items = [
        generate_text(100 + i, num_words)
        for i, num_words in enumerate([*range(7, 70, 3), 100, 130, 400])
    ]
    texts, expected = [], set()
    for doc_id in range(500):
        item = items[doc_id % len(items)]
        num_words = len(item.split())
        max_edits = num_words * 15 // 100
        passage = apply_random_edits(
            item, max_edits if doc_id < 400 else 2 * max_edits + 2, rng
        )
        texts.append(
            f"{generate_text(1000 + doc_id, doc_id % 9)} {passage} {generate_text(2000 + doc_id, doc_id % 4)}"
        )
        if (
            distance := min_substring_edit_distance(item.split(), texts[-1].split())
        ) <= max_edits:
            expected.add((doc_id, doc_id % len(items), distance, num_words))
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, enumerate(items), ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    actual = set(map(tuple, leaks_df.collect()))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 390


def test_ignores_formatting_and_respects_document_boundaries(spark):
    item = generate_text(5, 20)
    words = item.split()
    texts = [
        " | ".join(words).upper() + "!",
        " ".join(words[:10]),
        " ".join(words[10:]),
        f"{item} " * 300,
        None,
    ]
    docs_df = create_df(
        spark,
        [*enumerate(texts), (None, item), (None, item)],
        "doc_id long, text string",
    ).coalesce(1)
    leaks_df = find_leaks(
        docs_df, create_df(spark, [(7, item), (8, None), (9, "...")], ITEMS_SCHEMA)
    )
    assert_rows(leaks_df, [(doc_id, 7, 0, 20) for doc_id in (0, 3, None, None)])
    assert find_leaks(docs_df, create_df(spark, [], ITEMS_SCHEMA)).isEmpty()
