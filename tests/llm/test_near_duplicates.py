"""Tests that near-duplicate groups match a brute-force pairwise comparison, regardless of tile size."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.linking import find_components, find_spanning_edges
from cupel.llm.minhash import (
    SignatureTest,
    min_matches_per_round,
    compute_similarity_posterior,
    sign,
)
from cupel.llm.near_duplicates import TileSize, find_near_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, create_df


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    doc_tokens = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
        for tokens in doc_tokens
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (overlap := len(shingles[a] & shingles[b]))
        and 5 * overlap >= 4 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in enumerate(
            reference_connected_components(len(texts), edges)
        )
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate synthetic near-duplicates.

    Includes random variants around the similarity threshold, a chain of overlapping texts, and pairs exactly at and
    just below the threshold.
    """
    rng, variants = random.Random(0), []
    for i in range(150):
        words = generate_text(i % 2, 120).split()
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(120)] = generate_text(rng.getrandbits(30), 1)
        variants.append(" ".join(words))
    chain = [
        " ".join(generate_text(7, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        generate_text(8, 103),
        generate_text(8, 83),
        generate_text(9, 103),
        generate_text(9, 82),
        *variants[:20],
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("session", "tile"), [("spark", TileSize()), ("at_scale", TileSize(12, 1000))]
)
def test_groups_match_brute_force(request, texts, session, tile):
    docs_df = documents(request.getfixturevalue(session), texts)
    assert_rows(
        find_near_duplicate_groups(docs_df, shingle_words=4, tile=tile),
        brute_force_near_duplicates(texts, 4),
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 9)
    text_b = generate_text(2, 9)
    docs_df = create_df(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (1, text_a),
            (2, text_b),
            (3, text_a),
            (3, text_b),
        ],
        "doc_id long, text string",
    )
    expected = [
        (None, 5, None, True),
        *[(1, 5, 1, True)] * 2,
        (2, 5, 1, False),
        *[(3, 5, 1, False)] * 2,
    ]
    assert_rows(find_near_duplicate_groups(docs_df), expected)


def test_skewed_group_yields_few_edges_and_keeps_small_components(spark):
    # Members match if they have the same colour: 2,000 share one colour, and the rest form pairs.
    colours = [
        (node_id, "flood" if node_id >= 60 else f"pair {node_id % 30}")
        for node_id in range(2060)
    ]

    def make_colour_matcher(table: pa.Table):
        values = table["colour"].to_numpy()
        return lambda left, right: np.flatnonzero(values[left] == values[right])

    members_df = create_df(
        spark,
        [(0, node_id, 0.01) for node_id, _ in colours],
        "group long, id long, load double",
    )
    edges_df = find_spanning_edges(
        members_df,
        create_df(spark, colours, "id long, colour string"),
        make_colour_matcher,
    )
    assert edges_df.count() < 4 * len(colours)
    expected = [(node_id, node_id - 30) for node_id in range(30, 60)] + [
        (node_id, 60) for node_id in range(61, 2060)
    ]
    assert_rows(find_components(edges_df, links_per_task=500), expected)


def test_similarity_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert compute_similarity_posterior(32, 0.8)[22] == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(("shared", "surviving"), [(80, 500), (35, 0)])
def test_signature_filter_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, surviving
):
    paired_texts = [
        generate_text(seed, num_words)
        for seed in range(500)
        for num_words in (100, shared)
    ]
    signatures = sign(
        pa.chunked_array([paired_texts]), shingle_words=1, bands=32, rows=5
    )["signature"]
    signature_filter = SignatureTest(
        pa.chunked_array([signatures]), min_matches_per_round(160, 0.8, 1e-6)
    )
    assert (
        len(signature_filter(np.arange(0, 1000, 2), np.arange(1, 1000, 2))) == surviving
    )
