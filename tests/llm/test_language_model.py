"""Tests that the sampler draws from the correct distributions, and that the model is normalised and beats unigrams."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import queries
from cupel.llm.perplexity import score_texts
from cupel.llm.pitman_yor import Prior, fit_language_model
from cupel.llm.seating import sample_gamma, sample_table_counts, log_stirling_numbers
from cupel.llm.words import combine_hashes, locate_words
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import data_folder, create_df

KEYS = np.arange(40_000, dtype=np.uint64)


def enumerate_seatings(num_customers: int) -> list[list[int]]:
    """Enumerate all Chinese restaurant process seating arrangements, each as a list of table sizes."""
    seatings = [[]]
    for _ in range(num_customers):
        joined = [
            [*sizes[:i], sizes[i] + 1, *sizes[i + 1 :]]
            for sizes in seatings
            for i in range(len(sizes))
        ]
        seatings = joined + [[*sizes, 1] for sizes in seatings]
    return seatings


def weight(table_sizes: list[int], discount: float) -> float:
    return math.prod(
        num_seated - discount for size in table_sizes for num_seated in range(1, size)
    )


def test_gibbs_sampler_converges_to_exact_posterior():
    (discount, strength), customer_counts, parent_probs = (0.6, 1.5), (5, 3), (0.3, 0.1)
    exact = Counter()
    for seating_a in enumerate_seatings(customer_counts[0]):
        for seating_b in enumerate_seatings(customer_counts[1]):
            new_table_weight = math.prod(
                strength + discount * table
                for table in range(len(seating_a + seating_b))
            )
            base_prob = parent_probs[0] ** len(seating_a) * parent_probs[1] ** len(
                seating_b
            )
            exact[len(seating_a), len(seating_b)] += (
                new_table_weight * base_prob * weight(seating_a + seating_b, discount)
            )
    table_counts = [np.ones(len(KEYS))] * 2
    for sweep in range(12):
        seeds = [combine_hashes(KEYS, 3 * sweep + stream) for stream in range(3)]
        rate = discount * sample_gamma(
            strength / discount + sum(table_counts), seeds[2]
        )
        table_counts = [
            sample_table_counts(
                np.full(len(KEYS), customer_counts[n]),
                rate * parent_probs[n],
                discount,
                seeds[n],
            )
            for n in (0, 1)
        ]
    sampled = Counter(zip(*table_counts, strict=True))
    assert all(
        abs(sampled[state] / len(KEYS) - exact[state] / exact.total()) < 0.01
        for state in exact
    )


@pytest.mark.parametrize("rate", [2.0, 40.0, 900.0, 1e6])
def test_normal_approximation_matches_exact_mean(rate):
    table_counts = np.arange(1, 401)
    log_weights = log_stirling_numbers(400, 0.8)[400, 1:] + table_counts * math.log(
        rate
    )
    exact_mean = np.average(
        table_counts, weights=np.exp(log_weights - log_weights.max())
    )
    samples = sample_table_counts(
        np.full(len(KEYS), 400), np.full(len(KEYS), rate), 0.8, KEYS
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.05)


def test_hashes_are_equal_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(
            "x" * length + suffix
            for length in range(140)
            for suffix in ("", "x", "y", "\0")
        ),
    ]
    spans = locate_words(pa.chunked_array([texts]))
    hashes, bounds = spans.hashes(), spans.bounds
    doc_tokens = [(text or "").encode().split() for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, doc_tokens))
    words = [word for tokens in doc_tokens for word in tokens]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_singleton_bigrams_match_closed_form(spark):
    # Three bigram restaurants have one customer each. The unigram parent has three customers at three tables,
    # and a vocabulary size of four.
    model = fit_language_model(
        documents(spark, ["A b"]), prior=Prior(0.5, 1.0), burn_in=0, samples=2
    )
    p_parent_known = (0.5 + 2.5 / 4) / 4
    p_parent_unknown = 2.5 / 4 / 4
    p_seen = (0.5 + 1.5 * p_parent_known) / 2
    p_unseen = 1.5 * p_parent_known / 2
    docs_df = create_df(
        spark,
        [(1, "a B"), (1, "b a"), (None, None), (2, "new")],
        "doc_id long, text string",
    )
    expected = [
        p_seen**3,
        p_unseen**3,
        p_unseen,
        1.5 * p_parent_unknown / 2 * p_parent_known,
    ]
    assert sorted(
        10**row.score for row in score_texts(docs_df, model).collect()
    ) == pytest.approx(sorted(expected))


def test_probabilities_sum_to_one_with_many_shards_and_rare_words(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(12)]
    texts = [
        " ".join(rng.choices(words, [2**-n for n in range(12)], k=rng.randrange(60)))
        for _ in range(300)
    ]
    docs_df = documents(spark, [*texts, " ".join(words)])
    model = fit_language_model(
        docs_df, burn_in=1, samples=1, common_words=4, block_bytes=2000
    )
    vocab = [*words, "unknown"]
    probes = ["", *vocab, *(f"{first} {second}" for first in vocab for second in vocab)]
    scored = sorted(
        score_texts(documents(spark, probes), model, block_bytes=100).collect()
    )
    probs = {probe: 10**row.score for probe, row in zip(probes, scored, strict=True)}
    # After an unknown word the model backs off to the unigram parent, which gives an unknown word the reserved
    # out-of-vocabulary probability.
    assert probs["unknown unknown"] / probs["unknown"] == pytest.approx(model.spare[0])
    # Texts of up to two words determine the probabilities of texts of every length, which must sum to 1.
    transitions = np.array(
        [
            [probs[f"{first} {second}"] / probs[first] for second in vocab]
            for first in vocab
        ]
    )
    one_word_probs = np.array([probs[word] for word in vocab])
    assert probs[""] + (
        one_word_probs @ np.linalg.inv(np.eye(len(vocab)) - transitions)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_outperforms_unigram_baseline_on_held_out_texts(spark):
    held_out_df = queries.language_model_scores(spark, data_folder("sf0.01")).filter(
        "held_out"
    )
    score, base_score, num_tokens = (
        held_out_df.groupBy().sum("score", "base_score", "n_tokens").first()
    )
    assert (score - base_score) / num_tokens > 0.2
