"""MinHash signatures of word shingles, sequential Bayesian candidate pruning, and exact Jaccard verification."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cupel.llm.words import (
    Words,
    lengths_to_offsets,
    run_starts,
    split_words,
    window_hashes,
)

HASHES_PER_ROUND = 32
_SHINGLE_BATCH_SIZE = 1024


def sign(
    texts: pa.ChunkedArray, shingle_words: int, bands: int, rows: int
) -> dict[str, pa.Array]:
    """Compute each text's shingle set size, 128-bit set digest, LSH band keys and MinHash signature.

    The signature stores one byte of each minimum hash. Byte collisions can only overestimate similarity.
    """
    words = _tokenize_and_pad(texts, shingle_words)
    starts, shingle_counts = words.windows(shingle_words)
    shingle_sets = _sets(
        window_hashes(words.hashes()[0][words.ids], shingle_words)[starts],
        shingle_counts,
    )
    rng = np.random.default_rng(0)
    multipliers = rng.integers(0, 2**32, bands * rows, np.uint32) | np.uint32(1)
    minhashes = np.full((len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32)
    for text_minhashes, shingles in zip(minhashes, shingle_sets, strict=True):
        for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[offset : offset + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * multipliers
            )
            np.minimum(text_minhashes, permuted.min(axis=0), out=text_minhashes)
    keys = (
        (minhashes * rng.integers(0, 2**64, len(multipliers), np.uint64))
        .reshape(-1, rows)
        .sum(axis=1)
    )
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "buckets": pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, bands, np.int32), keys.view(np.int64)
        ),
        "signature": pa.array(map(bytes, minhashes.astype(np.uint8)), pa.binary()),
    }


def compute_similarity_posterior(num_hashes: int, threshold: float) -> list[float]:
    """Return P(similarity >= threshold) for each possible match count, assuming a uniform prior.

    The posterior is Beta(matches + 1, num_hashes - matches + 1), whose upper tail is a binomial sum.
    """
    trials = num_hashes + 1
    terms = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(trials)
    )
    return list(accumulate(terms))


def min_matches_per_round(
    num_hashes: int, threshold: float, miss_probability: float
) -> list[int]:
    """Return the cumulative matches a pair needs to pass each round, splitting ``miss_probability`` across rounds."""
    checkpoints = [
        min(n, num_hashes)
        for n in range(
            HASHES_PER_ROUND, num_hashes + HASHES_PER_ROUND, HASHES_PER_ROUND
        )
    ]
    return [
        sum(
            tail < miss_probability / len(checkpoints)
            for tail in compute_similarity_posterior(n, threshold)
        )
        for n in checkpoints
    ]


class SignatureTest:
    """Compares signatures one batch of hashes at a time, pruning pairs as soon as the posterior rules them out."""

    def __init__(self, signatures: pa.ChunkedArray, min_matches: list[int]) -> None:
        self._signatures = np.frombuffer(
            b"".join(signatures.to_numpy()), np.uint8
        ).reshape(len(signatures), -1)
        self._needed = min_matches

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the row pairs that pass every round."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for round_idx, min_matches in enumerate(self._needed):
            batch = self._signatures[
                :, round_idx * HASHES_PER_ROUND : (round_idx + 1) * HASHES_PER_ROUND
            ]
            matches += (batch[left[candidates]] == batch[right[candidates]]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates


class ExactTest:
    """Compares the full shingle sets of the pairs that pass a ``SignatureTest``. No hashing is involved."""

    def __init__(
        self,
        texts: pa.ChunkedArray,
        shingle_words: int,
        threshold: float,
        prefilter: SignatureTest,
    ) -> None:
        words = _tokenize_and_pad(texts, shingle_words)
        starts, shingle_counts = words.windows(shingle_words)
        shingle_ids = np.zeros(len(starts), np.int64)
        for offset in range(shingle_words):
            prefix_keys = pa.array(
                shingle_ids * len(words.vocabulary) + words.ids[starts + offset]
            )
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        self._sets = _sets(shingle_ids, shingle_counts)
        self._marked_by = np.full(len(shingle_ids), -1)
        self._threshold = Fraction(str(threshold)).as_integer_ratio()
        self._screen = prefilter

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the row pairs whose Jaccard similarity is at least the threshold."""
        candidates = self._screen(left, right)
        is_similar = []
        marked_row = None
        numerator, denominator = self._threshold
        for i, j in zip(
            left[candidates].tolist(), right[candidates].tolist(), strict=True
        ):
            if i != marked_row:
                self._marked_by[self._sets[i]] = marked_row = i
            overlap = int(np.count_nonzero(self._marked_by[self._sets[j]] == i))
            is_similar.append(
                overlap * denominator
                >= numerator * (len(self._sets[i]) + len(self._sets[j]) - overlap)
            )
        return candidates[np.array(is_similar, bool)]


def _tokenize_and_pad(texts: pa.ChunkedArray, shingle_words: int) -> Words:
    """Split texts into ASCII-lowercased words, padding non-blank texts shorter than one shingle with empty words."""
    words = split_words(pc.ascii_lower(texts))
    pad_lengths = np.where(
        words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0
    )
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([""], words.vocabulary.type)]
    )
    ids = np.insert(
        words.ids, np.repeat(words.bounds[1:], pad_lengths), len(words.vocabulary)
    )
    return Words(vocabulary, ids, words.bounds + lengths_to_offsets(pad_lengths))


def _sets(shingles: np.ndarray, shingle_counts: np.ndarray) -> list[np.ndarray]:
    sorted_shingles = map(
        np.sort, np.split(shingles, lengths_to_offsets(shingle_counts)[1:-1])
    )
    return [
        text_shingles[run_starts(text_shingles)] for text_shingles in sorted_shingles
    ]
