"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding followed by bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each step emits the current
word, then advances or stays based on a random bit determined by the step and that word. Two walks misaligned by an
edit soon realign, so a small edit distance maps to a small Hamming distance. Each key samples a few coordinates
of one walk, and similar windows are likely to share at least one of many keys.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

_KEYS_PER_WALK, _COORDINATES_PER_KEY = 4, 4
_TRIALS, _MAX_WALKS = 2000, 1000


class RandomWalks(NamedTuple):
    """Random walks over fixed-size windows, and the coordinates that their keys sample."""

    coins: np.ndarray
    coordinates: np.ndarray
    weights: np.ndarray

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed windows of 64-bit word hashes, one per row. Return the word emitted at each (step, walk, window)."""
        num_windows, size = windows.shape
        # Pad with 0 so that a walk stops at the end of its window: the random bit for 0 is always 0.
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(np.arange(num_windows) * (size + 1), (len(self.coins), 1))
        embeddings = np.empty((self.coins.shape[1], *positions.shape), np.uint64)
        for step, multipliers in enumerate(self.coins.T):
            embeddings[step] = words[positions]
            positions += (embeddings[step] * multipliers[:, None]).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window. Keys from different samplings differ, so they can share one table."""
        walk_indices = np.arange(len(self.coins))[:, None, None]
        batch_size = max(1, (1 << 20) // self.coins.size)
        keys = np.empty((len(windows), len(self.coins) * _KEYS_PER_WALK), np.uint64)
        for start in range(0, len(windows), batch_size):
            sampled = self.embed(windows[start : start + batch_size])[
                self.coordinates, walk_indices
            ]
            keys[start : start + batch_size] = (
                (sampled * self.weights[..., None])
                .sum(axis=2)
                .reshape(keys.shape[1], -1)
                .T
            )
        return keys


@cache
def walks_for_recall(size: int, edits: int, recall: float) -> RandomWalks:
    """Generate enough walks for a ``recall`` fraction of windows to retain a key after ``edits`` random edits.

    Recall is measured on simulated windows. Word hashes are also random, so the estimate holds for any text.
    """
    rng = np.random.default_rng([size, edits])
    originals = _random_odd_integers(rng, _TRIALS, size)
    edited = _apply_random_edits(originals, edits, rng)
    walks = []
    while not walks or len(originals) > (1 - recall) * _TRIALS:
        if len(walks) == _MAX_WALKS:
            raise ValueError(
                f"{edits} edits in {size} words are too many for a recall of {recall}"
            )
        walks.append(_generate_random_walk(size, rng))
        is_unmatched = (walks[-1].keys(originals) != walks[-1].keys(edited)).all(axis=1)
        originals = originals[is_unmatched]
        edited = edited[is_unmatched]
    return RandomWalks(*map(np.concatenate, zip(*walks, strict=True)))


def _random_odd_integers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


def _generate_random_walk(size: int, rng: np.random.Generator) -> RandomWalks:
    """Generate a walk with two steps per word, the average needed. Each key samples one coordinate per quarter."""
    num_steps = 2 * size
    shape = (1, _KEYS_PER_WALK, _COORDINATES_PER_KEY)
    coordinates = (
        (np.arange(_COORDINATES_PER_KEY) + rng.random(shape))
        * num_steps
        / _COORDINATES_PER_KEY
    )
    return RandomWalks(
        _random_odd_integers(rng, 1, num_steps),
        coordinates.astype(np.int64),
        _random_odd_integers(rng, *shape),
    )


def _apply_random_edits(
    windows: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly delete, substitute or insert words at distinct positions, truncating or padding to the window size."""
    num_windows, size = windows.shape
    is_edited = rng.random(windows.shape).argsort(axis=1) < edits
    length_deltas = np.where(is_edited, rng.integers(-1, 2, windows.shape), 0)
    new_positions = np.arange(size) + np.cumsum(length_deltas, axis=1)
    is_retained = (~is_edited | (length_deltas > 0)) & (new_positions < size)
    edited = _random_odd_integers(rng, num_windows, size)
    edited[np.nonzero(is_retained)[0], new_positions[is_retained]] = windows[
        is_retained
    ]
    return edited
