"""Tokenization and hashing for Spark columns and in-task arrays. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split, translate

WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Approximate bytes of text a task processes at once. Intermediate arrays use about 30x as much memory.
SLICE_BYTES = 3 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hashing is vectorized over 8-byte chunks. Words longer than this are hashed individually.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_on_whitespace(text: Column) -> Column:
    """Split text into an array of words. Null input yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE_CHARS}]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``, indexing ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.ids]
        )
        return Words(
            vocabulary,
            np.delete(self.ids, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per vocabulary entry, with shape ``(2, n)``."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), np.uint64)
            .reshape(-1, 2)
            .T.copy()
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of ``size`` words within a text, and the n-gram count per text."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        return ranges(self.bounds[:-1], ngram_counts), ngram_counts


def split_words(texts: pa.ChunkedArray) -> Words:
    """Tokenize and dictionary-encode a text column, treating nulls as empty strings."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").combine_chunks())
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelled(
        encoded.dictionary
    )


def word_byte_mask(byte_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (byte_values != 0x20) & (byte_values - np.uint8(0x09) > 0x0D - 0x09)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. Faster than ``Words`` when only hashes are needed."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order."""
        byte_values, starts, lengths, _ = self
        uint64_view = np.ndarray(len(byte_values) - 7, "<u8", byte_values, strides=(1,))
        hashes = combine_hashes(
            lengths.view(np.uint64),
            uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                lengths[pending] - offset, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[lengths[pending] > offset + 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                byte_values[starts[idx] : starts[idx] + lengths[idx]]
            )
        return hashes


def locate_words(texts: pa.ChunkedArray) -> WordSpans:
    """Find the byte span of each word in a text column, treating nulls as empty strings."""
    encoded_texts = texts.fill_null("").cast(pa.large_binary()).to_numpy()
    byte_values = np.frombuffer(b" ".join([b"", *encoded_texts, b" " * 8]), np.uint8)
    boundaries = np.flatnonzero(np.diff(word_byte_mask(byte_values))) + 1
    starts = boundaries[::2].copy()
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    return WordSpans(byte_values, starts, boundaries[1::2] - starts, offsets)


def iter_slices(
    batches: Iterable[pa.RecordBatch], *text_columns: str
) -> Iterator[pa.Table]:
    """Yield tables holding about ``SLICE_BYTES`` of data in ``text_columns``. Rows are never split."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in text_columns
        )
        starts = run_starts(np.cumsum(row_sizes) // SLICE_BYTES)
        for start, num_rows in zip(
            starts, np.diff(starts, append=len(row_sizes)), strict=True
        ):
            yield pa.Table.from_batches([batch.slice(start, num_rows)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of uint64 values to 64 bits, using the SplitMix64 finalizer."""
    mixed = first * _HASH_MULTIPLIER + second
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes by combining pairs of shorter windows in ``log2(size)`` steps."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes
