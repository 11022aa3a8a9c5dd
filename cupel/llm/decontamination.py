"""Detect benchmark contamination in documents, including copies with substituted, inserted or deleted words.

Each benchmark item is indexed by the CGK keys of windows close to its length. Sliding windows of the same sizes over
each document probe the index, and every candidate is verified with the exact edit distance. A lossless prefilter skips
embedding windows that share too few bigrams with the benchmark to match any item.

The benchmark is broadcast in shards of bounded size, so the corpus is scanned once per shard and never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from cupel.llm.cgk import RandomWalks, walks_for_recall
from cupel.llm.frames import broadcast, column, materialize_to_scratch
from cupel.llm.words import (
    Words,
    lengths_to_offsets,
    combine_hashes,
    ranges,
    iter_slices,
    split_words,
)

# Each item uses the largest window size that fits. Random walks diverge over longer windows, so long items are split.
_WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 10, 13, 16, 20, 26, 32, 40, 48])
_MAX_WORDS_PER_WINDOW = 63
_BIGRAM_HASH_BITS = 23
_WINDOW_BATCH_SIZE = 4096


class _WindowIndex(NamedTuple):
    """Index for one window size: sorted keys, the window for each key, and each window's item and offset within it."""

    size: int
    edits: int
    walks: RandomWalks
    keys: np.ndarray
    windows: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class _BenchmarkIndex(NamedTuple):
    item_ids: pa.Array
    words: Words
    allowed_edits: np.ndarray
    known_pairs: np.ndarray
    classes: list[_WindowIndex]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_rate: float = 0.15,
    recall: float = 0.99,
    shard_bytes: int = 2 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return one row per matching document and item, with both ids, the minimum word ``edits`` and ``item_words``.

    Words are compared case-insensitively, using only their letters and digits. Exact copies are always found, and
    every reported match is within the edit limit. Null texts and texts without words never match, in either input.
    Ids are passed through unchanged and may be null. Duplicate input rows produce duplicate results.

    Args:
        max_edit_rate: Maximum word-level edit distance between a passage and an item, as a fraction of the item length.
        recall: Minimum probability of finding a passage with the maximum allowed number of edits at random positions.
        shard_bytes: Bytes of benchmark text indexed per shard. Limits the broadcast to roughly 30 times this size.
    """
    if not (0 <= max_edit_rate < 0.5 and 0 < recall < 1):
        raise ValueError(
            "max_edit_rate lies between 0 and 0.5, and recall between 0 and 1"
        )
    texts = docs.select(column(id_column), column(text_column)).toDF("id", "text")
    items = benchmark.select(column(item_column), column(item_text_column)).toDF(
        "item", "text"
    )
    schema = (
        StructType([texts.schema["id"], items.schema["item"]])
        .add("edits", "long")
        .add("item_words", "long")
    )
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    if num_shards > 1:
        items = materialize_to_scratch(
            items.withColumn("lot", xxhash64(monotonically_increasing_id()))
        )

    def search_shard(shard: int) -> DataFrame:
        shard_items = (
            items.filter(pmod("lot", lit(num_shards)) == shard)
            if num_shards > 1
            else items
        )
        index = _build_index(
            shard_items.filter(col("text") != "").toArrow(), max_edit_rate, recall
        )
        broadcast_index = broadcast(docs.sparkSession, index)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_slices(batches, "text"):
                yield from _find_leaks_in_batch(
                    batch, broadcast_index.value
                ).to_batches()

        leaks = materialize_to_scratch(texts.mapInArrow(search_partition, schema))
        broadcast_index.destroy()
        return leaks

    return reduce(DataFrame.union, map(search_shard, range(num_shards))).toDF(
        id_column, item_column, *schema.names[2:]
    )


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance from the pattern to any substring of the text (Myers' bit-parallel algorithm)."""
    position_masks: dict[object, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_mask = position_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _normalize_and_hash_words(texts: pa.ChunkedArray) -> tuple[Words, np.ndarray]:
    """Return the lowercased words with punctuation removed, and the hash of each word in text order."""
    words = split_words(
        pc.replace_substring_regex(
            texts, r"[\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{3000}]", " "
        )
    )
    words = words.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
    )
    return words, words.hashes()[0][words.ids]


def _bigram_buckets(hashes: np.ndarray) -> np.ndarray:
    return (
        combine_hashes(hashes[:-1], hashes[1:]) >> np.uint64(64 - _BIGRAM_HASH_BITS)
    ).view(np.int64)


def _build_index(
    items: pa.Table, max_edit_rate: float, recall: float
) -> _BenchmarkIndex:
    words, hashes = _normalize_and_hash_words(items["text"])
    lengths = words.counts
    allowed_edits = np.floor(lengths * max_edit_rate + 1e-9).astype(np.int64)
    num_segments = np.maximum(1, -(-lengths // _MAX_WORDS_PER_WINDOW))
    size_classes = (
        np.searchsorted(_WINDOW_SIZES, lengths // num_segments, side="right") - 1
    )
    window_indexes = []
    for size_class in np.unique(size_classes[lengths > 0]):
        size = int(_WINDOW_SIZES[size_class])
        item_rows = np.flatnonzero(size_classes == size_class)
        # Pigeonhole principle: one of n disjoint windows has at most 1/n of the edits. The last window is end-aligned.
        edits = int((allowed_edits[item_rows] // (lengths[item_rows] // size)).max())
        windows_per_item = -(-lengths[item_rows] // size)
        window_items = np.repeat(item_rows, windows_per_item)
        offsets = np.minimum(
            ranges(np.zeros_like(item_rows), windows_per_item) * size,
            lengths[window_items] - size,
        )
        walks = walks_for_recall(size, edits, recall)
        keys = walks.keys(
            hashes[(words.bounds[window_items] + offsets)[:, None] + np.arange(size)]
        )
        order = np.argsort(keys, axis=None)
        window_ids = (order // keys.shape[1]).astype(np.int32)
        window_indexes.append(
            _WindowIndex(
                size,
                edits,
                walks,
                keys.ravel()[order],
                window_ids,
                window_items,
                offsets,
            )
        )
    bigram_filter = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
    bigram_filter[_bigram_buckets(hashes)] = True
    return _BenchmarkIndex(
        items["item"].combine_chunks(),
        words,
        allowed_edits,
        bigram_filter,
        window_indexes,
    )


def _find_candidate_matches(
    hashes: np.ndarray, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, int]]:
    """Yield (window start, item, estimated item start) for each window that shares a key with an indexed window."""
    num_words = len(hashes)
    hashes = np.pad(hashes, (0, _WINDOW_SIZES[-1]))
    cumulative_hits = lengths_to_offsets(index.known_pairs[_bigram_buckets(hashes)])
    for window_index in index.classes:
        # Each edit changes at most two of a window's bigrams.
        bigram_hits = (
            cumulative_hits[window_index.size - 1 :][:num_words]
            - cumulative_hits[:num_words]
        )
        candidate_starts = np.flatnonzero(
            bigram_hits >= window_index.size - 1 - 2 * window_index.edits
        )
        for batch_start in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
            starts = candidate_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            for start, windows in zip(
                starts.tolist(),
                _find_colliding_windows(hashes, starts, window_index),
                strict=True,
            ):
                for window in windows:
                    yield start, int(window_index.items[window]), start - int(
                        window_index.offsets[window]
                    )


def _find_colliding_windows(
    hashes: np.ndarray, starts: np.ndarray, index: _WindowIndex
) -> list[list[int]]:
    """Return the indexed windows that share a key with the window at each start. Duplicates are embedded only once."""
    windows = hashes[starts[:, None] + np.arange(index.size)]
    fingerprints = windows @ index.walks.coins[0, : index.size]
    _, unique_indices, inverse_indices = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    keys = index.walks.keys(windows[unique_indices])
    lower_bounds = np.searchsorted(index.keys, keys)
    rows, columns = np.nonzero(index.keys.take(lower_bounds, mode="clip") == keys)
    lower_bounds = lower_bounds[rows, columns]
    hit_counts = (
        np.searchsorted(index.keys, keys[rows, columns], side="right") - lower_bounds
    )
    pairs = np.unique(
        np.repeat(rows, hit_counts) * len(index.items)
        + index.windows[ranges(lower_bounds, hit_counts)]
    )
    collisions: list[list[int]] = [[] for _ in unique_indices]
    for pair in pairs.tolist():
        collisions[pair // len(index.items)].append(pair % len(index.items))
    return [collisions[row] for row in inverse_indices.tolist()]


def _find_leaks_in_batch(batch: pa.Table, index: _BenchmarkIndex) -> pa.Table:
    words, hashes = _normalize_and_hash_words(batch["text"])
    word_to_row = np.repeat(np.arange(len(batch)), words.counts)
    candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
    for start, item, item_start in _find_candidate_matches(hashes, index):
        candidates[int(word_to_row[start]), item].add(item_start)
    matches = []
    for (row, item), item_starts in candidates.items():
        item_words = _decode_words(index.words, *index.words.bounds[item : item + 2])
        spans = _merge_candidate_spans(
            sorted(item_starts), len(item_words), *words.bounds[row : row + 2]
        )
        edits = min(
            min_substring_edit_distance(item_words, _decode_words(words, start, end))
            for start, end in spans
        )
        if edits <= index.allowed_edits[item]:
            matches.append((row, item, edits, len(item_words)))
    row, item, edits, lengths = np.array(matches, np.int64).reshape(-1, 4).T
    columns = [batch["id"].take(row), index.item_ids.take(item), edits, lengths]
    return pa.table(columns, names=["id", "item", "edits", "item_words"])


def _decode_words(words: Words, start: int, end: int) -> list[str]:
    return (
        words.vocabulary.take(words.ids[start:end])
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _merge_candidate_spans(
    starts: list[int], item_length: int, doc_start: int, doc_end: int
) -> list[list[int]]:
    """Pad each candidate span by the item length on both sides, clip it to the document, and merge overlaps."""
    spans: list[list[int]] = []
    for start in starts:
        span_start = max(doc_start, start - item_length)
        span_end = min(doc_end, start + 2 * item_length)
        if spans and span_start <= spans[-1][1]:
            spans[-1][1] = span_end
        else:
            spans.append([span_start, span_end])
    return spans
