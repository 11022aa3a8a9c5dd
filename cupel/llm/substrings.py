"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

Most word windows are unique, and grouping all of them would shuffle many times the corpus size. Instead:

1. Each block of documents builds a sketch of its windows. Sketches are merged per shard, so the merged sketch
   scales with the corpus, never saturates, and stays distributed. It can only overestimate a count.
2. Only windows with an estimated count of two or more are grouped exactly, by a 128-bit fingerprint, to find the
   minimum document id for each.
3. Each block removes the windows that also appear in a document with a smaller id.

The texts are shuffled once, and all three passes reuse that shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.llm.blocks import (
    BLOCK,
    MESSAGE_SCHEMA,
    SHARD,
    assign_blocks,
    plan_partition_layout,
    cogroup_by_key,
    unpack_messages,
    build_replies,
    choose_shuffle_route,
)
from cupel.llm.frames import ROW, column, fold, restore_columns
from cupel.llm.words import (
    SLICE_BYTES,
    Words,
    combine_hashes,
    word_byte_mask,
    ranges,
    run_starts,
    split_words,
    window_hashes,
)

# With three rows of four counters per distinct window, about 1% of the unique windows pass the prefilter.
_SKETCH_ROWS, _COUNTERS_PER_WINDOW = 3, 4
_MAX_ID = np.iinfo(np.int64).max


class _Windows(NamedTuple):
    """A block's windows sorted by fingerprint, with one entry per distinct fingerprint."""

    words: Words
    starts: np.ndarray
    holders: np.ndarray
    entries: np.ndarray
    high: np.ndarray
    low: np.ndarray
    shards: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.entries, append=len(self.starts))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also appears in a document with a smaller id.

    Returns every row with its remaining text, ``n_words`` (the original word count) and ``n_removed``. Existing
    columns with those names are overwritten. Words are matched against the original input, without normalisation.
    A removed word's trailing whitespace is also removed, and all other whitespace is preserved.

    Null text stays null and has zero words. Rows with the same id are not deduplicated against each other, and null
    ids sort last. An empty input produces an empty result.

    Args:
        id_column: Name of an integer id column.
        block_bytes: Bytes of text that a task processes at a time. Does not affect the result; larger blocks
            produce fewer, larger shuffle rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    ids = column(id_column).cast("long").alias("id")
    texts = column(text_column).alias("text")
    rows = docs.select(ids, texts, fold(docs, text_column))
    layout = plan_partition_layout(rows, block_bytes)
    blocks = assign_blocks(rows, layout.blocks)
    route = choose_shuffle_route(layout.shards, block_bytes)

    def build_sketch(block: pa.Table) -> pa.Table:
        # A block updates few counters, so its sketch is sparse: a 32-bit key selects one counter in each row.
        windows = _fingerprint_windows(block, window, layout.shards)
        counters = windows.low.astype(np.uint32), np.minimum(windows.counts, 2)
        return route.send(block[BLOCK][0].as_py(), windows.shards, *counters)

    def emit_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        windows = _fingerprint_windows(block, window, layout.shards)
        (estimated_counts,), _ = unpack_messages(estimates.sort_by(SHARD), 1)
        candidates = np.flatnonzero(estimated_counts > 1)
        min_doc_ids = np.minimum.reduceat(windows.holders, windows.entries)
        payload = (
            values[candidates]
            for values in (windows.shards, windows.high, windows.low, min_doc_ids)
        )
        return route.send(block[BLOCK][0].as_py(), *payload, candidates)

    def deduplicate_block(block: pa.Table, min_id_replies: pa.Table) -> pa.Table:
        windows = _fingerprint_windows(block, window, layout.shards)
        (candidates, min_doc_ids), _ = unpack_messages(min_id_replies, 2)
        min_id_per_window = np.full(len(windows.entries), _MAX_ID)
        min_id_per_window[candidates] = min_doc_ids.view(np.int64)
        duplicate_starts = windows.starts[
            np.repeat(min_id_per_window, windows.counts) < windows.holders
        ]
        return _remove_repeated_windows(
            block, windows.words, np.sort(duplicate_starts), window
        )

    def query_shards(
        requests: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return route.ask(
            requests,
            lambda messages: messages.groupBy(SHARD).applyInArrow(
                handler, MESSAGE_SCHEMA
            ),
        )

    estimates = query_shards(
        blocks.groupBy(BLOCK).applyInArrow(build_sketch, MESSAGE_SCHEMA), merge_sketches
    )
    min_id_replies = query_shards(
        cogroup_by_key(blocks, estimates, BLOCK, emit_candidates, MESSAGE_SCHEMA),
        _min_doc_id_per_window,
    )
    schema = (
        rows.select(ROW, "text").schema.add("n_words", "long").add("n_removed", "long")
    )
    output_columns = {
        text_column: col("text"),
        "n_words": col("n_words"),
        "n_removed": col("n_removed"),
    }
    return restore_columns(
        cogroup_by_key(blocks, min_id_replies, BLOCK, deduplicate_block, schema),
        docs,
        output_columns,
    )


def _fingerprint_windows(block: pa.Table, window: int, n_shards: int) -> _Windows:
    words = split_words(block["text"])
    starts, windows_per_text = words.windows(window)
    high, low = (
        window_hashes(hashes[words.ids], window)[starts] for hashes in words.hashes()
    )
    order, group_starts = _group(high, low)
    doc_ids = np.repeat(block["id"].fill_null(_MAX_ID).to_numpy(), windows_per_text)[
        order
    ]
    high = high[order[group_starts]]
    low = low[order[group_starts]]
    return _Windows(
        words,
        starts[order],
        doc_ids,
        group_starts,
        high,
        low,
        ((high >> 32) * np.uint64(n_shards)) >> 32,
    )


def _group(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of 128-bit fingerprints and the start offset of each distinct value in that order."""
    order = np.argsort(high)
    sorted_high = high[order]
    group_starts = run_starts(sorted_high, low[order])
    if len(group_starts) > len(run_starts(sorted_high)):
        order = np.lexsort((low, high))
        group_starts = run_starts(sorted_high, low[order])
    return order, group_starts


def merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge one shard of the block sketches and return each block's estimated window counts, capped at 2."""
    (keys, counts), bounds = unpack_messages(sketches, 2)
    counts = counts.astype(np.int32)
    width = _COUNTERS_PER_WINDOW * len(keys)
    estimates = np.full(len(keys), 2, np.int32)
    for row in range(_SKETCH_ROWS):
        buckets = (combine_hashes(keys, row) % np.uint64(width)).view(np.int64)
        counters = np.zeros(width, np.int32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return build_replies(sketches, bounds, lambda span: [estimates[span]])


def _min_doc_id_per_window(claims: pa.Table) -> pa.Table:
    """Return the minimum document id for each candidate window, as replies to the requesting blocks."""
    (high, low, doc_ids, candidates), bounds = unpack_messages(claims, 4)
    order, group_starts = _group(high, low)
    min_doc_ids = np.empty(len(order), np.int64)
    min_id_per_window = np.minimum.reduceat(doc_ids.view(np.int64)[order], group_starts)
    min_doc_ids[order] = np.repeat(
        min_id_per_window, np.diff(group_starts, append=len(order))
    )
    return build_replies(
        claims, bounds, lambda span: [candidates[span], min_doc_ids[span]]
    )


def _remove_repeated_windows(
    block: pa.Table, words: Words, duplicate_starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the windows starting at ``duplicate_starts``, which must be sorted, from the block's texts."""
    is_removed = np.zeros(len(words.ids), bool)
    positions = ranges(
        duplicate_starts,
        np.minimum(np.diff(duplicate_starts, append=len(is_removed)), window),
    )
    is_removed[positions] = True
    n_removed = np.diff(np.searchsorted(positions, words.bounds))
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        texts[row] = _remove_words(
            texts[row], is_removed[words.bounds[row] : words.bounds[row + 1]]
        )
    remaining_texts = pa.array(texts, pa.binary()).view(pa.string())
    return pa.table(
        {
            ROW: block[ROW],
            "text": remaining_texts,
            "n_words": words.counts,
            "n_removed": n_removed,
        }
    )


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    text_bytes = np.frombuffer(text, np.uint8)
    in_word = word_byte_mask(text_bytes)
    word_numbers = np.cumsum(in_word & np.append(True, ~in_word[:-1]))
    return text_bytes[~np.append(False, is_removed)[word_numbers]].tobytes()
