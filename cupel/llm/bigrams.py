"""Sharded bigram counts for a corpus.

Bigrams are sharded by a hash of both words, so those of a very frequent word are spread across all shards.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from cupel.llm.blocks import MESSAGE_SCHEMA, SHARD, ShuffleRoute, pack, unpack_messages
from cupel.llm.vocabulary import Tokens, split_tokens
from cupel.llm.words import combine_hashes, run_starts, iter_slices


class Bigrams(NamedTuple):
    """Distinct bigrams as word IDs, sorted by shard, and the index of the bigram that ends at each token."""

    shards: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    at_token: np.ndarray


def extract_bigrams(tokens: Tokens, word_ids: np.ndarray, num_shards: int) -> Bigrams:
    """Pair each token with the previous one. The first token of a text has an end token as its context."""
    unique_ids, codes = factorise(word_ids)
    words = codes[tokens.ids]
    bits = len(unique_ids).bit_length()
    keys, bigram_codes = _factorise_by_sorting(np.roll(words, 1) << bits | words)
    contexts = unique_ids[keys >> bits]
    words = unique_ids[keys & ((1 << bits) - 1)]
    shards = (
        (combine_hashes(contexts, words) >> 32) * np.uint64(num_shards) >> 32
    ).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shards, kind="stable")
    return Bigrams(
        shards[order].astype(np.int64),
        contexts[order],
        words[order],
        _invert_permutation(order)[bigram_codes],
    )


def count_bigrams(
    texts: DataFrame, vocabulary: Broadcast, num_shards: int, route: ShuffleRoute
) -> DataFrame:
    """Count bigrams into one packed row per shard: ``once`` (context, word) and ``repeated`` (context, word, count)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Route by partition ID so that a retried task sends each bigram the same way, regardless of row order.
        partition_id = TaskContext.get().partitionId()
        for chunk in iter_slices(batches, "text"):
            tokens = split_tokens(chunk["text"])
            bigrams = extract_bigrams(tokens, vocabulary.value.of(tokens), num_shards)
            counts = np.bincount(bigrams.at_token)
            yield from route.send(
                partition_id, bigrams.shards, bigrams.contexts, bigrams.words, counts
            ).to_batches()

    messages = route.deliver(texts.mapInArrow(count_partition, MESSAGE_SCHEMA))
    return messages.groupBy(SHARD).applyInArrow(
        _merge_bigram_counts, "shard long, once binary, repeated binary"
    )


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    uniques = encoded.dictionary.to_numpy()
    order = np.argsort(uniques)
    return uniques[order], _invert_permutation(order)[encoded.indices.to_numpy()]


def _factorise_by_sorting(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorise``, for high-cardinality keys. Packs each key's index into its spare bits to sort faster."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        return np.unique(keys, return_inverse=True)
    sorted_keys = np.sort(keys << bits | np.arange(len(keys)))
    starts = run_starts(sorted_keys >> bits)
    codes = np.empty(len(keys), np.int32)
    codes[sorted_keys & ((1 << bits) - 1)] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return sorted_keys[starts] >> bits, codes


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _merge_bigram_counts(parcels: pa.Table) -> pa.Table:
    (contexts, words, counts), _ = unpack_messages(parcels, 3)
    (contexts, context_codes), (words, word_codes) = factorise(contexts), factorise(
        words
    )
    keys, bigram_codes = _factorise_by_sorting(context_codes * len(words) + word_codes)
    counts = np.bincount(bigram_codes, counts).astype(np.uint64)
    bigrams = np.stack([contexts[keys // len(words)], words[keys % len(words)], counts])
    once = pack(bigrams[:2, counts == 1])
    repeated = pack(bigrams[:, counts > 1])
    return pa.table({SHARD: parcels[SHARD][:1], "once": [once], "repeated": [repeated]})
