"""A distributed vocabulary of any size: common words are broadcast, and rare words are fetched with a join.

A common word's id is its frequency rank, which compresses well. A rare word's id is its hash, offset above all ranks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from cupel.llm.frames import materialize_to_scratch
from cupel.llm.words import locate_words, iter_slices
from cupel.scratch import scratch_scope

RARE_WORD_OFFSET = 1 << 62
_END_HASH = xxhash.xxh3_64_intdigest(b"")


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``, indices into ``hashes``."""

    hashes: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


class CommonVocabulary(NamedTuple):
    """Sorted hashes of the common words and their frequency ranks."""

    hashes: np.ndarray
    ranks: np.ndarray

    def of(self, tokens: Tokens) -> np.ndarray:
        """Return the word id of each distinct token."""
        hashes = tokens.hashes
        word_ids = (hashes >> np.uint64(2)) | np.uint64(RARE_WORD_OFFSET)
        order = np.argsort(hashes)
        if len(self.hashes):
            positions = np.minimum(
                np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1
            )
            is_common = self.hashes[positions] == hashes[order]
            word_ids[order[is_common]] = self.ranks[positions[is_common]]
        return word_ids


def split_tokens(texts: pa.ChunkedArray) -> Tokens:
    """Split each text into ASCII-lowercased words and append the end token."""
    words = locate_words(pc.ascii_lower(texts))
    encoded = pa.array(
        np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    ).dictionary_encode()
    bounds = words.bounds + np.arange(len(words.bounds))
    return Tokens(encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), bounds)


def build_common_vocabulary(texts: DataFrame, max_words: int) -> CommonVocabulary:
    """Count the tokens in the ``text`` column and rank up to ``max_words`` of the most frequent."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_slices(batches, "text"):
            tokens = split_tokens(rows["text"])
            yield pa.record_batch(
                {"hash": tokens.hashes.view(np.int64), "uses": np.bincount(tokens.ids)}
            )

    with scratch_scope():
        partial_counts = texts.mapInArrow(count_tokens, "hash long, uses long")
        counts = materialize_to_scratch(
            partial_counts.groupBy("hash").agg(F.sum("uses").alias("uses"))
        )
        # Log-scale histogram with 16 buckets per doubling of frequency, so at most about 1,000 rows are collected.
        bucket, cutoff_bucket, capacity = floor(16 * log2("uses")), -1, max_words
        for bucket_id, n_words in sorted(
            counts.groupBy(bucket).count().collect(), reverse=True
        ):
            if (capacity := capacity - n_words) < 0:
                cutoff_bucket = bucket_id
                break
        common = (
            counts.filter(bucket > cutoff_bucket)
            .toArrow()
            .sort_by([("uses", "descending"), ("hash", "ascending")])
        )
    hashes = common["hash"].to_numpy().view(np.uint64)
    ranks = np.argsort(hashes)
    return CommonVocabulary(hashes[ranks], ranks.astype(np.uint32))


def broadcast_common_word_stats(stats: DataFrame) -> Broadcast:
    """Broadcast each statistic of the common words as an array indexed by rank. Requires a row for every ``word``."""
    common = (
        stats.filter(col("word") < RARE_WORD_OFFSET)
        .toArrow()
        .sort_by("word")
        .drop_columns("word")
    )
    return stats.sparkSession.sparkContext.broadcast(
        {name: common[name].to_numpy() for name in common.column_names}
    )


def fetch_rare_word_stats(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Join the rare words requested by each group to their statistics."""
    return requests.join(
        stats.filter(col("word") >= RARE_WORD_OFFSET).hint("shuffle_hash"), "word"
    )


def lookup_word_stats(
    word_ids: np.ndarray, common: dict[str, np.ndarray], rare: pa.Table
) -> dict[str, np.ndarray]:
    """Look up each statistic for ``word_ids`` in the broadcast arrays or the fetched rows. Unknown words get 0."""
    is_rare = word_ids >= RARE_WORD_OFFSET
    rare_indices = (
        pc.index_in(word_ids[is_rare].view(np.int64), rare["word"].combine_chunks())
        .fill_null(len(rare))
        .to_numpy()
    )
    stats = {}
    for name, values_by_rank in common.items():
        stats[name] = np.empty(len(word_ids))
        stats[name][~is_rare] = values_by_rank[word_ids[~is_rare]]
        stats[name][is_rare] = np.append(rare[name].to_numpy(), 0)[rare_indices]
    return stats
