"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from cupel.llm.words import WordSpans, lengths_to_offsets, locate_words, ranges

TOKEN_DTYPE = np.dtype("<u4")

# Limits the cache to about 70 MB per Python worker.
_MAX_CACHED_TOKEN_IDS = 8_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's one\ttest,  of 12\n\nwords \r\n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordTokenCache(NamedTuple):
    """Sorted word hashes, with the offset and length of each word's tokens in ``ids``."""

    hashes: np.ndarray = np.empty(0, np.uint64)
    starts: np.ndarray = np.empty(0, np.int32)
    sizes: np.ndarray = np.empty(0, np.int32)
    ids: np.ndarray = np.empty(0, TOKEN_DTYPE)


class Encoder:
    """A broadcastable tokenizer. The vocabulary file is only needed on the machine that creates it.

    If whitespace acts only as a word separator, each distinct word is tokenised once and cached, which is several
    times faster and produces the same ids. Otherwise, each text is tokenised in full.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        self._separator: int | None = None
        self._known = _WordTokenCache()

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, without special tokens, and per-text offsets. Nulls are treated as empty."""
        if self._tokenizer is None:
            self._load()
        if self._separator is None:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = locate_words(texts)
        distinct = pa.array(words.hashes()).dictionary_encode()
        hashes = distinct.dictionary.to_numpy()
        word_ids = distinct.indices.to_numpy()
        order, (word_positions, cache_indices) = np.argsort(hashes), np.empty(
            (2, len(hashes)), np.int64
        )
        word_positions[word_ids] = np.arange(len(word_ids))
        cache = self._learn(hashes[order], words, word_positions[order])
        cache_indices[order] = np.searchsorted(cache.hashes, hashes[order])
        token_counts = cache.sizes[cache_indices][word_ids]
        return (
            cache.ids[ranges(cache.starts[cache_indices][word_ids], token_counts)],
            lengths_to_offsets(token_counts)[words.bounds],
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if np.array_equal(
            self._ids(_PROBE_TEXT),
            np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()]),
        ):
            # A dedicated separator token allows tokenising many words in one call and splitting the result by word.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._separator = self._tokenizer.token_to_id("\n")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )

    def _learn(
        self, hashes: np.ndarray, words: WordSpans, word_positions: np.ndarray
    ) -> _WordTokenCache:
        """Return the cache extended with any new words, given sorted hashes and one position in ``words`` per hash."""
        cache = self._known
        insert_positions = np.searchsorted(cache.hashes, hashes)
        is_new = np.searchsorted(cache.hashes, hashes, side="right") == insert_positions
        if not is_new.any():
            return cache
        ids, token_counts = self._spell(words, word_positions[is_new])
        new_entries = (
            hashes[is_new],
            len(cache.ids) + lengths_to_offsets(token_counts)[:-1],
            token_counts,
        )
        merged = (
            np.insert(old, insert_positions[is_new], new)
            for old, new in zip(cache[:3], new_entries, strict=True)
        )
        cache = _WordTokenCache(*merged, np.concatenate([cache.ids, ids]))
        if len(cache.ids) <= _MAX_CACHED_TOKEN_IDS:
            self._known = cache
        return cache

    def _spell(
        self, words: WordSpans, word_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise the selected words and return their concatenated token ids and per-word token counts."""
        lengths = words.lengths[word_positions] + 1
        lines = words.codes[ranges(words.starts[word_positions], lengths)]
        bounds = lengths_to_offsets(lengths)
        lines[bounds[1:] - 1] = ord("\n")
        batches = np.split(lines, bounds[_WORDS_PER_CALL:-1:_WORDS_PER_CALL])
        ids = np.concatenate([self._ids(batch.tobytes().decode()) for batch in batches])
        ends = np.flatnonzero(ids == self._separator)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
