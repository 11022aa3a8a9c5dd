"""Pack examples into training sequences under three simultaneous limits, using vector bin packing.

Each sequence has a maximum number of tokens, segments and loss tokens (tokens that contribute to the loss). The
dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time, always choosing the segment whose demand
vector best aligns with the remaining capacity. A sequence low on loss budget therefore favours long prompts, and one
low on segment slots favours long segments.

Each task tokenizes and packs its own rows using a bounded pool, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cupel.llm.frames import broadcast, column
from cupel.llm.tokens import TOKEN_DTYPE, Encoder
from cupel.llm.words import iter_slices

_NUMERIC_COLUMNS = (
    "id",
    "start",
    "length",
    "doc_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
)

# Segments to buffer before packing. Those in the least-filled sequences carry over, up to a quarter of the pool.
_SEGMENT_POOL_SIZE = 2048


class SequenceLimits(NamedTuple):
    """Capacity limits for one training sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class _Segment(NamedTuple):
    id: int | None
    start: int
    length: int
    doc_tokens: int
    loss_tokens: int
    token_ids: bytes


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenize the examples and pack them into sequences, returning one row per segment.

    An example consists of its prompt, its text and ``eos_token_id``; the prompt is excluded from the loss. It is
    split only where it would not fit in an empty sequence, and each token belongs to exactly one segment. A null
    prompt or text is treated as empty. Every row is packed, even with a duplicate or null id. Other columns are
    dropped.

    Returns:
        ``id_column``; ``start``, the segment's token offset in the example; ``length``; ``doc_tokens``, the example's
        token count; ``loss_tokens``, the number of trailing tokens in the segment that contribute to the loss;
        ``sequence_id``, unique but not consecutive; ``offset`` in the sequence, contiguous from 0; and
        ``token_ids``, as little-endian unsigned 32-bit integers.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    encoder = broadcast(examples.sparkSession, Encoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_batches = (
            _split_into_segments(rows, encoder.value, eos_token_id, limits)
            for rows in iter_slices(batches, "prompt", "text")
        )
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for sequences in _pack_segment_stream(segment_batches, limits):
            yield _rows(sequences, sequence_ids)

    prompt = column(prompt_column) if prompt_column else lit("")
    input_df = examples.select(
        column(id_column).cast("long"), prompt, column(text_column)
    ).toDF("id", "prompt", "text")
    schema = (
        ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", token_ids binary"
    )
    # Sort so that a retried task builds the same sequences regardless of input row order.
    packed_df = input_df.sortWithinPartitions(*input_df.columns).mapInArrow(
        pack_partition, schema
    )
    return packed_df.withColumnRenamed("id", id_column)


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items, one per column of ``demands``, using the dot-product heuristic. Ties go to the earlier item.

    The raw dot product favours large items, which works best with one binding constraint. With several, the direction
    of the demand vector matters more, so unit vectors are also tried unless the first packing is near the lower bound.
    """
    fractions = demands / capacity[:, None]
    if (fractions > 1).any():
        raise ValueError("an item exceeds an empty bin")
    bins = _pack_bins_greedily(demands, capacity, fractions)
    if len(bins) <= 1.01 * fractions.sum(axis=1).max() + 1:
        return bins
    return min(
        bins,
        _pack_bins_greedily(
            demands, capacity, fractions / np.linalg.norm(fractions, axis=0)
        ),
        key=len,
    )


def _pack_bins_greedily(
    demands: np.ndarray, capacity: np.ndarray, vectors: np.ndarray
) -> list[list[int]]:
    """Start each bin with the largest unpacked item, then keep adding the best match for the remaining capacity."""
    sizes = (demands / capacity[:, None]).sum(axis=0)
    weights = vectors / capacity[:, None]
    pending, bins = np.ones(len(sizes), bool), []
    while pending.any():
        free_capacity = capacity.copy()
        fits = pending.copy()
        bin_items = []
        while fits.any():
            best = int(
                np.where(
                    fits, free_capacity @ weights if bin_items else sizes, -1
                ).argmax()
            )
            bin_items.append(best)
            free_capacity -= demands[:, best]
            pending[best] = fits[best] = False
            fits &= (demands <= free_capacity[:, None]).all(axis=0)
        bins.append(bin_items)
    return bins


def _split_into_segments(
    rows: pa.Table, encoder: Encoder, eos_token_id: int, limits: SequenceLimits
) -> Iterator[_Segment]:
    encoded = map(encoder.encode, (rows["prompt"], rows["text"]))
    prompts, texts = (np.split(ids, offsets[1:-1]) for ids, offsets in encoded)
    eos = np.array([eos_token_id], TOKEN_DTYPE)
    for example_id, prompt, text in zip(
        rows["id"].to_pylist(), prompts, texts, strict=True
    ):
        ids, start = np.concatenate([prompt, text, eos]), 0
        while start < len(ids):
            loss_start = max(start, len(prompt))
            end = min(start + limits.tokens, loss_start + limits.loss_tokens, len(ids))
            yield _Segment(
                example_id,
                start,
                end - start,
                len(ids),
                max(0, end - loss_start),
                ids[start:end].tobytes(),
            )
            start = end


def _pack_segment_stream(
    segment_batches: Iterable[Iterable[_Segment]], limits: SequenceLimits
) -> Iterator[list[list[_Segment]]]:
    """Buffer segments into bounded pools and yield the completed sequences from each pool."""
    pool: list[_Segment] = []
    for segment in (segment for batch in segment_batches for segment in batch):
        pool.append(segment)
        if len(pool) >= max(
            _SEGMENT_POOL_SIZE, 8 * min(limits.segments, limits.tokens)
        ):
            sequences = sorted(
                _pack_pool(pool, limits), key=_count_tokens, reverse=True
            )
            max_carryover, pool = len(pool) // 4, []
            while (
                _count_tokens(sequences[-1]) < limits.tokens
                and len(pool) + len(sequences[-1]) <= max_carryover
            ):
                pool += sequences.pop()
            yield sequences
    if pool:
        yield _pack_pool(pool, limits)


def _pack_pool(pool: list[_Segment], limits: SequenceLimits) -> list[list[_Segment]]:
    demands = np.array(
        [(segment.length, 1, segment.loss_tokens) for segment in pool]
    ).T.copy()
    return [
        [pool[item] for item in bin_items]
        for bin_items in pack_bins(demands, np.array(limits))
    ]


def _count_tokens(sequence: list[_Segment]) -> int:
    return sum(segment.length for segment in sequence)


def _rows(
    sequences: list[list[_Segment]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for sequence in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for segment in sequence:
            rows.append(
                segment._asdict() | {"sequence_id": sequence_id, "offset": offset}
            )
            offset += segment.length
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("token_ids", pa.binary())]
    )
    return pa.RecordBatch.from_pylist(rows, schema)
