"""Shuffle per-word data for a corpus at a cost of a few bytes per word.

A Spark row per word costs ten times as much as the word itself. Instead, documents are grouped into *blocks* and
keys into *shards*, and one row (a *message*) holds all data from a block to a shard, or back, as compressed
arrays. Keys are deduplicated within a block, so even a hot key that makes up a third of the corpus appears once
per block. The block and shard counts scale with the corpus, which keeps group sizes constant. When there are so
many shards that a block has little data for each, messages are routed through relays (see ``ShuffleRoute``).
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from cupel.llm.words import SLICE_BYTES, lengths_to_offsets, run_starts

BLOCK, SHARD = "block", "shard"
MESSAGE_SCHEMA = "block long, shard long, arrays binary"

_RELAY = "relay"
_BLOCKS_PER_SHARD = 4

# Below this much text per message, packing the message costs more than shuffling its entries twice.
_TEXT_BYTES_PER_MESSAGE = 1024

# For parallelism, a small corpus is still split into up to this many groups of at least this many bytes.
_FEW_GROUPS, _SMALL_GROUP_BYTES = 16, 1 << 18


class PartitionLayout(NamedTuple):
    """The number of blocks and shards that a corpus is partitioned into."""

    blocks: int
    shards: int


def plan_partition_layout(
    docs: DataFrame, block_bytes: int = SLICE_BYTES
) -> PartitionLayout:
    """Measure the size of the ``text`` column and choose the block and shard counts from it."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 1
    )
    min_groups = min(_FEW_GROUPS, math.ceil(total_bytes / _SMALL_GROUP_BYTES))
    num_blocks = math.ceil(total_bytes / block_bytes)
    return PartitionLayout(
        max(num_blocks, min_groups),
        max(math.ceil(num_blocks / _BLOCKS_PER_SHARD), min_groups),
    )


def assign_blocks(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each row a block by hashing ``id`` and ``text``, which is deterministic across passes and retries."""
    return docs.withColumn(BLOCK, pmod(xxhash64("id", "text"), lit(num_blocks)))


def cogroup_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by ``BLOCK`` or ``SHARD`` and apply ``func``. One may be derived from the other."""
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(key) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(func, schema)


class ShuffleRoute(NamedTuple):
    """Routes messages from blocks to shards and back, either directly or through one relay each way.

    Shards are split into groups of size ``district``, each with the same number of relays. A block sends one message
    per group, to one of its relays. A relay merges its input, which is as large as a shard's, and sends one message
    per shard. This limits fan-in and fan-out to a few thousand messages even with millions of shards.
    """

    district: int = 1

    def send(self, block: int, shards: np.ndarray, *arrays: np.ndarray) -> pa.Table:
        """Build a block's outgoing messages. The arrays must be sorted by shard."""
        if self.district == 1:
            return _split_by_shard(block, shards, arrays)
        return _split_by_shard(
            block, shards - shards % self.district, [*arrays, shards]
        )

    def deliver(self, sent: DataFrame) -> DataFrame:
        """Route the sent messages to their destination shards."""
        if self.district == 1:
            return sent

        def forward(messages: pa.Table) -> pa.Table:
            entries, _ = _open(messages.sort_by(BLOCK))
            *arrays, shards = entries[:, np.argsort(entries[-1], kind="stable")]
            return _split_by_shard(
                messages[BLOCK][0].as_py() % self.district, shards, arrays
            )

        return (
            self._with_relay(sent).groupBy(_RELAY).applyInArrow(forward, MESSAGE_SCHEMA)
        )

    def ask(
        self, sent: DataFrame, handler: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return a reply to each sent message. Each block may send only once.

        Args:
            handler: Maps each message received by a shard to a reply with one entry per request entry
                (see ``build_replies``).
        """
        replies = handler(self.deliver(sent))
        if self.district == 1:
            return replies
        return cogroup_by_key(
            self._with_relay(sent),
            self._with_relay(replies),
            _RELAY,
            _reorder_relay_replies,
            MESSAGE_SCHEMA,
        )

    def _with_relay(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            _RELAY, col(SHARD) - col(SHARD) % self.district + col(BLOCK) % self.district
        )


def choose_shuffle_route(
    num_shards: int, block_bytes: int = SLICE_BYTES
) -> ShuffleRoute:
    """Choose the cheaper of direct and relayed routing for the shard count. Both deliver the same entries."""
    return ShuffleRoute(
        1
        if block_bytes >= num_shards * _TEXT_BYTES_PER_MESSAGE
        else math.isqrt(num_shards)
    )


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer arrays. Bytes are grouped by significance, so small values compress well."""
    values = np.stack([array.astype("<u8", copy=False) for array in arrays])
    planes = values.view(np.uint8).reshape(len(arrays), -1, 8).transpose(0, 2, 1)
    return bytes([len(arrays)]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress packed arrays into a uint64 matrix with one row per array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 8, -1
    )
    value_bytes = np.empty((packed[0], planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        value_bytes[:, :, byte_index] = planes[:, byte_index]
    return value_bytes.view("<u8")[:, :, 0]


def unpack_messages(
    messages: pa.Table, num_arrays: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``num_arrays`` arrays concatenated across all messages, and each message's offsets into them."""
    unpacked = [unpack(packed) for packed in messages["arrays"].to_pylist()]
    entries = np.concatenate([np.empty((num_arrays, 0), np.uint64), *unpacked], axis=1)
    return entries, lengths_to_offsets([arrays.shape[1] for arrays in unpacked])


def build_replies(
    messages: pa.Table,
    offsets: np.ndarray,
    handler: Callable[[slice], Sequence[np.ndarray]],
) -> pa.Table:
    """Build one reply per message. ``handler`` is called with that message's slice of the unpacked arrays."""
    packed = [
        pack(handler(slice(start, end)))
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    return _build_message_table(
        messages[BLOCK].to_numpy(), messages[SHARD].to_numpy(), packed
    )


def _split_by_shard(
    block: int, shards: np.ndarray, arrays: Sequence[np.ndarray]
) -> pa.Table:
    starts = run_starts(shards)
    ends = starts + np.diff(starts, append=len(shards))
    packed = [
        pack([array[start:end] for array in arrays])
        for start, end in zip(starts, ends, strict=True)
    ]
    return _build_message_table(np.full(len(starts), block), shards[starts], packed)


def _open(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Call ``unpack_messages`` on a non-empty table, reading the array count from the first message's header byte."""
    return unpack_messages(messages, messages["arrays"][0].as_py()[0])


def _reorder_relay_replies(sent: pa.Table, replies: pa.Table) -> pa.Table:
    """Restore the shards' replies at a relay to the blocks' original request order."""
    sent = sent.sort_by(BLOCK)
    (entries, offsets), (replies_by_shard, _) = _open(sent), _open(
        replies.sort_by(SHARD)
    )
    reordered = np.empty_like(replies_by_shard)
    reordered[:, np.argsort(entries[-1], kind="stable")] = replies_by_shard
    return build_replies(
        sent, offsets, lambda message_slice: reordered[:, message_slice]
    )


def _build_message_table(
    blocks: np.ndarray, shards: np.ndarray, packed: list[bytes]
) -> pa.Table:
    arrays = pa.array(packed, pa.binary())
    return pa.table(
        {
            BLOCK: blocks.astype(np.int64),
            SHARD: shards.astype(np.int64),
            "arrays": arrays,
        }
    )
