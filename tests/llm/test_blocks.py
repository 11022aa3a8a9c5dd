"""Tests that messages reach their shards and replies preserve request order, with and without relays."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cupel.llm.blocks import (
    BLOCK,
    MESSAGE_SCHEMA,
    SHARD,
    ShuffleRoute,
    unpack_messages,
    build_replies,
    choose_shuffle_route,
)
from cupel.llm.words import SLICE_BYTES

BLOCKS, SHARDS, ENTRIES = 12, 23, 200


def make_shard_requests(spark, route: ShuffleRoute) -> DataFrame:
    """Build requests in which each block sends its own range of consecutive IDs to random shards."""

    def send(block: pa.Table) -> pa.Table:
        block_id = block["id"][0].as_py()
        shards = np.sort(np.random.default_rng(block_id).integers(SHARDS, size=ENTRIES))
        return route.send(
            block_id, shards, block_id * ENTRIES + np.arange(ENTRIES), shards
        )

    return spark.range(BLOCKS).groupBy("id").applyInArrow(send, MESSAGE_SCHEMA)


@pytest.mark.parametrize("district", [1, 4, 50])
def test_replies_come_from_target_shard_in_request_order(spark, district):
    def echo(messages: pa.Table) -> pa.Table:
        (ids, target_shards), bounds = unpack_messages(messages, 2)
        return build_replies(
            messages,
            bounds,
            lambda idx: [ids[idx], target_shards[idx] == messages[SHARD][0].as_py()],
        )

    route = ShuffleRoute(district)
    replies_df = route.ask(
        make_shard_requests(spark, route),
        lambda df: df.groupBy(SHARD).applyInArrow(echo, MESSAGE_SCHEMA),
    )
    (ids, is_correct_shard), _ = unpack_messages(
        replies_df.toArrow().sort_by([(BLOCK, "ascending"), (SHARD, "ascending")]), 2
    )
    assert ids.tolist() == list(range(BLOCKS * ENTRIES))
    assert is_correct_shard.all()


def test_relays_reduce_message_count(spark):
    route = ShuffleRoute(4)
    requests_df = make_shard_requests(spark, route)
    assert (requests_df.count(), route.deliver(requests_df).count()) == (
        BLOCKS * 6,
        4 * SHARDS,
    )


def test_route_avoids_tiny_messages_at_100_tb():
    num_shards = 10**14 // SLICE_BYTES // 4
    shards_per_relay = choose_shuffle_route(num_shards).district
    assert SLICE_BYTES / max(shards_per_relay, num_shards / shards_per_relay) > 500
    assert choose_shuffle_route(16) == ShuffleRoute(1)
