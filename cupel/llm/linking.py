"""Link group members that pass a pairwise test, without enumerating every pair in a group.

Each task processes a *tile* of bounded size, skips pairs that are already connected, and emits one edge per member.
A group too large for one tile is hash-partitioned across several, and a few *anchor* members are replicated to all of
them. Members linked to the same anchor are connected without a direct comparison, so large clusters of near-duplicates
take linear work. Only the remaining *unmatched* members are then compared with the whole group, block by block, which
makes the result exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cupel.llm.frames import materialize_to_scratch
from cupel.llm.words import run_starts, iter_slices
from cupel.operators.components import connected_components
from cupel.operators.skew import skewed_join

# Takes the rows of some tiles and returns a function that maps two row-index arrays to the positions of matching pairs.
PairTest = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_ANCHORS, _MAX_ANCHOR_LOAD = 16, 0.5
_NO_ANCHOR = np.iinfo(np.int64).max


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, pair_test: PairTest
) -> DataFrame:
    """Return (``id``, ``root``) edges that form the same connected components as all matching pairs within groups.

    Args:
        members: Columns ``group``, ``id`` and ``load`` (the fraction of a tile the member occupies). Scanned twice.
        payloads: ``id`` and the text or binary columns that ``pair_test`` reads.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), _tile_count(col("load")).alias("tiles")
    )
    sized_members = skewed_join(
        members, materialize_to_scratch(group_sizes.filter(col("size") > 1)), "group"
    )
    anchor_fraction = least(_ANCHORS / col("size"), _MAX_ANCHOR_LOAD / col("tiles"))
    is_anchor = xxhash64("id", "group") / 2.0**64 + 0.5 < anchor_fraction
    primary_bucket = _hash_bucket(col("tiles"))
    buckets = when(is_anchor, sequence(lit(0), col("tiles") - 1)).otherwise(
        array(primary_bucket)
    )
    assignments = sized_members.withColumn("part", explode(buckets)).select(
        "group",
        "id",
        "load",
        ((col("tiles") > 1) & (col("part") == primary_bucket)).alias("is_open"),
        *_tile_assignment(
            xxhash64("group", "part"),
            leads=lit(True),
            follows=lit(True),
            is_anchor=is_anchor,
        ),
    )
    first_pass = materialize_to_scratch(
        _connect_within_tiles(assignments, payloads, pair_test).filter(
            col("is_open") | (col("id") != col("root"))
        )
    )
    edges = first_pass.select("id", "root")
    multi_tile_members = first_pass.filter("is_open")
    if multi_tile_members.isEmpty():
        return edges
    return edges.union(
        _connect_within_tiles(
            _build_unmatched_tiles(multi_tile_members), payloads, pair_test
        ).select("id", "root")
    )


def find_components(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Run ``connected_components`` on (``id``, ``root``) edges, contracting each partition first to save iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = np.concatenate(
            [
                np.empty((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ],
            axis=1,
        )
        ids, endpoints = np.unique(pairs, return_inverse=True)
        parents = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            parents = _find_roots(parents)
            endpoints = parents[endpoints]
        yield pa.record_batch({"id": ids, "root": ids[parents]})

    distinct_edges = materialize_to_scratch(
        edges.filter(col("id") != col("root")).distinct()
    )
    num_partitions = 1 + distinct_edges.count() // links_per_task
    return connected_components(
        distinct_edges.coalesce(num_partitions).mapInArrow(
            contract_partition, "id long, root long"
        )
    )


def _tile_count(load: Column) -> Column:
    return ceil(F.sum(load))


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("group", "id", num_buckets), num_buckets)


def _tile_assignment(
    tile: Column, leads: Column, follows: Column, is_anchor: Column
) -> list[Column]:
    """Build the tile assignment columns. Within a tile, each ``leads`` row is compared with later ``follows`` rows."""
    return [
        tile.alias("tile"),
        leads.alias("leads"),
        follows.alias("follows"),
        is_anchor.alias("is_anchor"),
    ]


def _build_unmatched_tiles(multi_tile_members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of unmatched members with itself and with every other block in its group."""
    load, anchor = col("load"), col("anchor")
    anchor_clusters = multi_tile_members.groupBy("group", "anchor").agg(
        F.sum(load).alias("load")
    )
    largest_cluster = F.max(when(anchor.isNotNull(), struct(load, anchor)))
    matched_load = coalesce(largest_cluster["load"], lit(0.0))
    group_stats = anchor_clusters.groupBy("group").agg(
        largest_cluster["anchor"].alias("main"),
        greatest(ceil(F.sum(load) - matched_load), lit(1)).alias("stray_blocks"),
        ceil(matched_load).alias("other_blocks"),
        (largest_cluster.isNull() | (count("*") > 1)).alias("has_strays"),
    )
    members = skewed_join(
        multi_tile_members,
        materialize_to_scratch(group_stats.filter("has_strays")),
        "group",
    )
    unmatched_blocks = col("stray_blocks")
    matched_blocks = col("other_blocks")
    block = when(
        anchor == col("main"), unmatched_blocks + _hash_bucket(matched_blocks)
    ).otherwise(_hash_bucket(unmatched_blocks))
    last_paired_block = (
        when(block < unmatched_blocks, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1
    )
    replicated = members.withColumn(
        "partner", explode(sequence(lit(0), last_paired_block))
    )
    paired_block = col("partner")
    tile = xxhash64("group", least(block, paired_block), greatest(block, paired_block))
    return replicated.select(
        "id",
        *_tile_assignment(
            tile,
            leads=block <= paired_block,
            follows=block >= paired_block,
            is_anchor=lit(False),
        ),
    )


def _connect_within_tiles(
    assignments: DataFrame, payloads: DataFrame, pair_test: PairTest
) -> DataFrame:
    """For each assignment, return the minimum id (``root``) and minimum ``anchor`` of its component within the tile."""
    passthrough_schema = assignments.drop(
        "tile", "leads", "follows", "is_anchor"
    ).schema
    passthrough_columns = passthrough_schema.names
    payload_columns = payloads.drop("id").columns

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_tiles(iter_slices(batches, *payload_columns)):
            ids = rows["id"].to_numpy()
            labels = _label_components(rows, pair_test(rows))
            anchors = _min_by_label(
                labels, np.where(rows["is_anchor"].to_numpy(), ids, _NO_ANCHOR)
            )
            results = {
                "root": _min_by_label(labels, ids),
                "anchor": pa.array(anchors, mask=anchors == _NO_ANCHOR),
            }
            yield from pa.table(
                {name: rows[name] for name in passthrough_columns} | results
            ).to_batches()

    partitioned = (
        assignments.join(payloads, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("leads"), "id")
    )
    return partitioned.mapInArrow(
        connect_partition,
        f"{passthrough_schema.toNullable().toDDL()}, root long, anchor long",
    )


def _iter_complete_tiles(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_tables([buffer, batch])
        if last_tile_start := run_starts(buffer["tile"].to_numpy())[-1]:
            yield buffer[:last_tile_start]
            buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer


def _label_components(
    rows: pa.Table, find_matches: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a component label for each row. Each iteration merges one pivot row per tile with its matches."""
    tiles, leads, follows = (
        rows[name].to_numpy() for name in ("tile", "leads", "follows")
    )
    parents = np.arange(len(rows))
    pending = np.arange(len(rows))
    labels = np.arange(len(rows))
    while len(pending):
        tile_starts = run_starts(tiles[pending])
        tile_sizes = np.diff(tile_starts, append=len(pending))
        pivots = np.repeat(tile_starts, tile_sizes)
        is_unconnected = (labels != labels[pivots]) & leads[pending[pivots]]
        candidates = np.flatnonzero(is_unconnected & follows[pending])
        matched = candidates[
            find_matches(pending[pivots[candidates]], pending[candidates])
        ]
        parents[labels[matched]] = labels[pivots[matched]]
        still_pending = np.repeat(
            np.logical_or.reduceat(is_unconnected, tile_starts), tile_sizes
        )
        still_pending[tile_starts] = False
        pending = pending[still_pending]
        labels = parents[labels[still_pending]]
    return _find_roots(parents)


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents


def _min_by_label(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_values, labels, values)
    return min_values[labels]
