"""As-of join between events and the record version valid on each event date.

Versions may overlap, so they are first flattened into disjoint validity intervals. Each event then matches
at most one version, so the large table needs only a single join and no ranking afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    inline,
    lead,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from cupel.functions import divide_whole
from cupel.operators.skew import find_hot_keys, isin_null_safe, skewed_join
from cupel.scratch import store

# Sentinel epoch day for open-ended intervals, later than any real date.
_OPEN_END_DAY = 2**31 - 1

# Intervals are binned by period, so an event is not compared with a key's entire history. Period numbers wrap
# around after a cycle, which caps the number of bins for an open-ended interval. Hot keys have enough events
# to justify more bins, so they use shorter periods.
_CYCLE_DAYS = 2048
_PERIOD_DAYS = 512
_HOT_PERIOD_DAYS = 16


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    start: str,
    end: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``start`` and ``columns`` from the version valid on each event's date, or nulls if there is none.

    Both bounds are inclusive and a null end is open-ended. If several versions are valid, the one with the latest
    start is used, with ties broken by the greatest ``columns``. Null keys, event dates and starts never match.
    """
    intervals = _build_disjoint_intervals(
        _candidate_intervals(versions, key, start, end, columns), key
    )
    hot_keys = find_hot_keys(events, key)
    period_days = when(isin_null_safe(col(key), hot_keys), _HOT_PERIOD_DAYS).otherwise(
        _PERIOD_DAYS
    )

    def to_period(epoch_day: Column) -> Column:
        return divide_whole(pmod(epoch_day, lit(_CYCLE_DAYS)), period_days)

    first_start = col("_from") - pmod("_from", period_days)
    period_starts = sequence(
        first_start, least("_until", first_start + _CYCLE_DAYS) - 1, period_days
    )
    binned = intervals.withColumn("_start", explode(period_starts)).withColumn(
        "_period", to_period(col("_start"))
    )

    event_day = unix_date(day)
    in_interval = (col("_from") <= event_day) & (event_day < col("_until"))
    binned_events = events.withColumn("_period", to_period(event_day))
    joined = skewed_join(
        binned_events,
        store(binned.drop("_start")),
        [key, "_period"],
        "left",
        condition=in_interval,
        left_hot=hot_keys,
    )
    return joined.select(*events.columns, "_version.*")


def _candidate_intervals(
    versions: DataFrame, key: str, start: str, end: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``[_opens, _closes)`` for each ``_version`` that ends after all higher-ranked ones with the same start.

    This leaves only a few candidates per key and start date, regardless of how many versions the key has.
    """
    start_day = unix_date(start)
    end_day = coalesce(unix_date(end) + 1, lit(_OPEN_END_DAY))
    intervals = (
        versions.filter(col(key).isNotNull() & (start_day < end_day))
        .groupBy(key, start_day.alias("_opens"), end_day.alias("_closes"))
        .agg(F.max(struct(start, *columns)).alias("_version"))
    )
    window = Window.partitionBy(key, "_opens").orderBy(desc("_version"))
    return intervals.withColumn("_reach", F.max("_closes").over(window)).filter(
        col("_closes") == col("_reach")
    )


def _build_disjoint_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Build disjoint day intervals ``[_from, _until)`` per key, each with its highest-ranked ``_version``.

    A key's start and end dates split time into numbered slots. As in a segment tree, each version is a candidate
    in a few aligned blocks of 1, 2, 4, ... slots that cover it, and each slot takes the best candidate from the
    blocks that contain it. This is O(n log n) for n versions, compared with O(n^2) for pairwise comparison.
    """
    key_window = Window.partitionBy(key)
    endpoints = (
        intervals.withColumn("_from", explode(array("_opens", "_closes")))
        .withColumn("_slot", dense_rank().over(key_window.orderBy("_from")) - 1)
        .withColumn(
            "_end_slot",
            F.max("_slot").over(Window.partitionBy(key, "_opens", "_closes")),
        )
        .withColumn("_longest", F.max(col("_end_slot") - col("_slot")).over(key_window))
        .withColumn("_level", explode(sequence(lit(0), length(F.bin("_longest")) - 1)))
    )
    entries = endpoints.select(
        key, "_from", "_version", "_level", inline(_segment_tree_entries())
    ).dropna(subset="_block")
    best_version = F.max(when(col("_bids"), col("_version"))).over(
        Window.partitionBy(key, "_level", "_block")
    )
    return (
        entries.withColumn("_version", best_version)
        .filter(~col("_bids"))
        .groupBy(key, "_from")
        .agg(F.max("_version").alias("_version"))
        .withColumn("_until", lead("_from").over(key_window.orderBy("_from")))
        .filter(col("_version").isNotNull())
    )


def _segment_tree_entries() -> Column:
    """Build one level's entries: a query for the endpoint's block and updates for its version's outermost full blocks."""
    block_size = F.pow(lit(2), "_level")
    first_block = ceil(col("_slot") / block_size)
    last_block = floor(col("_end_slot") / block_size) - 1

    def make_entry(block: Column, is_update: bool) -> Column:
        return struct(block.alias("_block"), lit(is_update).alias("_bids"))

    return array(
        make_entry(floor(col("_slot") / block_size), is_update=False),
        make_entry(when(first_block <= last_block, first_block), is_update=True),
        make_entry(when(first_block < last_block, last_block), is_update=True),
    )
