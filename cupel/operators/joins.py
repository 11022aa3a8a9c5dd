"""Lookup joins for a star schema.

All are left joins: unmatched rows are kept, null keys never match, and duplicate lookup keys fan out the
matching rows. Spark broadcasts lookup tables that are small enough; otherwise hot keys are salted.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit
from pyspark.sql.types import StringType

from cupel.functions import match_key, parse_integer
from cupel.operators.skew import find_hot_keys, find_hot_keys_per_column, skewed_join
from cupel.scratch import materialize_if_large
from cupel.session import run_concurrently
from cupel.sizes import fits_broadcast

_JOIN_KEY = "_key"


class DuplicateKeyError(ValueError):
    """Raised when a lookup that requires unique keys contains a duplicate."""


@dataclass(frozen=True)
class Lookup:
    """Specification of a join to a lookup table.

    String keys match regardless of case and trailing spaces. When one key is a string and the other numeric, the
    string is parsed as an integer, so ``'00042'`` matches 42 and ``'PENDING'`` matches nothing.

    Attributes:
        table: The lookup table.
        key: The join key column in the lookup table.
        via: The foreign key column in the table being enriched.
        columns: The lookup columns to add.
        require_unique: Raise ``DuplicateKeyError`` instead of letting a duplicate key fan out rows.
    """

    table: DataFrame
    key: str
    via: str
    columns: Sequence[str]
    require_unique: bool = False


def _normalize_join_keys(df: DataFrame, lookup: Lookup) -> tuple[Column, Column]:
    foreign_key = col(lookup.via)
    key = col(lookup.key)
    fk_is_string = isinstance(df.schema[lookup.via].dataType, StringType)
    key_is_string = isinstance(lookup.table.schema[lookup.key].dataType, StringType)
    if fk_is_string and key_is_string:
        return match_key(foreign_key), match_key(key)
    return parse_integer(foreign_key) if fk_is_string else foreign_key, (
        parse_integer(key) if key_is_string else key
    )


def _check_unique(lookup_df: DataFrame, key_name: str) -> None:
    duplicate = (
        lookup_df.groupBy(_JOIN_KEY)
        .count()
        .filter(col(_JOIN_KEY).isNotNull() & (col("count") > 1))
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"{key_name} {duplicate[_JOIN_KEY]!r} occurs {duplicate['count']} times"
        )


def lookup_attributes(
    df: DataFrame,
    *lookups: Lookup,
    evenly_keyed: bool = False,
    bucketed: bool = False,
    used_up: Collection[str] = (),
) -> DataFrame:
    """Left join the columns of each lookup onto ``df``; they are null for unmatched rows.

    Args:
        evenly_keyed: Assume ``df`` has no key skew and skip the scan that detects its hot keys.
        bucketed: See ``skewed_join``.
        used_up: ``via`` columns to drop at their last lookup, so that they are not written into buckets.
    """
    foreign_keys, lookup_dfs = [], []
    for lookup in lookups:
        foreign_key, key = _normalize_join_keys(df, lookup)
        foreign_keys.append(foreign_key)
        lookup_dfs.append(lookup.table.select(key.alias(_JOIN_KEY), *lookup.columns))
    shuffle_indices = [
        i for i, lookup_df in enumerate(lookup_dfs) if not fits_broadcast(lookup_df)
    ]
    sample_indices = [] if evenly_keyed else shuffle_indices
    hot_keys = dict(
        zip(
            sample_indices,
            find_hot_keys_per_column(df, [foreign_keys[i] for i in sample_indices]),
            strict=True,
        )
    )

    result, prev_key_source = df, None
    # A hot key in one lookup table fans out its rows, making it hot for later lookups on the same column.
    fanout_keys_by_col: dict[str, list] = {}
    for i, (lookup, foreign_key, lookup_df) in enumerate(
        zip(lookups, foreign_keys, lookup_dfs, strict=True)
    ):
        if lookup.require_unique:
            _check_unique(lookup_df, lookup.key)
        left_hot = hot_keys.get(i, [])
        right_hot = (
            [
                value
                for value in find_hot_keys(lookup_df, _JOIN_KEY)
                if value is not None
            ]
            if i in shuffle_indices
            else []
        )
        fanout_keys = fanout_keys_by_col.setdefault(lookup.via, [])
        # Consecutive lookups on the same key reuse the join key column, so they share one shuffle.
        key_source = lookup.via, lookup_df.schema[_JOIN_KEY].dataType
        keyed_df = (
            result
            if key_source == prev_key_source
            else result.withColumn(_JOIN_KEY, foreign_key)
        )
        prev_key_source = key_source
        if lookup.via in used_up and all(
            later.via != lookup.via for later in lookups[i + 1 :]
        ):
            keyed_df = keyed_df.drop(lookup.via)
        result = skewed_join(
            keyed_df,
            lookup_df,
            _JOIN_KEY,
            "left",
            left_hot=left_hot + fanout_keys,
            right_hot=right_hot,
            bucketed=bucketed,
        )
        fanout_keys.extend(right_hot)
    return result.drop(_JOIN_KEY)


def integrate_sources(
    master: DataFrame,
    key: str,
    sources: Sequence[tuple[DataFrame, str]],
    require_unique: bool = False,
) -> DataFrame:
    """Enrich a master table, which has one row per key, with all attributes from other source systems.

    Args:
        sources: Each source table with the name of its id column. Rows with no match in the master are dropped.
    """
    lookups = [
        Lookup(
            table,
            id_col,
            key,
            [name for name in table.columns if name != id_col],
            require_unique,
        )
        for table, id_col in sources
    ]
    return lookup_attributes(master, *lookups, evenly_keyed=True)


def resolve_surrogate_keys(
    fact: DataFrame, *dimensions: Lookup, bucketed: bool = False
) -> DataFrame:
    """Replace a fact table's natural keys with the columns looked up in its dimensions."""
    natural_keys = [dimension.via for dimension in dimensions]
    return lookup_attributes(
        fact, *dimensions, bucketed=bucketed, used_up=natural_keys
    ).drop(*natural_keys)


def find_orphans(
    fact: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return the fact rows unmatched in at least one dimension, once each, joined to the dimensions that do match.

    Surrogate keys are normally contiguous. For such a dimension, the referential integrity check is a range
    filter, so only the orphans are joined. The dimensions are read twice and the fact table once.

    Args:
        dimensions: Maps an output column prefix to a dimension and the integer key it shares with the fact table.
    """
    flagged = fact
    is_orphan = lit(False)
    lookups = []
    stats_dfs = [
        dim.agg(F.min(key), F.max(key), count_distinct(key)).fillna(0)
        for dim, key in dimensions.values()
    ]
    key_stats = run_concurrently(
        fact.sparkSession, [stats_df.first for stats_df in stats_dfs]
    )
    for (prefix, (dimension, key)), (min_key, max_key, key_count) in zip(
        dimensions.items(), key_stats, strict=True
    ):
        if key_count == max_key - min_key + 1:
            has_match = col(key).between(min_key, max_key)
        else:
            dim_keys = dimension.select(key, lit(True).alias(f"_has_{key}")).distinct()
            flagged = lookup_attributes(
                flagged, Lookup(dim_keys, key, key, dim_keys.columns[1:])
            )
            has_match = dim_keys.columns[1]
        is_orphan |= ~coalesce(has_match, lit(False))
        prefixed = dimension.toDF(*(prefix + name for name in dimension.columns))
        lookups.append(Lookup(prefixed, prefix + key, key, prefixed.columns))
    return lookup_attributes(
        materialize_if_large(flagged.filter(is_orphan).select(*fact.columns)), *lookups
    )
