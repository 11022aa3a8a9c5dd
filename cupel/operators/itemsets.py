"""Frequent itemset mining with exact support counts, even when a few baskets contain nearly every item.

Two items that share ``n`` baskets also share one that is not among the ``n - 1`` largest baskets of either
(prefix filtering; Chaudhuri et al., 2006). An item's largest baskets are therefore skipped during candidate
generation and used only to verify candidate pairs generated from smaller baskets.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from cupel.operators.cleansing import drop_null_keys
from cupel.operators.skew import find_hot_keys, skewed_join
from cupel.scratch import store, materialize_if_large
from cupel.session import get_shuffle_partitions

# Baskets with more lines than this are large. They are collected in chunks of about this size, never as a whole.
CHUNK_ITEMS = 256


class Baskets:
    """Distinct items per basket, for mining itemsets that occur in at least ``min_support`` baskets."""

    def __init__(
        self,
        lines: DataFrame,
        basket_col: str,
        item_col: str,
        min_support: int,
        chunk_size: int = CHUNK_ITEMS,
    ) -> None:
        self._min_baskets = min_support
        self._chunk_items = chunk_size
        lines = (
            drop_null_keys(lines, [basket_col, item_col])
            .select(basket_col, item_col)
            .toDF("basket", "item")
        )
        large_baskets = store(
            lines.groupBy("basket").count().filter(col("count") > chunk_size)
        )
        self._large_members = None
        if not large_baskets.isEmpty():
            self._large_members = store(
                skewed_join(lines, large_baskets, "basket", "left_semi").distinct()
            )
            lines = skewed_join(lines, large_baskets, "basket", "left_anti")
        self._small = store(
            lines.groupBy("basket").agg(sort_array(collect_set("item")).alias("items"))
        )
        self._large = large_baskets

    def count(self) -> DataFrame:
        """Return a single-row DataFrame with the number of baskets."""
        return (
            self._small.select("basket")
            .union(self._large.select("basket"))
            .agg(F.count("*"))
        )

    @cached_property
    def frequent_items(self) -> DataFrame:
        """Each frequent ``item`` with its support count in ``baskets``."""
        items = self._small.select(explode("items").alias("item"))
        if self._large_members is not None:
            items = items.union(self._large_members.select("item"))
        return materialize_if_large(self._frequent(items, "item"))

    @cached_property
    def frequent_pairs(self) -> DataFrame:
        """Frequent pairs (``first`` < ``second``) with the support count of the pair (``baskets``) and of each item."""
        pairs = result = store(self._frequent(self._pair_sightings, "first", "second"))
        for side in ("first", "second"):
            item_support = self.frequent_items.toDF(side, f"{side}_baskets")
            result = skewed_join(
                result, item_support, side, left_hot=find_hot_keys(pairs, side)
            )
        return result.select(*pairs.columns, "first_baskets", "second_baskets")

    def frequent_sets(self) -> DataFrame:
        """Return the sorted ``items`` and support count (``baskets``) of each frequent itemset of size two or more.

        An itemset is stored as a prefix (``stem``) and a ``last`` item. Each level adds one item by joining two
        frequent itemsets with the same prefix in the same basket (Apriori; Agrawal and Srikant, 1994).
        """
        # Use the less frequent item as the prefix, since a very frequent one would have too many extensions.
        first_is_rarer = col("first_baskets") <= col("second_baskets")
        less_frequent = when(first_is_rarer, col("first")).otherwise(col("second"))
        more_frequent = when(first_is_rarer, col("second")).otherwise(col("first"))
        frequent = store(
            self.frequent_pairs.withColumns(
                {"stem": array(less_frequent), "last": more_frequent}
            )
        )
        occurrences = skewed_join(self._pair_sightings, frequent, ["first", "second"])
        levels = [frequent]
        while not frequent.groupBy("stem").count().filter(col("count") > 1).isEmpty():
            candidates = materialize_if_large(
                _extend_itemsets(store(occurrences.select("basket", "stem", "last")))
            )
            frequent = store(self._frequent(candidates, "stem", "last"))
            occurrences = skewed_join(
                candidates, frequent, ["last", "stem"], "left_semi"
            )
            levels.append(frequent)
        items = sort_array(array_append("stem", col("last"))).alias("items")
        return reduce(
            DataFrame.union, (level.select(items, "baskets") for level in levels)
        )

    def _frequent(self, occurrences: DataFrame, *keys: str) -> DataFrame:
        support_counts = occurrences.groupBy(*keys).agg(F.count("*").alias("baskets"))
        return support_counts.filter(col("baskets") >= self._min_baskets)

    @cached_property
    def _pair_sightings(self) -> DataFrame:
        """Pair occurrences (``basket``, ``first``, ``second``), guaranteed complete only for frequent pairs."""
        basket_items = self._large_members
        if basket_items is None:
            return _pairs_within_chunks(self._small)
        with_size = store(
            skewed_join(
                basket_items,
                basket_items.groupBy("basket").agg(F.count("*").alias("size")),
                "basket",
            )
        )
        largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked = with_size.withColumn("rank", row_number().over(largest_first))
        deferred = store(
            ranked.filter(col("rank") < self._min_baskets).select("basket", "item")
        )
        chunks = self._chunks(with_size.join(deferred, ["basket", "item"], "left_anti"))
        candidates = (
            _pairs_within_chunks(self._small)
            .union(_pairs_within_chunks(chunks))
            .union(_pairs_across_chunks(chunks))
        )
        return candidates.unionByName(
            store(_verify_candidate_pairs(candidates, deferred, basket_items))
        )

    def _chunks(self, basket_items: DataFrame) -> DataFrame:
        chunk_id = pmod(xxhash64("item"), ceil(col("size") / self._chunk_items))
        frequent = skewed_join(basket_items, self.frequent_items, "item", "left_semi")
        grouped = frequent.groupBy("basket", chunk_id.alias("chunk"))
        return store(grouped.agg(sort_array(collect_list("item")).alias("items")))


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select(
        "basket", "items", posexplode("items").alias("index", "first")
    )
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    return exploded.select("basket", "first", explode(remaining_items).alias("second"))


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    later_chunks = chunks.filter(col("chunk") > 0).select(
        "basket",
        explode(sequence(lit(0), col("chunk") - 1)).alias("chunk"),
        col("items").alias("others"),
    )
    chunk_pairs = later_chunks.join(chunks, ["basket", "chunk"])
    return (
        chunk_pairs.repartition(
            get_shuffle_partitions(chunks.sparkSession), "basket", "items", "others"
        )
        .select("basket", "others", explode("items").alias("one"))
        .select("basket", "one", explode("others").alias("other"))
        .select(
            "basket",
            least("one", "other").alias("first"),
            greatest("one", "other").alias("second"),
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find occurrences of the candidate pairs in the baskets that prefix filtering skipped for either item."""
    pairs = store(candidates.select("first", "second").distinct())
    matches = []
    for side, other_side in (("first", "second"), ("second", "first")):
        probes = skewed_join(pairs, deferred.withColumnRenamed("item", side), side)
        matches.append(
            probes.join(
                basket_items.withColumnRenamed("item", other_side),
                ["basket", other_side],
                "left_semi",
            )
        )
    return reduce(DataFrame.unionByName, matches).distinct()


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    same_prefix = occurrences.join(
        occurrences.withColumnRenamed("last", "next"), ["basket", "stem"]
    )
    return same_prefix.filter(col("last") < col("next")).select(
        "basket",
        array_append("stem", col("last")).alias("stem"),
        col("next").alias("last"),
    )
