"""Recommend products from clusters (the ``family`` column) of products bought by the same customers.

Clusters are found by label propagation on the bipartite customer-product graph (Barber and Clark, 2009). Every
purchase contributes to both the clustering and customer affinity. Products rank the same within a cluster for every
customer, so the exact top N are among the first few of each of the customer's clusters. Every step is thus linear in
the number of purchases: there is no customer-catalogue cross join and no self-join of a customer's products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    every,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from cupel.functions import match_key, total
from cupel.operators.numbering import assign_surrogate_key
from cupel.operators.sequences import add_running_total_by_key
from cupel.operators.skew import (
    SUBPARTITION,
    find_hot_keys_per_column,
    repartition_with_salt,
    isin_null_safe,
    replicate_rows,
    prepare_reusable_join,
    skewed_join,
)
from cupel.reports.customers import filter_valid_purchases
from cupel.scratch import store, materialize_if_large

# Weight of global popularity in the blended score.
_GLOBAL_POPULARITY_WEIGHT = 1 / 3

_INTERACTION_KEYS = ("product", "customer_id")
# Cluster IDs are product IDs, which start at 1. This sentinel represents the whole catalogue.
_CATALOGUE_CLUSTER_ID = 0
# Number of a cluster's products packed into one row for the candidate join.
_PAGE_SIZE = 32
_ROWS_PER_TASK = 1_500_000


def recommend_products(
    sales: DataFrame, cutoff: date, places: int = 10, passes: int = 3
) -> DataFrame:
    """For each buyer before ``cutoff``, return the top ``places`` products that they had not yet purchased.

    ``score`` is the probability that their next order line is that product: their share of lines in its cluster times
    its share of that cluster's buyers, blended with its share of all buyers. More ``passes`` yield larger clusters.
    """
    order_lines = filter_valid_purchases(sales).filter(
        (col("order_date") < lit(cutoff)) & col("product_number").isNotNull()
    )
    purchase_counts = store(
        order_lines.groupBy(
            "customer_id", match_key("product_number").alias("product_number")
        ).count()
    )
    # Assign product IDs in popularity order, so that the top n products are simply IDs 1 to n.
    buyer_counts = purchase_counts.groupBy("product_number").agg(
        count("*").alias("buyers")
    )
    catalogue = assign_surrogate_key(
        buyer_counts, [desc("buyers"), "product_number"], "product"
    )
    interactions = store(
        skewed_join(purchase_counts, catalogue, "product_number").select(
            "customer_id", "product", "count"
        )
    )
    num_products, num_interactions = catalogue.agg(count("*"), total("buyers")).first()
    history = _PurchaseHistory(interactions, num_interactions)
    product_clusters = store(
        cluster_products(history, passes).join(
            catalogue.select("product", "buyers"), "product"
        )
    )

    exclusions = interactions.select("customer_id", "product")
    candidates = _generate_candidates(
        history, product_clusters, num_products, places
    ).unionByName(exclusions, allowMissingColumns=True)
    # Compute the score after the shuffle, because its inputs repeat across rows and compress well.
    repartitioned = history.gathered(
        candidates, "customer_id", "product", rows_per_purchase=places
    )
    affinity = col("liking") * (col("buyers") / col("family_buyers"))
    score = (
        1 - _GLOBAL_POPULARITY_WEIGHT
    ) * affinity + _GLOBAL_POPULARITY_WEIGHT * col("buyers") / max(num_interactions, 1)
    scored = repartitioned.groupBy("customer_id", SUBPARTITION, "product").agg(
        F.max(score).alias("score"), every(col("buyers").isNotNull()).alias("is_new")
    )
    top_n = materialize_if_large(
        _select_top_n(scored.filter("is_new"), ["customer_id", SUBPARTITION], places)
    )
    if hot_keys := history.hot["customer_id"]:
        is_hot = isin_null_safe(col("customer_id"), hot_keys)
        top_n = top_n.filter(~is_hot).union(
            _select_top_n(top_n.filter(is_hot), ["customer_id"], places)
        )
    recommendations = skewed_join(
        top_n, catalogue.select("product", "product_number"), "product"
    )
    return recommendations.select(
        "customer_id", "recommendation_rank", "product_number", "score"
    )


class _PurchaseHistory:
    """Order line ``count`` per ``customer_id`` and ``product``, prepared for repeated aggregation by either key."""

    def __init__(self, interactions: DataFrame, size: int) -> None:
        self.owned = interactions
        self.hot = dict(
            zip(
                _INTERACTION_KEYS,
                find_hot_keys_per_column(interactions, _INTERACTION_KEYS),
                strict=True,
            )
        )
        self._size = size
        self._joins = {
            key: prepare_reusable_join(interactions, key, self.hot[key])
            for key in _INTERACTION_KEYS
        }
        self._hot_lines = {key: self._lines_of_hot(key) for key in _INTERACTION_KEYS}

    def gathered(
        self, df: DataFrame, key: str, salt_column: str, rows_per_purchase: int = 1
    ) -> DataFrame:
        """Repartition rows derived from the purchases by ``key``, salting its hot keys."""
        return repartition_with_salt(
            df,
            key,
            self.hot[key],
            salt_column,
            tasks=self._size * rows_per_purchase // _ROWS_PER_TASK,
        )

    def per_family(self, labels: DataFrame, source: str, target: str) -> DataFrame:
        """Count lines (``shared``) and neighbors (``partners``) per target and source cluster.

        ``own_lines`` is the target's total line count across all clusters.

        Args:
            labels: The cluster (``family``) of each source. Other cluster-level columns are passed through.
        """
        cluster_columns = labels.drop(source).columns
        labeled_edges = self.gathered(
            self._joins[source](labels).select(target, "count", *cluster_columns),
            target,
            "family",
        )
        counts = labeled_edges.groupBy(target, SUBPARTITION, *cluster_columns).agg(
            _lines("shared"), count("*").alias("partners")
        )
        subpartition_total = F.sum("shared").over(
            Window.partitionBy(target, SUBPARTITION)
        )
        return counts.withColumn(
            "own_lines", coalesce(self._hot_lines[target], subpartition_total)
        )

    def _lines_of_hot(self, key: str) -> Column:
        """Build a lookup of the total line count for each of the few hot keys. Other keys map to null."""
        if not self.hot[key]:
            return lit(None)
        line_counts = (
            self.owned.filter(isin_null_safe(col(key), self.hot[key]))
            .groupBy(key)
            .agg(_lines("own_lines"))
        )
        return create_map(
            *(
                lit(value).cast("bigint")
                for row in line_counts.collect()
                for value in row
            )
        )[col(key)]


def cluster_products(history: _PurchaseHistory, passes: int) -> DataFrame:
    """Assign each ``product`` to a cluster (``family``) by label propagation.

    Each product starts in its own cluster. Customers and products then alternately join the cluster with the highest
    modularity gain: the one where their line count most exceeds what its size alone would predict.
    """
    line_counts = store(history.owned.groupBy("product").agg(_lines("own_lines")))
    total_lines = max(line_counts.agg(total("own_lines")).first()[0], 1)
    labels = line_counts.withColumn("family", col("product"))
    for source, target in [_INTERACTION_KEYS, _INTERACTION_KEYS[::-1]] * passes:
        cluster_sizes = labels.groupBy("family").agg(
            F.sum("own_lines").alias("family_lines")
        )
        labels_with_size = materialize_if_large(
            skewed_join(labels.drop("own_lines"), cluster_sizes, "family")
        )
        gain = col("shared") - col("own_lines") * (col("family_lines") / total_lines)
        candidates = history.per_family(labels_with_size, source, target).withColumn(
            "choice", struct(-gain, "family")
        )
        aggregates = F.max("own_lines").alias("own_lines"), F.min("choice").alias(
            "choice"
        )
        best_labels = (
            candidates.groupBy(target, SUBPARTITION)
            .agg(*aggregates)
            .groupBy(target)
            .agg(*aggregates)
        )
        labels = store(best_labels.select(target, "own_lines", "choice.family"))
    return labels.select("product", "family")


def _lines(alias: str) -> Column:
    return F.sum("count").alias(alias)


def _generate_candidates(
    history: _PurchaseHistory,
    product_clusters: DataFrame,
    num_products: int,
    places: int,
) -> DataFrame:
    """Return the most popular products from each of a customer's clusters and from the whole catalogue.

    Fetching ``places`` plus the number already purchased from each leaves enough once purchases are excluded.
    """
    customer_clusters = materialize_if_large(
        history.per_family(
            product_clusters.select("product", "family"), "product", "customer_id"
        )
    )
    cluster_requests = customer_clusters.select(
        "customer_id",
        "family",
        (col("shared") / col("own_lines")).alias("liking"),
        "partners",
    )
    catalogue_requests = customer_clusters.groupBy("customer_id").agg(
        lit(_CATALOGUE_CLUSTER_ID), lit(0.0), F.sum("partners")
    )
    num_candidates = col("partners") + places
    page_requests = replicate_rows(
        cluster_requests.union(catalogue_requests).withColumn(
            "page", _page_number(num_candidates)
        ),
        "page",
        in_place=True,
    )

    # Encode cluster and page as one join key, so that a popular page can be a hot key without the rest of its cluster.
    page_key = (col("family") * (num_products // _PAGE_SIZE + 1) + col("page")).alias(
        "shelf"
    )
    pages = store(
        _paginate_by_popularity(product_clusters).select(
            page_key, "family_buyers", "items"
        )
    )
    page_limit = (
        least(num_candidates - (col("page") - 1) * _PAGE_SIZE, lit(_PAGE_SIZE))
        .cast("int")
        .alias("wanted")
    )
    joined = skewed_join(
        page_requests.select("customer_id", "liking", page_key, page_limit),
        pages,
        "shelf",
    )
    return joined.select(
        "customer_id",
        "liking",
        "family_buyers",
        inline(F.slice("items", 1, col("wanted"))),
    )


def _paginate_by_popularity(product_clusters: DataFrame) -> DataFrame:
    """Split the products of each cluster, and of the whole catalogue, into pages of ``items``, most popular first."""
    columns = ("family", "place", "product", "buyers")
    ranked = add_running_total_by_key(
        product_clusters, "family", ["product"], lit(1), "place"
    ).select(*columns)
    all_ranked = ranked.union(
        product_clusters.select(
            lit(_CATALOGUE_CLUSTER_ID), "product", "product", "buyers"
        )
    )
    items = sort_array(collect_list(struct("product", "buyers"))).alias("items")
    pages = all_ranked.groupBy("family", _page_number(col("place")).alias("page")).agg(
        items, F.sum("buyers").alias("buyers")
    )
    pages = materialize_if_large(pages)
    return skewed_join(
        pages,
        pages.groupBy("family").agg(F.sum("buyers").alias("family_buyers")),
        "family",
    )


def _page_number(rank: Column) -> Column:
    return ceil(rank / _PAGE_SIZE)


def _select_top_n(scored: DataFrame, partition_by: list[str], places: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_by).orderBy(desc("score"), "product")
    )
    ranked = scored.select(
        "customer_id", rank.alias("recommendation_rank"), "product", "score"
    )
    return ranked.filter(col("recommendation_rank") <= places)
