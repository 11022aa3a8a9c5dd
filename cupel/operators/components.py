"""Connected components using the alternating large-star and small-star algorithm of Kiveris et al. (2014).

The number of iterations is logarithmic in the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from cupel.operators.skew import skewed_join
from cupel.scratch import store, materialize_if_large


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum ID it is connected to.

    Isolated nodes and the minimum node of each component are omitted from the result.
    """
    src, dst = edge_list.columns
    non_loop_edges = edge_list.filter(col(src) != col(dst))
    edges = store(
        non_loop_edges.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("peer")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(materialize_if_large(_large_star(edges))))
    return edges.withColumnRenamed("peer", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has no other neighbors."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("peer").alias("least"), count("*").alias("peers"))
    )
    return node_stats.filter(
        (col("least") < col("node")) & (col("peers") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum ID among the node and its neighbors."""
    min_neighbors = edges.groupBy("node").agg(F.min("peer")).toDF("peer", "least")
    return skewed_join(edges, min_neighbors, "peer", "left").select(
        "node", coalesce("least", "peer").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to the minimum ID among them."""
    min_neighbors = edges.groupBy("node").agg(F.min("peer").alias("least"))
    new_src = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    return (
        skewed_join(edges, min_neighbors, "node")
        .select(new_src.alias("node"), col("least").alias("peer"))
        .distinct()
    )
