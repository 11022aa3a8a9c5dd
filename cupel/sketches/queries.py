"""Built-in approximate queries over a snapshot or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import open_layers
from cupel.schemas import SALES
from cupel.settings import SNAPSHOT_SETTINGS
from cupel.sketches import estimates
from cupel.warehouse import scratch_warehouse

BUYER_SKETCHES = "gold.monthly_buyer_sketches"


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per category and month, and use them to estimate distinct buyers per month, year and overall.

    Sketches are mergeable, so a buyer active in several months counts once per year without rescanning the sales.
    The standard error is below 1%.
    """
    warehouse = scratch_warehouse(spark)
    warehouse.full_refresh(
        BUYER_SKETCHES,
        estimates.monthly_buyer_sketches(open_layers(spark, folder).star),
    )
    return estimates.estimate_distinct_buyers(warehouse.read(BUYER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per year.

    Each estimate is an actual order value, with a relative rank error of at most 1/10,000.
    """
    return estimates.estimate_order_value_quantiles(
        open_layers(spark, folder).silver[SALES]
    )


def approx_heavy_keys(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent customer and product keys (heavy hitters) in the sales feed.

    These keys skew joins and averages. A key is returned if it accounts for at least ``share`` of all lines.
    """
    return estimates.find_heavy_hitters(open_layers(spark, folder).bronze[SALES], share)


def approx_source_overlap(
    spark: SparkSession, folder: str, id_width: int = SNAPSHOT_SETTINGS.id_width
) -> DataFrame:
    """Estimate the number of customer ids shared by each pair of sources.

    This needs one scan and no join, so it is a cheap check of the id format before two sources are integrated.
    """
    return estimates.estimate_source_overlap(
        open_layers(spark, folder).bronze, id_width
    )
