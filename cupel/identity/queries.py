"""Built-in identity resolution queries for a snapshot or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cupel.identity.duplicates import find_duplicate_pairs
from cupel.identity.matching import match_customers
from cupel.identity.records import build_golden_records, build_identity_clusters
from cupel.layers import open_layers
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS


def golden_customer_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per customer, with missing values filled from older records.

    Each field takes its most recent known value, so values already populated in silver are unchanged.
    """
    return build_golden_records(open_layers(spark, folder).bronze[CUSTOMERS])


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a master id to customer ids that are transitively linked by shared customer numbers.

    Superseded records also create links, and chains may be of any length. An unlinked id is its own master.
    """
    return build_identity_clusters(open_layers(spark, folder).bronze[CUSTOMERS])


def duplicate_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customers whose last names are within edit distance 1.

    Both must have the same birth date and first name, ignoring case. Each pair is listed once, and pairs are not
    linked transitively.
    """
    silver = open_layers(spark, folder).silver
    return find_duplicate_pairs(silver[CUSTOMERS], silver[DEMOGRAPHICS])


def learned_customer_matching(
    spark: SparkSession, folder: str, threshold: float = 0.9
) -> DataFrame:
    """Return similar customer pairs with their estimated match probability and the master id to merge them under.

    Also covers cases that rule-based matching misses: typos in the first name or birth date, transposed letters,
    swapped names, accents and missing birth dates.
    """
    silver = open_layers(spark, folder).silver
    return match_customers(
        silver[CUSTOMERS], silver[DEMOGRAPHICS], silver[LOCATIONS], threshold
    )
