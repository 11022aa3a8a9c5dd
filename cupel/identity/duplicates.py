"""Rule-based detection of duplicate customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif

from cupel.functions import parse_integer
from cupel.operators.cleansing import drop_null_keys
from cupel.operators.similarity import find_pairs_within_one_edit
from cupel.scratch import store


def people(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return each silver customer's lowercase names and earliest birth date, with null for missing values."""
    birthdates = demographics.groupBy(parse_integer(col("cid")).alias("cst_id")).agg(
        F.min("bdate").alias("birthdate")
    )
    return customers.join(birthdates, "cst_id", "left").select(
        col("cst_id").alias("customer_id"),
        nullif(lower("cst_firstname"), lit("")).alias("first_name"),
        nullif(lower("cst_lastname"), lit("")).alias("last_name"),
        "birthdate",
    )


def find_duplicate_pairs(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and first name, and last names within edit distance 1."""
    complete_profiles = store(
        drop_null_keys(
            people(customers, demographics), ["first_name", "last_name", "birthdate"]
        )
    )
    pairs = find_pairs_within_one_edit(
        complete_profiles, "customer_id", ["birthdate", "first_name"], "last_name"
    )
    return pairs.select(
        col("id_a").alias("customer_id_a"),
        col("id_b").alias("customer_id_b"),
        "birthdate",
        col("edits").alias("name_distance"),
    )
