"""Build golden customer records and cluster the ids that share a customer number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from cupel.functions import UNKNOWN, code_of, is_blank
from cupel.operators.cleansing import drop_null_keys
from cupel.operators.components import connected_components
from cupel.operators.skew import skewed_join
from cupel.plans.silver import CUSTOMER_TIEBREAK, clean_customer_records


def build_golden_records(raw_customers: DataFrame) -> DataFrame:
    """Build one cleaned record per customer id, taking the latest known value of each field."""
    create_date = col("cst_create_date")
    sort_key = struct(create_date.isNull(), -unix_date(create_date), *CUSTOMER_TIEBREAK)
    records = clean_customer_records(
        drop_null_keys(raw_customers, ["cst_id"]).withColumn("seniority", sort_key)
    )

    def get_latest_value(name: str, is_known: Column) -> Column:
        return min_by(name, when(is_known, col("seniority")))

    text_aggs = (
        get_latest_value(name, ~is_blank(col(name))).alias(name)
        for name in ("cst_key", "cst_firstname", "cst_lastname")
    )
    code_aggs = (
        coalesce(get_latest_value(name, col(name) != UNKNOWN), lit(UNKNOWN)).alias(name)
        for name in ("cst_marital_status", "cst_gndr")
    )
    history_aggs = (
        F.min(create_date).alias("first_seen"),
        F.max(create_date).alias("last_seen"),
        count("*").alias("record_count"),
    )
    return records.groupBy("cst_id").agg(*text_aggs, *code_aggs, *history_aggs)


def assign_master_ids(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``master_id`` (the minimum id in the connected component) and ``cluster_size`` to a column of distinct ids."""
    (id_column,) = ids.columns
    components = connected_components(edges).toDF(id_column, "master_id")
    cluster_sizes = components.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = skewed_join(components, cluster_sizes, "master_id").unionByName(
        cluster_sizes.withColumn(id_column, col("master_id"))
    )
    return ids.join(members, id_column, "left").withColumns(
        {
            "master_id": coalesce("master_id", id_column),
            "cluster_size": coalesce("cluster_size", lit(1)),
        }
    )


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Assign a master id to every customer id, linking two ids if any of their records share a customer number."""
    records = drop_null_keys(raw_customers, ["cst_id"])
    customer_numbers = records.select(
        code_of(col("cst_key")).alias("number"), "cst_id"
    ).filter(col("number") != "")
    id_ranges = customer_numbers.groupBy("number").agg(
        F.min("cst_id").alias("least"), F.max("cst_id").alias("greatest")
    )
    shared_numbers = id_ranges.filter(col("least") < col("greatest")).select(
        "number", "least"
    )
    # Link each id to the minimum id for its customer number, which connects them without enumerating all pairs.
    edges = skewed_join(customer_numbers, shared_numbers, "number").select(
        "cst_id", "least"
    )
    return assign_master_ids(records.select("cst_id").distinct(), edges)
