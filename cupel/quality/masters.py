"""Data quality checks for customer and product master data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    struct,
    upper,
    when,
)

from cupel.functions import UNKNOWN, parse_integer, prefer_source
from cupel.operators.sequences import with_lead_columns
from cupel.operators.skew import find_hot_keys, replicate_rows, skewed_join
from cupel.plans.silver import get_latest_customer_records
from cupel.schemas import CUSTOMER_COLUMNS
from cupel.scratch import materialize_if_large


def count_gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count silver customers by CRM and ERP gender, with the resolved gender and a conflict flag."""
    crm = col("crm_gender")
    erp = col("erp_gender")
    erp_df = demographics.select(
        parse_integer(col("cid")).alias("cst_id"), col("gen").alias("erp_gender")
    )
    pairs = customers.select("cst_id", col("cst_gndr").alias("crm_gender")).join(
        erp_df.distinct(), "cst_id", "left"
    )
    is_conflict = (
        (upper(crm) != upper(erp)) & (crm != UNKNOWN) & (upper(erp) != UNKNOWN)
    )
    return pairs.groupBy(crm, erp).agg(
        prefer_source(crm, erp).alias("resolved_gender"),
        is_conflict.eqNullSafe(True).alias("in_conflict"),
        count("*").alias("customers"),
    )


def find_dropped_customer_rows(raw: DataFrame) -> DataFrame:
    """Find raw customer records excluded from silver, with the reason and the retained record's create date."""
    record = struct(*CUSTOMER_COLUMNS)
    latest_records = get_latest_customer_records(raw).select(
        "cst_id", record.alias("kept")
    )
    record_counts = raw.groupBy(*CUSTOMER_COLUMNS).count()
    joined = skewed_join(
        record_counts,
        latest_records,
        "cst_id",
        "left",
        left_hot=find_hot_keys(raw, "cst_id"),
    )

    is_latest = record.eqNullSafe(col("kept"))
    latest_date = col("kept.cst_create_date")
    reason = (
        when(col("cst_id").isNull(), "null_id")
        .when(is_latest, "repeat")
        .when(col("cst_create_date").eqNullSafe(latest_date), "tie")
        .otherwise("superseded")
    )
    dropped = joined.select(
        *CUSTOMER_COLUMNS,
        reason.alias("reason"),
        latest_date.alias("kept_create_date"),
        (col("count") - is_latest.cast("int")).alias("copies"),
    )
    return replicate_rows(dropped, "copies").drop("copies")


def find_history_violations(products: DataFrame) -> DataFrame:
    """Find consecutive silver product versions with an overlap, a gap or an open-ended earlier version."""
    versions = products.filter(
        (col("prd_key") != "") & col("prd_start_dt").isNotNull()
    ).select(
        upper("prd_key").alias("product_number"),
        "prd_id",
        col("prd_start_dt").alias("start_date"),
        col("prd_end_dt").alias("end_date"),
    )
    pairs = with_lead_columns(
        materialize_if_large(versions),
        "product_number",
        ["start_date", asc_nulls_last("end_date"), "prd_id"],
        {"next_prd_id": "prd_id", "next_start_date": "start_date"},
    )
    days_between = datediff("next_start_date", "end_date") - 1
    is_open = col("end_date").isNull()
    violation_type = (
        when(is_open, "left_open")
        .when(days_between < 0, "overlap")
        .when(days_between > 0, "gap")
    )
    violations = pairs.filter(
        col("next_start_date").isNotNull() & violation_type.isNotNull()
    )
    return violations.withColumns(
        {"fault": violation_type, "fault_days": F.abs(days_between)}
    )
