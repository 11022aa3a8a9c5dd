"""Erase customers' personally identifiable information (PII) on request, leaving their sales unchanged."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from cupel.jobs.full_load import ORPHAN_SALES
from cupel.jobs.gold import renew_gold
from cupel.jobs.silver import load_silver, silver_settings
from cupel.layers import read_stored_layers
from cupel.operators.skew import skewed_join
from cupel.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    LOCATIONS,
)
from cupel.scratch import scratch_scope, store
from cupel.warehouse import Run, Warehouse
from cupel.warehouse.audit import RowCounts

PII_FEEDS = (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
PII_COLUMNS = frozenset(
    "cst_key cst_firstname cst_lastname cst_marital_status cst_gndr bdate gen cntry line_text".split()
)
RAW_TABLES = (
    *(f"bronze.{feed}" for feed in (*PII_FEEDS, CUSTOMER_UPDATES)),
    *(f"quarantine.{table}" for table in (CUSTOMER_UPDATES, EXTRACT_LINES)),
)
_DERIVED_TABLES = (
    *(f"silver.{feed}" for feed in PII_FEEDS),
    "gold.dim_customer",
    ORPHAN_SALES,
)


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Null the PII columns of the requested ``cst_id`` values in bronze and quarantine, then refresh silver and gold.

    No rows are deleted, and the audit log records only row counts. An interrupted run is safe to rerun.

    Returns:
        The superseded folders that may still contain erased values. Those written through this ``Warehouse``
        instance are deleted automatically. The library never deletes another run's output, so the erasure is
        complete only once the caller has deleted the returned folders.
    """
    run = Run(warehouse)
    with run.logged(), scratch_scope():
        requested_ids = store(_get_requested_ids(requests))
        tables = filter(warehouse.has, RAW_TABLES)
        run.steps(
            "erasure",
            {
                table: partial(_erase_from_table, warehouse, table, requested_ids)
                for table in tables
            },
        )
        load_silver(warehouse, silver_settings(warehouse), run, feeds=PII_FEEDS)
        renew_gold(warehouse, run)
        if warehouse.has(ORPHAN_SALES):
            warehouse.full_refresh(
                ORPHAN_SALES, read_stored_layers(warehouse).star.orphans()
            )
    return warehouse.discard_own_copies([*RAW_TABLES, *_DERIVED_TABLES])


def rows_to_erase(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Dry run: return ``bronze_rows`` and ``quarantine_rows`` counts for each requested ``cst_id`` with a match."""

    def count_matches(table: str) -> DataFrame:
        return _count_matching_rows(
            warehouse.read(table), _get_requested_ids(requests)
        ).withColumn("layer", lit(table.split(".")[0]))

    by_customer = reduce(
        DataFrame.union, map(count_matches, filter(warehouse.has, RAW_TABLES))
    ).groupBy("cst_id")
    counts_df = (
        by_customer.pivot("layer", ["bronze", "quarantine"]).sum("count").fillna(0)
    )
    return counts_df.toDF("cst_id", "bronze_rows", "quarantine_rows")


def _get_requested_ids(requests: DataFrame) -> DataFrame:
    return requests.select("cst_id").dropna().distinct()


def _extract_customer_ids(df: DataFrame) -> Column:
    """Return a row's comma-separated customer IDs: its ``cst_id``, or else every number in its key or line text."""
    if "line_text" in df.columns:
        text = when(col("feed").isin(*PII_FEEDS), col("line_text"))
    else:
        text = col("cid" if "cid" in df.columns else "cst_key")
    parsed_ids = transform(
        regexp_extract_all(text, lit("[0-9]+"), 0),
        lambda digits: digits.try_cast("bigint"),
    )
    ids_csv = array_join(array_distinct(parsed_ids).cast("array<string>"), ",")
    return (
        coalesce(col("cst_id").cast("string"), ids_csv)
        if "cst_id" in df.columns
        else ids_csv
    ).alias("_ids")


def _count_matching_rows(df: DataFrame, listed: DataFrame) -> DataFrame:
    """Count rows for each ``cst_id`` in ``listed`` and each ``_ids`` value that contains it."""
    customer_id = explode(
        transform(split("_ids", ","), lambda id_str: id_str.try_cast("bigint"))
    )
    return (
        df.groupBy(_extract_customer_ids(df))
        .count()
        .withColumn("cst_id", customer_id)
        .join(listed, "cst_id")
    )


def _erase_from_table(warehouse: Warehouse, table: str, listed: DataFrame) -> RowCounts:
    """Rewrite a table if it still contains PII to erase. Return the total and changed row counts."""
    df = warehouse.read(table)
    pii_columns = [name for name in df.columns if name in PII_COLUMNS]
    matched_ids = store(
        _count_matching_rows(df, listed)
        .select("_ids", lit(True).alias("_is_hit"))
        .distinct()
    )
    flagged_df = skewed_join(
        df.select("*", _extract_customer_ids(df)), matched_ids, "_ids", "left"
    )
    is_match = col("_is_hit")
    has_pii = coalesce(*(col(name).cast("string") for name in pii_columns)).isNotNull()
    counts = RowCounts(
        *flagged_df.agg(count("*"), count_if(is_match & has_pii)).first()
    )
    if counts.rows_out:
        erased_df = flagged_df.withColumns(
            {name: when(is_match.isNull(), col(name)) for name in pii_columns}
        )
        warehouse.full_refresh(
            table, erased_df.select(df.columns), warehouse.version(table).partition_by
        )
    return counts
