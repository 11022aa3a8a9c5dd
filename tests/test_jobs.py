"""Tests for the full load: idempotency, failure handling and resuming a run."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from cupel import jobs
from cupel.jobs.bronze import REJECTED_LINES, MissingFeedError
from cupel.jobs.full_load import ORPHAN_SALES
from cupel.plans.star import GOLD_TABLES
from cupel.schemas import BRONZE_SCHEMAS, CUSTOMERS, FEEDS, SALES
from cupel.settings import SNAPSHOT_SETTINGS
from cupel.warehouse import Warehouse
from cupel.warehouse.audit import read_audit_log
from tests.exports import EXPECTED_FACT_ROWS, write_exports
from tests.support import assert_rows, create_df

SETTINGS = replace(SNAPSHOT_SETTINGS, id_width=5)
STORED_TABLES = [f"{layer}.{feed}" for layer in ("bronze", "silver") for feed in FEEDS]
SILVER_SALES = f"silver.{SALES}"


@pytest.fixture
def source(tmp_path) -> str:
    return write_exports(tmp_path / "source")


def test_full_load_is_idempotent_and_audits_each_run(warehouse, source):
    runs = [
        jobs.run_warehouse(warehouse, source, SETTINGS, materialize)
        for materialize in (True, False)
    ]
    assert_rows(warehouse.read("gold.fact_sales"), EXPECTED_FACT_ROWS)
    assert_rows(
        warehouse.read("gold.dim_customer").select(
            "customer_key", "first_name", "country", "gender", "birthdate"
        ),
        [
            (1, "Ana", "Germany", "Female", date(1990, 5, 17)),
            (2, "Bo", None, "Male", None),
        ],
    )
    assert_rows(warehouse.read(ORPHAN_SALES).select("order_number"), [("O3",)])
    assert_rows(
        warehouse.read(REJECTED_LINES).select("file_name", "line_no"),
        [("sales_details.csv", 5)],
    )
    audit_df = (
        read_audit_log(warehouse)
        .filter(col("table_name") == SALES)
        .select("run_id", "layer", "rows_in", "rows_out")
    )
    assert_rows(
        audit_df,
        [
            (run.run_id, *entry)
            for run in runs
            for entry in (("bronze", 4, 3), ("silver", 3, 3))
        ],
    )
    assert all(
        field.metadata["comment"]
        for view in GOLD_TABLES
        for field in warehouse.read(f"gold.{view}").schema
    )


def test_resume_skips_completed_tables(spark, warehouse, source):
    with warehouse.failing_on(SILVER_SALES):
        jobs.run_warehouse(warehouse, source, SETTINGS)
    assert warehouse.read(SILVER_SALES).isEmpty() and not warehouse.has(
        "gold.fact_sales"
    )

    restarted = Warehouse(spark, warehouse.location)
    assert jobs.resume_warehouse(restarted).attempt == 2
    assert [
        table
        for table in STORED_TABLES
        if restarted.version(table) != warehouse.version(table)
    ] == [SILVER_SALES]
    assert_rows(restarted.read("gold.fact_sales"), EXPECTED_FACT_ROWS)

    num_audit_entries = read_audit_log(restarted).count()
    jobs.resume_warehouse(restarted)
    assert read_audit_log(restarted).count() == num_audit_entries


def test_resume_raises_without_previous_run(warehouse):
    with pytest.raises(ValueError, match="no run has been started"):
        jobs.resume_warehouse(warehouse)


def test_string_over_max_length_fails_only_affected_silver_table(spark, warehouse):
    too_long_df = create_df(
        spark, [(1, "x" * 51, None, None, None, None, None)], BRONZE_SCHEMAS[CUSTOMERS]
    )
    jobs.init_warehouse(warehouse, {CUSTOMERS: too_long_df})
    with pytest.raises(Exception, match="cst_key holds text of more than 50"):
        jobs.load_silver(warehouse, SETTINGS)
    assert_rows(
        read_audit_log(warehouse).filter("status = 'failed'").select("table_name"),
        [(CUSTOMERS,), ("ALL",)],
    )


def test_strict_load_reports_invalid_dates_and_leaves_table_unchanged(spark, warehouse):
    def load_order(order_number: str, int_date: int):
        bronze_df = create_df(
            spark,
            [(order_number, "P1", 1, int_date, 0, int_date, 1, 1, 1)],
            BRONZE_SCHEMAS[SALES],
        )
        return jobs.load_sales_strictly(warehouse, bronze_df, SETTINGS)

    assert_rows(load_order("O1", 20240229), [])
    assert_rows(
        load_order("O2", 20230229),
        [("sls_order_dt", 20230229, 1, "O2"), ("sls_due_dt", 20230229, 1, "O2")],
    )
    assert_rows(warehouse.read(SILVER_SALES).select("sls_ord_num"), [("O1",)])


def test_missing_required_feed_fails_load_and_preserves_existing_data(
    warehouse, source, tmp_path
):
    jobs.load_bronze(warehouse, source, required_feeds=FEEDS)
    versions_before = [
        warehouse.version(table) for table in (*STORED_TABLES[:6], REJECTED_LINES)
    ]
    for feed in FEEDS:
        (tmp_path / "late" / feed).mkdir(parents=True)
        (
            tmp_path
            / "late"
            / feed
            / ("_draft" if feed in (CUSTOMERS, SALES) else "1.csv")
        ).write_text("header")
    with pytest.raises(MissingFeedError, match=f"no file of {CUSTOMERS}, {SALES}$"):
        jobs.run_warehouse(
            warehouse, str(tmp_path / "late"), replace(SETTINGS, required_feeds=FEEDS)
        )
    assert [
        warehouse.version(table) for table in (*STORED_TABLES[:6], REJECTED_LINES)
    ] == versions_before
    failures_df = read_audit_log(warehouse).filter(col("error_message").contains(SALES))
    assert_rows(
        failures_df.select("layer", "status"), [("bronze", "failed"), ("ALL", "failed")]
    )


def test_consolidating_units_with_identical_dimensions_does_not_fan_out_sales(
    warehouse, source
):
    run = jobs.consolidate_units(warehouse, [source, source], SETTINGS)
    assert_rows(
        warehouse.read("gold.fact_sales"),
        [(*row, unit) for row in EXPECTED_FACT_ROWS for unit in (1, 2)],
    )
    audit_df = read_audit_log(warehouse).filter(
        (col("run_id") == run.run_id) & (col("layer") == "consolidation")
    )
    assert_rows(
        audit_df.filter(col("table_name").contains(CUSTOMERS)).select(
            "rows_in", "rows_out"
        ),
        [(2, 2), (2, 0)],
    )
