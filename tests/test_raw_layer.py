"""Test that raw and silver stay consistent after updates, as checks, reloads, replays and erasures require."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel import incremental, jobs
from cupel.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    UPDATE_SCHEMAS,
)
from cupel.settings import SNAPSHOT_SETTINGS, LoadSettings
from cupel.sources.snapshot import read_table
from cupel.warehouse import Warehouse
from cupel.warehouse.audit import read_audit_log
from tests.exports import EXPECTED_FACT_ROWS, write_exports
from tests.support import assert_rows, create_df

LOAD_TIME = SNAPSHOT_SETTINGS.load_time


def find_files_containing(warehouse: Warehouse, text: str) -> set[str]:
    paths = Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")
    return {
        f"file:{path}"
        for path in paths
        if text in str(pq.ParquetFile(path).read().to_pylist())
    }


@pytest.mark.parametrize("is_writer", [True, False], ids=["same run", "later run"])
def test_erased_values_remain_only_in_reported_folders(
    spark, warehouse, tmp_path, is_writer
):
    jobs.run_warehouse(
        warehouse,
        write_exports(tmp_path / "source"),
        LoadSettings(LOAD_TIME),
        materialize=is_writer,
    )
    # Synthetic records: one is upserted, and the other is quarantined because its ID is null.
    records = [
        (customer_id, "K0012", "Bo", "Lind", None, None, None, LOAD_TIME)
        for customer_id in (12, None)
    ]
    incremental.upsert_customers(
        warehouse,
        create_df(spark, records, UPDATE_SCHEMAS[CUSTOMER_UPDATES]),
        "later",
        LOAD_TIME,
    )
    requests_df = create_df(spark, [(12,), (12,), (None,), (99,)], "cst_id long")
    if is_writer:
        with warehouse.failing_on(f"silver.{CUSTOMERS}"):
            jobs.erase_customers(warehouse, requests_df)
    target = warehouse if is_writer else Warehouse(spark, warehouse.location)
    remaining_folders = jobs.erase_customers(target, requests_df)

    assert bool(remaining_folders) != is_writer and all(
        path.startswith(tuple(remaining_folders))
        for path in find_files_containing(target, "Lind")
    )
    assert_rows(
        target.read("gold.dim_customer").select("last_name", "gender"),
        [("Berg", "Female"), (None, "N/A")],
    )
    assert_rows(target.read("gold.fact_sales").drop("order_year"), EXPECTED_FACT_ROWS)
    assert_rows(
        read_audit_log(target).filter("layer = 'erasure'").groupBy().sum("rows_out"),
        [(4,)],
    )
