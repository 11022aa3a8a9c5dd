"""Test that streaming results are independent of input order, batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from cupel import streaming
from cupel.incremental.customers import SILVER_CUSTOMERS
from cupel.layers import open_layers
from cupel.schemas import CUSTOMER_UPDATES, CUSTOMERS, SALES_UPDATES, UPDATE_SCHEMAS
from cupel.streaming import batches
from cupel.streaming.customers import CUSTOMER_ARRIVALS, HELD_SALES
from cupel.streaming.health import FEED_HEALTH
from cupel.streaming.sales import (
    DAILY_SALES,
    DELIVERY_LEDGER,
    DISTINCT_LINES,
    REJECTED_SALES_LINES,
    SALES_FROM_FILES,
)
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows,
    assert_table_matches,
    configured,
    create_df,
    write_parquet,
)


class LandingZone:
    """Landing zone for test input files, with one folder per update feed."""

    def __init__(self, folder: Path) -> None:
        self.folders = {feed: str(folder / feed) for feed in UPDATE_SCHEMAS}
        self.sales, self.customers = (
            self.folders[SALES_UPDATES],
            self.folders[CUSTOMER_UPDATES],
        )
        self._landed = 0
        for path in self.folders.values():
            Path(path).mkdir(parents=True)

    def land(self, feed: str, rows: list) -> None:
        self._landed += 1
        staging_path = Path(self.folders[feed]) / "_draft"
        write_parquet(staging_path, rows, UPDATE_SCHEMAS[feed])
        staging_path.rename(staging_path.with_name(f"{self._landed}.parquet"))

    def land_every_other_row(self, start: int) -> None:
        """Write half of the edge-case updates to separate duplicates, split deliveries and mix early and late rows."""
        for feed in UPDATE_SCHEMAS:
            self.land(feed, EDGE_CASE_TABLES[feed][start::2])


@pytest.fixture
def inbox(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "inbox")


@pytest.fixture
def check(warehouse, inbox, snapshots, monkeypatch):
    """Return a helper that streams two batches and compares the result with the reference SQL.

    The second batch fails twice: once during the write and once just after publishing.
    """

    def publish_and_crash(*staged, **kwargs):
        type(warehouse).publish(warehouse, *staged, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    def run_and_compare(run_stream, table: str, statement_name: str) -> None:
        inbox.land_every_other_row(0)
        run_stream()
        inbox.land_every_other_row(1)
        with warehouse.failing_on(table):
            run_stream()
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(warehouse, "publish", publish_and_crash)
            run_stream()
        run_stream()
        assert_table_matches(warehouse.read(table), statement_name, snapshots["odd"])

    return run_and_compare


def test_latest_customers(warehouse, inbox, check):
    check(
        lambda: streaming.follow_customers(warehouse, inbox.customers),
        SILVER_CUSTOMERS,
        "stream_latest_customers",
    )


def test_deduplication_state_survives_restarts(warehouse, inbox, check):
    check(
        lambda: streaming.follow_distinct_lines(warehouse, inbox.sales),
        DISTINCT_LINES,
        "stream_dedup_sales",
    )
    count_before_replay = warehouse.read(DISTINCT_LINES).count()
    inbox.land(SALES_UPDATES, EDGE_CASE_TABLES[SALES_UPDATES])
    streaming.follow_distinct_lines(warehouse, inbox.sales)
    assert warehouse.read(DISTINCT_LINES).count() == count_before_replay


def test_daily_sales(warehouse, inbox, check):
    check(
        lambda: streaming.follow_daily_sales(warehouse, inbox.sales),
        DAILY_SALES,
        "stream_daily_sales",
    )


def test_feed_health(warehouse, inbox, check):
    check(
        lambda: streaming.follow_feed_health(warehouse, inbox.folders),
        FEED_HEALTH,
        "stream_feed_health",
    )


def test_pending_sales(spark, warehouse, inbox, snapshots, check):
    def run_stream() -> None:
        known_customers_df = open_layers(spark, snapshots["odd"]).bronze[CUSTOMERS]
        streaming.follow_pending_sales(
            warehouse, inbox.sales, inbox.customers, known_customers_df
        )
        streaming.settle_pending_sales(warehouse)

    check(run_stream, HELD_SALES, "stream_pending_sales")


def test_pending_sale_times_out_and_late_arriving_customer_updates_status(
    spark, warehouse, inbox
):
    def ingest_and_get_status(feed: str, row: tuple) -> str:
        inbox.land(feed, [row])
        streaming.follow_pending_sales(
            warehouse,
            inbox.sales,
            inbox.customers,
            create_df(spark, [], "cst_id bigint"),
        )
        (sale,) = warehouse.read(HELD_SALES).collect()
        return sale.status

    assert (
        ingest_and_get_status(
            SALES_UPDATES, ("O1", "P1", 5, *[None] * 6, datetime(2025, 1, 1))
        )
        == "pending"
    )
    assert (
        ingest_and_get_status(
            CUSTOMER_UPDATES, (6, *[None] * 6, datetime(2025, 1, 2, 0, 0, 1))
        )
        == "orphan"
    )
    assert (
        ingest_and_get_status(CUSTOMER_UPDATES, (5, *[None] * 6, datetime(2025, 1, 2)))
        == "waited"
    )


def test_running_stream_ingests_files_until_stopped(spark, warehouse, inbox):
    def wait_for_line_count(expected: int) -> None:
        deadline = time.monotonic() + 300
        while not (
            warehouse.has(DAILY_SALES)
            and warehouse.read(DAILY_SALES).first().line_count == expected
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.follow_daily_sales,
            warehouse,
            inbox.sales,
            streaming.Pace("1 second"),
        )
        try:
            for line_count in (1, 2):
                inbox.land(
                    SALES_UPDATES,
                    [(f"O{line_count}", *[None] * 8, datetime(2025, 1, 1))],
                )
                wait_for_line_count(line_count)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()


def test_each_extract_file_is_loaded_exactly_once(warehouse, tmp_path):
    def write_extract(order: str, num_bad_lines: int) -> None:
        # The malformed lines are synthetic test data.
        (folder / f"{order}.csv").write_text(
            f"header\n{order},P1,1,0,0,0,,2,3\n" + "bad\n" * num_bad_lines
        )

    (folder := tmp_path / "files").mkdir()
    write_extract("O1", 1)
    streaming.follow_sales_files(warehouse, str(folder))
    write_extract("O2", 11)
    write_extract("O3", 0)
    with warehouse.failing_on(REJECTED_SALES_LINES):
        streaming.follow_sales_files(
            warehouse, str(folder), streaming.Pace(files_per_batch=1)
        )
    streaming.follow_sales_files(warehouse, str(folder))
    assert_rows(
        warehouse.read(SALES_FROM_FILES).select("file_name", "sls_sales"),
        [("O1.csv", 6), ("O3.csv", 6)],
    )
    assert warehouse.read(REJECTED_SALES_LINES).count() == 12


def test_multipart_file_is_validated_as_a_whole_and_batches_are_compacted(
    warehouse, tmp_path, monkeypatch
):
    # The malformed lines are synthetic. The second file exceeds the reject limit only when all its parts are counted.
    files = {
        "a [1].csv": [
            "header\nO1,P1,1,0,0,0,,2,3\n",
            "O2,P1,1,0,0,0,,2,3\nbad\nO3,P1,1,0,0,0,,2,3\n",
        ],
        "b.csv": [
            "header\nO4,P1,1,0,0,0,,2,3\n" + "bad\n" * 6,
            "bad\n" * 3,
            "bad\n" * 2,
        ],
    }
    for name, parts in files.items():
        (folder := tmp_path / "files" / f"file_name={name}").mkdir(parents=True)
        for part_index, text in enumerate(parts):
            (folder / f"part-{part_index:05}.txt").write_text(text)
    monkeypatch.setattr(batches, "FOLD_AT", 2)
    streaming.follow_sales_files(
        warehouse, str(tmp_path / "files"), streaming.Pace(files_per_batch=1)
    )
    assert_rows(
        warehouse.read(SALES_FROM_FILES).select("sls_ord_num"), zip(["O1", "O2", "O3"])
    )
    assert_rows(
        warehouse.read(REJECTED_SALES_LINES).select("line_no"), zip([4, *range(3, 14)])
    )
    assert len(warehouse.version(SALES_FROM_FILES).partitions) == 2


@pytest.mark.parametrize(
    "table", [SILVER_CUSTOMERS, DELIVERY_LEDGER, CUSTOMER_ARRIVALS]
)
def test_single_row_batch_rewrites_one_bucket(spark, warehouse, inbox, table):
    def ingest_and_get_buckets(keys: range) -> dict[str, str]:
        inbox.land(
            CUSTOMER_UPDATES, [(key, *[None] * 6, datetime(2025, 1, 1)) for key in keys]
        )
        inbox.land(
            SALES_UPDATES,
            [(f"O{key}", "P1", key, *[None] * 6, datetime(2025, 1, 1)) for key in keys],
        )
        if table == SILVER_CUSTOMERS:
            streaming.follow_customers(warehouse, inbox.customers)
        elif table == DELIVERY_LEDGER:
            streaming.follow_daily_sales(warehouse, inbox.sales)
        else:
            streaming.follow_pending_sales(
                warehouse,
                inbox.sales,
                inbox.customers,
                create_df(spark, [], "cst_id bigint"),
            )
        return warehouse.version(table).partitions

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "24k"}):
        ingest_and_get_buckets(range(30_000))
        before = ingest_and_get_buckets(range(-1, 0))
        after = ingest_and_get_buckets(range(-2, -1))
    assert len(before) == 16 and len(before.items() - after.items()) == 1
    assert warehouse.read(table).count() == 30_002
    if table == CUSTOMER_ARRIVALS:
        assert_rows(
            warehouse.read(HELD_SALES).groupBy("status").count(), [("known", 30_002)]
        )
