"""End-to-end CLI tests, from extract files to a report."""

from datetime import datetime

import pytest

from cupel.cli import STREAMS, main
from cupel.registry import PACKAGES, get_all_queries, get_package_queries
from cupel.schemas import SALES, SALES_UPDATES, UPDATE_SCHEMAS
from cupel.streaming.customers import HELD_SALES
from cupel.streaming.health import FEED_HEALTH
from cupel.streaming.sales import (
    DAILY_SALES,
    DISTINCT_LINES,
    SALES_FROM_FILES,
    STREAMED_FACT,
)
from cupel.warehouse import Warehouse
from tests.exports import write_exports
from tests.support import assert_rows, write_parquet


def test_load_update_stream_and_report(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    report_dir = str(tmp_path / "report")
    main(
        [
            "load",
            warehouse_dir,
            write_exports(tmp_path / "source"),
            "--prefix",
            "cli_",
            "--sales-by-month",
        ]
    )
    assert "1 fact rows miss a dimension" in capsys.readouterr().out
    main(["resume", warehouse_dir])

    correction = [("O3", "P1", 12, 20240301, 0, 0, 9, 1, 9, datetime(2025, 1, 2))]
    write_parquet(
        tmp_path / "updates" / f"{SALES_UPDATES}.parquet",
        correction,
        UPDATE_SCHEMAS[SALES_UPDATES],
    )
    main(["update", warehouse_dir, str(tmp_path / "updates"), "--batch", "2025-01-02"])
    main(["query", "sales_key_metrics", warehouse_dir, "--output", report_dir])
    sales_by_period = spark.read.parquet(report_dir).select("period", "sales_amount")
    assert_rows(sales_by_period, [("2024", 29), ("undated", 30), ("all", 59)])

    write_parquet(
        tmp_path / "inbox" / SALES_UPDATES / "1.parquet",
        correction,
        UPDATE_SCHEMAS[SALES_UPDATES],
    )
    main(["stream", warehouse_dir, "fact_sales", str(tmp_path / "inbox")])
    main(["compact", warehouse_dir, STREAMED_FACT])
    assert_rows(
        Warehouse(spark, warehouse_dir)
        .read(STREAMED_FACT)
        .select("product_key", "customer_key"),
        [(1, 2)],
    )
    main(["audit", warehouse_dir])
    main(["superseded", warehouse_dir])
    stdout = capsys.readouterr().out
    assert "succeeded" in stdout and f"{warehouse_dir}/silver/" in stdout


def test_layers_can_be_loaded_individually(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    main(["init", warehouse_dir, "--prefix", "layers_"])
    main(["bronze", warehouse_dir, write_exports(tmp_path / "source")])
    main(["silver", warehouse_dir, "--load-time", "2025-01-01"])
    main(["gold", warehouse_dir])
    assert "1 fact rows miss a dimension" in capsys.readouterr().out


def test_streams_create_tables_on_empty_input(spark, snapshots, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    main(["init", warehouse_dir, "--prefix", "idle_", "--snapshot", snapshots["odd"]])
    for feed in (SALES, *UPDATE_SCHEMAS):
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    for name in set(STREAMS) - {"fact_sales"}:
        main(["stream", warehouse_dir, name, str(tmp_path / "inbox")])
    warehouse = Warehouse(spark, warehouse_dir)
    for table in (
        SALES_FROM_FILES,
        DISTINCT_LINES,
        DAILY_SALES,
        FEED_HEALTH,
        HELD_SALES,
    ):
        assert warehouse.read(table).isEmpty()


def test_update_raises_when_folder_has_no_update_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds none of"):
        main(["update", str(tmp_path / "warehouse"), str(tmp_path), "--batch", "first"])


def test_query_parameters_are_exposed_as_cli_options(spark, snapshots, tmp_path):
    date_range_args = ["--first", "2024-02-28", "--last", "2024-03-01"]
    main(
        [
            "query",
            "open_order_backlog",
            snapshots["odd"],
            *date_range_args,
            "--output",
            str(tmp_path / "days"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "days")).count() == 3


def test_every_query_is_listed_under_a_unique_name(capsys):
    main(["list"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert query_names == list(get_all_queries())
    assert len(query_names) == sum(
        len(get_package_queries(package)) for package in PACKAGES
    )
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "folder"])
