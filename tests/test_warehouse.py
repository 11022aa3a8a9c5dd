"""Test atomic table updates and table persistence across sessions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from cupel.schemas import TEXT, build_schema
from cupel.scratch import create_scratch_folder, scratch_scope, get_checkpoint_dir
from cupel.warehouse import Run, Warehouse
from cupel.warehouse.audit import RowCounts, read_audit_log
from cupel.warehouse.declared import load_with_schema
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows,
    with_failing_task,
    create_df,
)

TABLE = "silver.numbers"


def numbers(spark, *values):
    return create_df(spark, zip(values), "n int")


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_full_refresh_is_atomic(spark, warehouse):
    for _ in range(2):
        warehouse.full_refresh(TABLE, numbers(spark, 1, 2))
    with warehouse.failing_on(TABLE):
        warehouse.full_refresh(TABLE, numbers(spark, 3))
    assert_rows(spark.table(warehouse.name(TABLE)), [(1,), (2,)])
    warehouse.full_refresh(TABLE, warehouse.read(TABLE).selectExpr("n + 10 AS renamed"))
    assert_rows(warehouse.read(TABLE).select("renamed"), [(11,), (12,)])


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.full_refresh(TABLE, numbers(spark, 1))
    snapshot_df = warehouse.read(TABLE)
    warehouse.full_refresh(TABLE, numbers(spark, 2))
    assert_rows(snapshot_df, [(1,)])


def test_multi_table_publish_is_atomic(spark, warehouse):
    warehouse.publish_tables(
        {TABLE: numbers(spark, 1), "gold.other": numbers(spark, 1)}
    )
    with warehouse.failing_on("gold.other"):
        warehouse.publish_tables(
            {TABLE: numbers(spark, 2), "gold.other": numbers(spark, 2)}
        )
    assert_rows(warehouse.read(TABLE).union(warehouse.read("gold.other")), [(1,), (1,)])


def test_individual_partitions_can_be_overwritten_emptied_and_added(spark, warehouse):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    warehouse.full_refresh(
        TABLE,
        create_df(spark, [(1, january), (2, february), (3, None)], "n int, day date"),
        "day",
    )
    updates_df = create_df(spark, [(4, None), (5, march)], "n int, day date")
    warehouse.publish(
        warehouse.stage_partitions(TABLE, updates_df, "day", replacing=[february, None])
    )
    assert_rows(warehouse.read(TABLE), [(1, january), (4, None), (5, march)])


def test_batch_with_same_label_is_overwritten_and_compaction_preserves_rows(
    spark, warehouse
):
    for label, value in (("a", 1), ("b", 2), ("a", 3)):
        warehouse.publish(
            warehouse.stage_batch(TABLE, numbers(spark, value, value), label)
        )
    for _ in range(2):
        warehouse.compact(TABLE)
    assert_rows(warehouse.read(TABLE).select("n"), [(2,), (2,), (3,), (3,)])
    assert len(warehouse.version(TABLE).partitions) == 1


def test_reopening_warehouse_restores_tables_and_live_views_in_catalog(
    spark, warehouse
):
    warehouse.full_refresh(TABLE, numbers(spark, 1))
    query = f"SELECT 2 * n AS n FROM {warehouse.name(TABLE)}"
    warehouse.publish_view("gold.doubled", query, {"twice": "It's \\ doubled"})
    spark.sql(f"DROP VIEW {warehouse.name('gold.doubled')}")
    spark.sql(f"DROP TABLE {warehouse.name(TABLE)}")

    reopened = Warehouse(spark, warehouse.location)
    assert_rows(reopened.read("gold.doubled"), [(2,)])
    reopened.full_refresh(TABLE, numbers(spark, 5))
    assert_rows(reopened.read("gold.doubled"), [(10,)])
    assert (
        reopened.read("gold.doubled").schema["twice"].metadata["comment"]
        == "It's \\ doubled"
    )


def test_stale_writer_is_rejected(spark, warehouse):
    warehouse.full_refresh(TABLE, numbers(spark, 1))
    Warehouse(spark, warehouse.location).full_refresh(TABLE, numbers(spark, 2))
    with pytest.raises(FileExistsError):
        warehouse.full_refresh(TABLE, numbers(spark, 3))
    assert_rows(warehouse.read(TABLE), [(2,)])


def test_namespace_owned_by_another_warehouse_is_rejected(spark, tmp_path):
    owner = Warehouse(spark, str(tmp_path / "first"), prefix="taken_")
    owner.full_refresh(TABLE, numbers(spark, 1))
    with pytest.raises(ValueError, match="already belongs to"):
        Warehouse(spark, str(tmp_path / "second"), prefix="taken_").full_refresh(
            TABLE, numbers(spark, 2)
        )
    assert_rows(owner.read(TABLE), [(1,)])


def test_warehouse_location_can_contain_spaces(spark, tmp_path):
    location = str(tmp_path / "sales warehouse")
    Warehouse(spark, location, prefix="spaced_").full_refresh(
        TABLE, create_df(spark, [(1, "a b")], "n int, p string"), "p"
    )
    assert_rows(Warehouse(spark, location).read(TABLE), [(1, "a b")])


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    old, new = (
        warehouse.full_refresh(TABLE, numbers(spark, value)) for value in (1, 2)
    )
    assert warehouse.superseded_folders() == [
        f"{warehouse.location}/{old.version.folder}"
    ]
    warehouse.clear()
    assert not spark.catalog.tableExists(warehouse.name(TABLE))
    assert len(warehouse.superseded_folders()) == 2
    assert_rows(warehouse.read_staged(new), [(2,)])


def test_oversized_strings_are_quarantined_or_fail_in_strict_mode(spark, warehouse):
    df = create_df(spark, [("fits",), ("x" * 51,)], "name string")
    schema = build_schema(name=TEXT)
    with pytest.raises(Exception, match="more than 50 characters"):
        load_with_schema(warehouse, "bronze.names", df, schema, strict=True)
    assert not warehouse.has("bronze.names")
    load_with_schema(warehouse, "bronze.names", df, schema)
    assert_rows(warehouse.read("bronze.names"), [("fits",)])
    assert_rows(warehouse.read("quarantine.names"), [("x" * 51, "name")])


def test_step_failure_is_logged_and_raised_while_other_steps_complete(spark, warehouse):
    steps = {
        "sound": lambda: RowCounts(3, 2),
        "broken": with_failing_task(numbers(spark, 1)).collect,
    }
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        Run(warehouse).steps("silver", steps)
    entries = {entry.table_name: entry for entry in read_audit_log(warehouse).collect()}
    assert [entries[name].status for name in ("sound", "broken", "ALL")] == [
        "succeeded",
        "failed",
        "failed",
    ]
    assert (entries["sound"].rows_in, entries["sound"].rows_out) == (3, 2)
    assert (entries["broken"].error_code, entries["broken"].error_state) == (
        "USER_RAISED_EXCEPTION",
        "P0001",
    )
    assert INJECTED_FAILURE_MESSAGE in entries["broken"].error_message


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outer = create_scratch_folder(spark)
    with scratch_scope():
        inner = create_scratch_folder(spark)
        assert (
            inner.path.startswith(get_checkpoint_dir(spark).rstrip("/"))
            and local(inner.path).exists()
        )
    assert local(outer.path).exists() and not local(inner.path).exists()


def test_partitioned_table_stays_visible_to_other_sessions_during_refresh(
    spark, warehouse
):
    def refresh(value: int) -> None:
        warehouse.full_refresh(
            TABLE,
            create_df(spark, [(value, "a"), (value, "b")], "n int, part string"),
            "part",
        )

    refresh(0)
    reader_session = spark.newSession()
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(lambda: [refresh(value) for value in range(1, 8)])
        while not write_future.done():
            assert reader_session.catalog.tableExists(warehouse.name(TABLE))
            assert reader_session.table(warehouse.name(TABLE)).columns == ["n", "part"]
        write_future.result()
    assert_rows(reader_session.table(warehouse.name(TABLE)), [(7, "a"), (7, "b")])
    assert len(spark.catalog.listTables(warehouse.namespace("silver"))) == 3


def test_opening_up_to_date_warehouse_does_not_modify_catalog(
    spark, warehouse, monkeypatch
):
    warehouse.full_refresh(TABLE, numbers(spark, 1))
    warehouse.publish(
        warehouse.stage_batch("silver.appended", numbers(spark, 2), "first")
    )
    warehouse.publish_view(
        "gold.same", f"\n  SELECT n FROM {warehouse.name(TABLE)}\n", {"n": "A number"}
    )
    statements, run_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or run_sql(sql)
    )
    assert_rows(
        Warehouse(spark, warehouse.location).read("silver.appended"), [(2, "first")]
    )
    assert all(sql.startswith("DESCRIBE") for sql in statements)
