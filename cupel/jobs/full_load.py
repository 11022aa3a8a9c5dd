"""Resumable end-to-end load from extract files to the published star schema."""

from cupel import files
from cupel.jobs.bronze import load_bronze
from cupel.jobs.gold import build_gold
from cupel.jobs.setup import create_missing_tables
from cupel.jobs.silver import load_silver
from cupel.scratch import scratch_scope
from cupel.settings import LoadSettings
from cupel.warehouse import Run, Warehouse
from cupel.warehouse.audit import counted

ORPHAN_SALES = "control.orphan_sales"

_LATEST_RUN = "full_load"


def run_warehouse(
    warehouse: Warehouse,
    source_folder: str,
    settings: LoadSettings,
    materialize: bool = False,
) -> Run:
    """Load bronze from a source folder and silver from bronze, publish gold, and store its orphan sales.

    The run's arguments are persisted in the warehouse so that ``resume_warehouse`` can reuse them.
    """
    run = Run(warehouse)
    run_config = {
        "run_id": run.run_id,
        "source_folder": files.qualify_path(warehouse.spark, source_folder),
        "settings": settings.as_note(),
        "materialize": materialize,
    }
    warehouse.publish(notes={_LATEST_RUN: run_config})
    _execute_load(run, source_folder, settings, materialize)
    return run


def resume_warehouse(warehouse: Warehouse) -> Run:
    """Resume the latest ``run_warehouse``, skipping tables it already built. This is a no-op for a finished run."""
    run_config = warehouse.note(_LATEST_RUN)
    if run_config is None:
        raise ValueError(f"no run has been started at {warehouse.location}")
    run = Run(warehouse, run_config["run_id"])
    if not run.has_finished():
        _execute_load(
            run,
            run_config["source_folder"],
            LoadSettings.from_note(run_config["settings"]),
            run_config["materialize"],
        )
    return run


def _execute_load(
    run: Run, source_folder: str, settings: LoadSettings, materialize: bool
) -> None:
    warehouse = run.warehouse
    with run.logged(), scratch_scope():
        create_missing_tables(warehouse)
        load_bronze(
            warehouse,
            source_folder,
            settings.max_bad_lines,
            run,
            settings.required_feeds,
        )
        load_silver(warehouse, settings, run)
        orphans_df, get_row_count = counted(build_gold(warehouse, materialize, run))
        with run.logged(*ORPHAN_SALES.split(".")) as counts:
            warehouse.full_refresh(ORPHAN_SALES, orphans_df)
            counts.rows_out = get_row_count()
