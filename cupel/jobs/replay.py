"""Rebuild silver and gold from the raw layer alone, to recover from lost tables or bad update batches."""

from datetime import datetime

from cupel.jobs.gold import renew_gold
from cupel.jobs.silver import load_silver, silver_settings
from cupel.warehouse import Run, Warehouse


def replay_warehouse(warehouse: Warehouse, cutoff: datetime | None = None) -> Run:
    """Rebuild silver and gold, applying only the updates received before ``cutoff``.

    The raw layer is never modified, so an interrupted replay is safe to rerun, and a replay without a cutoff
    restores every update that an earlier replay excluded.
    """
    run = Run(warehouse)
    with run.logged():
        load_silver(warehouse, silver_settings(warehouse), run, cutoff=cutoff)
        renew_gold(warehouse, run)
    return run
