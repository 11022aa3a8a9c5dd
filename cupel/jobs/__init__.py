"""Warehouse full-load jobs: extract files to bronze, bronze to silver, silver to gold."""

from cupel.jobs.bronze import load_bronze
from cupel.jobs.consolidation import consolidate_units
from cupel.jobs.erasure import erase_customers, rows_to_erase
from cupel.jobs.full_load import resume_warehouse, run_warehouse
from cupel.jobs.replay import replay_warehouse
from cupel.jobs.setup import init_warehouse
from cupel.jobs.silver import load_sales_strictly, load_silver

__all__ = [
    "consolidate_units",
    "load_bronze",
    "load_sales_strictly",
    "replay_warehouse",
    "resume_warehouse",
    "rows_to_erase",
    "run_warehouse",
]
