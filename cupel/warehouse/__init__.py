"""Named Parquet tables with atomic updates, and an audit log of the runs that modify them."""

from cupel.warehouse.audit import Run
from cupel.warehouse.tables import Staged, Warehouse, scratch_warehouse

__all__ = ["Run", "Staged", "Warehouse", "scratch_warehouse"]
