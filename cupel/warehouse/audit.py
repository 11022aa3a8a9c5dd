"""Audit log of the status, row counts, duration and errors for each run and table."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DoubleType

from cupel import files
from cupel.schemas import BIGINT, INT, TEXT, TIMESTAMP, build_schema
from cupel.session import run_concurrently
from cupel.warehouse.catalog import quote_sql_string
from cupel.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

AUDIT_TABLE = "control.load_audit"
AUDIT_SCHEMA = build_schema(
    run_id=TEXT,
    attempt=INT,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    seconds=DoubleType(),
    rows_in=BIGINT,
    rows_out=BIGINT,
    error_code=TEXT,
    error_state=TEXT,
    error_message=TEXT,
)

# Sentinel used as the table name in layer-level entries, and also as the layer in run-level entries.
ALL = "ALL"
SUCCEEDED, FAILED = "succeeded", "failed"


@dataclass
class RowCounts:
    """The number of rows a step read and wrote, if known."""

    rows_in: int | None = None
    rows_out: int | None = None


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the DataFrame with a row count observation, and a function to get the count after it is written."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/{AUDIT_TABLE.replace('.', '/')}"


def _register(warehouse: Warehouse) -> str:
    spark = warehouse.spark
    name = warehouse.name(AUDIT_TABLE)
    if not spark.catalog.tableExists(name):
        files.make_folder(spark, _folder(warehouse))
        definition = f"({AUDIT_SCHEMA.toDDL()}) USING json LOCATION {quote_sql_string(_folder(warehouse))}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    return name


def read_audit_log(warehouse: Warehouse) -> DataFrame:
    """Return the audit entries of all runs. The log is append-only and survives a warehouse reset."""
    name = _register(warehouse)
    warehouse.spark.catalog.refreshTable(name)
    return warehouse.spark.table(name)


def summarize_load(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return row counts and elapsed seconds for a run's bronze and silver loads, per table, per layer and overall."""
    loads_df = read_audit_log(warehouse).filter(
        (col("run_id") == run_id)
        & (col("status") == SUCCEEDED)
        & col("layer").isin("bronze", "silver")
        & (col("table_name") != ALL)
    )
    summary_df = loads_df.rollup("layer", "table_name").agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_out").alias("rows_out"),
        F.sum(col("rows_in") - col("rows_out")).alias("rows_dropped"),
        (F.max("finished_at") - F.min("started_at")).cast("bigint").alias("seconds"),
    )
    return summary_df.fillna(ALL, ["layer", "table_name"])


class Run:
    """A single run attempt that logs its steps and skips those completed by a previous attempt.

    Args:
        run_id: The ID of a previous run to resume. Starts a new run if omitted.
    """

    def __init__(self, warehouse: Warehouse, run_id: str | None = None) -> None:
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex
        # Safe to collect: a run has only a few entries per table and attempt.
        previous_entries = (
            read_audit_log(warehouse).filter(col("run_id") == run_id).collect()
            if run_id
            else []
        )
        self.attempt = max((entry.attempt for entry in previous_entries), default=0) + 1
        self._finished = {
            (entry.layer, entry.table_name)
            for entry in previous_entries
            if entry.status == SUCCEEDED
        }
        _register(warehouse)

    def has_finished(self, layer: str = ALL, table: str = ALL) -> bool:
        """Return whether a previous attempt completed a table, a layer or, by default, the whole run."""
        return (layer, table) in self._finished

    @contextmanager
    def logged(self, layer: str = ALL, table: str = ALL) -> Iterator[RowCounts]:
        """Write one audit entry for the block, with the row counts it sets. Exceptions are logged and re-raised."""
        counts = RowCounts()
        started_at = time.time()
        timer_start = time.monotonic()
        outcome = {"status": FAILED}
        try:
            yield counts
            outcome["status"] = SUCCEEDED
        except BaseException as error:
            outcome |= _describe_error(error)
            raise
        finally:
            seconds = time.monotonic() - timer_start
            timing = {
                "started_at": _format_utc_timestamp(started_at),
                "finished_at": _format_utc_timestamp(started_at + seconds),
                "seconds": seconds,
            }
            self._append(
                {
                    "layer": layer,
                    "table_name": table,
                    **outcome,
                    **timing,
                    **asdict(counts),
                }
            )

    def steps(
        self, layer: str, table_builders: Mapping[str, Callable[[], RowCounts]]
    ) -> None:
        """Build a layer's tables concurrently. If one fails, the others still finish before the run fails."""

        def run_step(table: str) -> None:
            with self.logged(layer, table) as counts:
                vars(counts).update(vars(table_builders[table]()))

        if pending_tables := [
            table for table in table_builders if not self.has_finished(layer, table)
        ]:
            with self.logged(layer):
                run_concurrently(
                    self.warehouse.spark,
                    [partial(run_step, table) for table in pending_tables],
                )

    def _append(self, entry: dict) -> None:
        level = logging.INFO if entry["status"] == SUCCEEDED else logging.WARNING
        logger.log(
            level, "%(layer)s.%(table_name)s %(status)s after %(seconds).1f s", entry
        )
        # Write the entry without a Spark job so that cluster failures can also be logged.
        path = f"{_folder(self.warehouse)}/{self.run_id}-{uuid.uuid4().hex}.json"
        record = {"run_id": self.run_id, "attempt": self.attempt, **entry}
        files.create_text_file(self.warehouse.spark, path, json.dumps(record))


def _format_utc_timestamp(epoch_seconds: float) -> str:
    return (
        datetime.fromtimestamp(epoch_seconds, UTC)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )


def _describe_error(error: BaseException) -> dict:
    is_spark_error = isinstance(error, PySparkException)
    return {
        "error_code": (error.getCondition() if is_spark_error else None)
        or type(error).__name__,
        "error_state": error.getSqlState() if is_spark_error else None,
        "error_message": str(error),
    }
