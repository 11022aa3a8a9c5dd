"""Atomic writes to warehouse tables, so that a failed job leaves them unchanged.

Spark's ``overwrite`` deletes the old data before the new data is written. Here data is first *staged* in a new
folder that no table references, and then *published*. Published folders are immutable.
"""

import re
import threading
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cupel import files
from cupel.scratch import COMPACT_PARQUET, create_scratch_folder
from cupel.session import run_concurrently
from cupel.sizes import small_scans
from cupel.warehouse import catalog
from cupel.warehouse.manifest import (
    Manifest,
    TableVersion,
    is_outdated,
    load_manifest,
    save_manifest,
)

BATCH = "batch"


@dataclass(frozen=True)
class Staged:
    """Data that has been written but not yet published.

    Attributes:
        replacing: Partition values to overwrite in addition to those written, or None to overwrite the whole table.
    """

    table: str
    version: TableVersion
    replacing: Collection[str] | None = None

    def applied_to(self, current: TableVersion | None) -> TableVersion:
        """Return the table version that results from publishing this write on top of ``current``."""
        if self.replacing is None or current is None:
            return self.version
        # Schema evolution: new partitions may add columns, which are null in existing partitions.
        is_schema_compatible = current.columns.items() <= self.version.columns.items()
        if (
            not is_schema_compatible
            or current.partition_by != self.version.partition_by
        ):
            raise ValueError(
                f"the new partitions of {self.table} do not have the columns of the stored ones"
            )
        retained = {
            value: folder
            for value, folder in current.partitions.items()
            if value not in self.replacing
        }
        return replace(self.version, partitions=retained | self.version.partitions)


class Warehouse:
    """Manages the tables and views under one location, with names like ``silver.crm_cust_info``.

    Opening a location registers any tables and views that are missing or stale in the session catalog, and changes
    nothing else. Only one application may write at a time; its threads can share this instance.

    Args:
        prefix: Namespace prefix for a new warehouse, so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix):
            raise ValueError(
                f"a prefix may hold only letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._lock = threading.RLock()
        self._claimed: set[str] = set()
        self._unmeasured: set[str] = set()
        self._lightly_packed: set[str] = set()
        self._written: dict[str, files.ManagedFolder] = {}
        self._manifest = load_manifest(spark, self.location) or Manifest(prefix=prefix)
        while not self._register():
            self._manifest = load_manifest(spark, self.location)

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer, creating it on first use."""
        name = self._manifest.prefix + layer
        if layer not in self._claimed:
            catalog.ensure_namespace(self.spark, name, f"{self.location}/{layer}")
            self._claimed.add(layer)
        return name

    def name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        layer, table_name = table.split(".")
        return f"{self.namespace(layer)}.{table_name}"

    def has(self, table: str) -> bool:
        """Return whether a table or view has been published."""
        return table in self._manifest.tables or table in self._manifest.views

    def is_view(self, table: str) -> bool:
        """Return whether the name refers to a view, which is recomputed on every read."""
        return table in self._manifest.views

    def read(self, table: str, measured: bool = False) -> DataFrame:
        """Read the current version of a table or view, blocking while another thread is publishing.

        Size statistics for a partitioned table are computed when its writer first reads it, so append-only jobs
        avoid a file listing. Set ``measured`` to compute them regardless of who wrote the table.
        """
        with self._lock:
            if (measured or table in self._unmeasured) and self.version(
                table
            ).partition_by:
                catalog.measure(self.spark, self.name(table), self.version(table))
            self._unmeasured.discard(table)
            return self.spark.table(self.name(table))

    def read_views(self, views: Collection[str]) -> dict[str, DataFrame]:
        """Read several views from a consistent snapshot of their tables, analysing the queries concurrently."""
        with self._lock:
            read_tasks = [partial(self.spark.table, self.name(view)) for view in views]
            return dict(
                zip(views, run_concurrently(self.spark, read_tasks), strict=True)
            )

    def read_staged(self, staged: Staged) -> DataFrame:
        """Read the data of a staged write, whether or not it has been published."""
        reader = self.spark.read.schema(staged.version.ddl)
        return reader.parquet(f"{self.location}/{staged.version.folder}")

    def version(self, table: str) -> TableVersion:
        """Return the current version of a table, which records where its data is stored."""
        return self._manifest.tables[table]

    def note(self, key: str) -> dict | None:
        """Return the latest metadata note published under a key, if any."""
        return self._manifest.notes.get(key)

    def pack_lightly(self, table: str) -> None:
        """Use the session's default compression when staging this table. Intended for frequently rewritten tables."""
        self._lightly_packed.add(table)

    def stage(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Staged:
        """Stage a full overwrite of a table. The partition column, if any, moves to the end of the schema."""
        columns = dict(df.dtypes)
        # Keep input splits small for a partitioned write, because each task sorts its rows.
        with self._writing(table) as folder, (
            small_scans(df) if partition_by else nullcontext()
        ):
            writer = (
                df.write
                if table in self._lightly_packed
                else df.write.options(**COMPACT_PARQUET)
            )
            writer.parquet(
                f"{self.location}/{folder}", mode="append", partitionBy=partition_by
            )
        if not partition_by:
            return Staged(table, TableVersion(columns, folder))
        columns[partition_by] = columns.pop(partition_by)
        names = files.list_names(self.spark, f"{self.location}/{folder}")
        partitions = {
            unquote(name.split("=")[1]): f"{folder}/{name}"
            for name in names
            if "=" in name
        }
        return Staged(table, TableVersion(columns, folder, partition_by, partitions))

    def stage_partitions(
        self, table: str, df: DataFrame, partition_by: str, replacing: Collection
    ) -> Staged:
        """Stage a partition overwrite. Partitions listed in ``replacing`` that receive no rows are dropped."""
        partition_values = {
            catalog.NULL_PARTITION if value is None else str(value)
            for value in replacing
        }
        return replace(self.stage(table, df, partition_by), replacing=partition_values)

    def stage_batch(self, table: str, df: DataFrame, batch: str) -> Staged:
        """Stage an idempotent append, which replaces any earlier batch with the same label."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                f"a batch label may hold only letters, digits and . _ -, not {batch!r}"
            )
        with self._writing(table) as folder:
            partition_path = f"{folder}/{BATCH}={batch}"
            df.write.options(**COMPACT_PARQUET).parquet(
                f"{self.location}/{partition_path}"
            )
        version = TableVersion(
            dict(df.dtypes) | {BATCH: "string"}, folder, BATCH, {batch: partition_path}
        )
        return Staged(table, version, replacing={batch})

    def stage_empty(self, table: str, schema: StructType) -> Staged:
        """Stage an empty table with the given schema."""
        with self._writing(table) as folder:
            return Staged(
                table,
                TableVersion(
                    {field.name: field.dataType.simpleString() for field in schema},
                    folder,
                ),
            )

    def publish(
        self,
        *staged: Staged,
        notes: Mapping[str, dict] | None = None,
        withdraw: Collection[str] = (),
    ) -> None:
        """Atomically publish staged writes and metadata notes, and drop the tables in ``withdraw``."""
        with self._lock:
            current = self._manifest
            changed = {
                write.table: write.applied_to(current.tables.get(write.table))
                for write in staged
            }
            self._commit(
                tables={
                    name: version
                    for name, version in current.tables.items()
                    if name not in withdraw
                }
                | changed,
                views={
                    name: view
                    for name, view in current.views.items()
                    if name not in changed
                },
                notes=current.notes | dict(notes or {}),
            )
            for table, version in changed.items():
                catalog.switch_version(
                    self.spark,
                    self.location,
                    self.name(table),
                    version,
                    current.tables.get(table),
                )
            self._unmeasured.update(changed)
            for table in current.tables.keys() & set(withdraw):
                catalog.drop(self.spark, self.name(table))

    def full_refresh(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Staged:
        """Overwrite a table, leaving it unchanged if the write fails."""
        staged = self.stage(table, df, partition_by)
        self.publish(staged)
        return staged

    def publish_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage several tables concurrently and overwrite them in a single commit."""
        self.publish(
            *run_concurrently(
                self.spark, [partial(self.stage, *table) for table in tables.items()]
            )
        )

    def compact(
        self, table: str, labels: Collection[str] = (), into: str = "compacted"
    ) -> None:
        """Compact the given batches (all by default) into one, to limit the number of files and partitions."""
        version = self.version(table)
        if version.partition_by != BATCH:
            raise ValueError(f"{table} is not appended to in batches")
        # A batch published concurrently by a stream is neither read nor replaced.
        batches = {*(labels or version.partitions), into}
        df = self.read(table).filter(col(BATCH).isin(*batches))
        self.publish(
            replace(
                self.stage_batch(table, df.drop(BATCH).hint("rebalance"), into),
                replacing=batches,
            )
        )

    def publish_view(
        self, view: str, query: str, comments: Mapping[str, str] | None = None
    ) -> None:
        """Create or replace a view. If given, ``comments`` must cover every column, in column order."""
        columns = ", ".join(
            f"{name} COMMENT {catalog.quote_sql_string(text)}"
            for name, text in (comments or {}).items()
        )
        definition = f"({columns}) AS {query}" if columns else f"AS {query}"
        with self._lock:
            if self._manifest.views.get(view) == definition:
                return
            catalog.create_or_replace_view(self.spark, self.name(view), definition)
            tables = {
                name: version
                for name, version in self._manifest.tables.items()
                if name != view
            }
            self._commit(tables=tables, views=self._manifest.views | {view: definition})

    def clear(self) -> None:
        """Drop all tables, views and metadata notes. Data folders are left in place and become superseded."""
        with self._lock:
            to_drop = [*self._manifest.views, *self._manifest.tables]
            self._commit(tables={}, views={}, notes={})
            for table in to_drop:
                catalog.drop(self.spark, self.name(table))

    def superseded_folders(self) -> list[str]:
        """List the folders that no table references any more. They are safe to delete while no job is running."""
        in_use = set()
        for version in self._manifest.tables.values():
            in_use |= {
                version.folder,
                *(folder.rsplit("/", 1)[0] for folder in version.partitions.values()),
            }
        data_folders = (
            f"{layer}/{name}"
            for layer in files.list_names(self.spark, self.location)
            if not layer.startswith("_")
            for name in files.list_names(self.spark, f"{self.location}/{layer}")
            if files.ManagedFolder.NAME.fullmatch(name)
        )
        return [
            f"{self.location}/{folder}"
            for folder in data_folders
            if folder not in in_use
        ]

    def discard_own_copies(self, tables: Collection[str]) -> list[str]:
        """Delete the tables' superseded folders written by this instance, and return those from other writers."""
        path_prefixes = tuple(
            f"{self.location}/{table.replace('.', '/')}-" for table in tables
        )
        superseded = [
            path for path in self.superseded_folders() if path.startswith(path_prefixes)
        ]
        unowned_paths = [path for path in superseded if path not in self._written]
        for path in self._written.keys() & superseded:
            self._written.pop(path).remove()
        return unowned_paths

    @contextmanager
    def _writing(self, table: str) -> Iterator[str]:
        """Yield a new staging folder, relative to the warehouse location, and delete it if the write fails."""
        layer, table_name = table.split(".")
        self.namespace(layer)
        folder = files.ManagedFolder(self.spark, f"{self.location}/{layer}", table_name)
        try:
            yield f"{layer}/{folder.name}"
        except BaseException:
            folder.remove()
            raise
        self._written[folder.path] = folder

    def _commit(self, **changes: dict) -> None:
        new_manifest = replace(
            self._manifest, number=self._manifest.number + 1, **changes
        )
        save_manifest(self.spark, self.location, new_manifest)
        self._manifest = new_manifest
        self._unmeasured.intersection_update(new_manifest.tables)

    def _register(self) -> bool:
        """Sync the catalog with the manifest. Return False if they differ because a writer has since committed."""
        spark, manifest = self.spark, self._manifest
        for table, version in manifest.tables.items():
            if catalog.points_to_version(
                spark, self.location, self.name(table), version
            ):
                spark.catalog.refreshTable(self.name(table))
            elif is_outdated(spark, self.location, manifest):
                return False
            else:
                catalog.switch_version(spark, self.location, self.name(table), version)
                self._unmeasured.add(table)
        for view, definition in manifest.views.items():
            if not catalog.matches_view_definition(spark, self.name(view), definition):
                if is_outdated(spark, self.location, manifest):
                    return False
                catalog.create_or_replace_view(spark, self.name(view), definition)
        return True


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with isolated namespaces in a scratch folder."""
    folder = create_scratch_folder(spark)
    return Warehouse(spark, folder.path, prefix=folder.name.replace("-", "_") + "_")
