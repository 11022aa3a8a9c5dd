"""Versioned manifests that map each table to the directory holding its current data.

Each commit adds one numbered JSON file, and the highest number is current. Creating that file is the commit point,
so multiple tables can be updated atomically and a new session can discover them without a metastore.
"""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from cupel import files


@dataclass(frozen=True)
class TableVersion:
    """The schema and data location of one table version. Paths are relative to the warehouse root.

    Attributes:
        columns: The SQL type of each column.
        partitions: For a partitioned table, maps each partition value, as a string, to its directory.
    """

    columns: dict[str, str]
    folder: str
    partition_by: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The column definitions as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a warehouse's tables, views and metadata.

    Attributes:
        prefix: The prefix for the warehouse's namespace names.
        views: Each view's column list and query, in dependency order.
        notes: Small metadata entries that jobs publish with their tables, such as a stream's last batch.
    """

    number: int = 0
    prefix: str = ""
    tables: dict[str, TableVersion] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    notes: dict[str, dict] = field(default_factory=dict)


def _path(location: str, number: int) -> str:
    return f"{location}/_manifest/{number:012d}.json"


def warehouse_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a manifest has been published at this location."""
    return files.exists(spark, _path(location, 1))


def is_outdated(spark: SparkSession, location: str, manifest: Manifest) -> bool:
    """Return whether a newer manifest has been committed."""
    return files.exists(spark, _path(location, manifest.number + 1))


def load_manifest(spark: SparkSession, location: str) -> Manifest | None:
    """Load the latest manifest, if any. Numbers are consecutive, so a binary search avoids listing the directory."""

    def is_missing(number: int) -> bool:
        return not files.exists(spark, _path(location, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    if upper_bound == 1:
        return None
    latest_number = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing) - 1
    )
    payload = json.loads(files.read_text(spark, _path(location, latest_number)))
    tables = {
        name: TableVersion(**version) for name, version in payload.pop("tables").items()
    }
    return Manifest(tables=tables, **payload)


def save_manifest(spark: SparkSession, location: str, manifest: Manifest) -> None:
    """Commit a manifest. Raises ``FileExistsError`` if another writer has already committed the same number."""
    files.create_text_file(
        spark, _path(location, manifest.number), json.dumps(asdict(manifest))
    )
