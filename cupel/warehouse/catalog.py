"""Register table locations in the Spark catalog. All tables are external, so dropping one does not delete its files.

A table switches to its next version in a single statement, so readers see either the old data or the new. An
unpartitioned table is switched by changing its location. A partitioned table would need one statement per partition,
so it is exposed as a view over a version-specific table, and the view is altered instead.
"""

import json
from urllib.parse import unquote

from pyspark.sql import SparkSession

from cupel.warehouse.manifest import TableVersion

# Spark's placeholder for a null partition value in a directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SELECT_ALL_PREFIX = "SELECT * FROM "


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace at ``location`` if needed. Raises ``ValueError`` if it already exists at another location."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_sql_string(location)}"
        )
    elif (
        existing_location := unquote(spark.catalog.getDatabase(name).locationUri)
    ) != location:
        raise ValueError(
            f"namespace {name} already belongs to {existing_location}; give this warehouse another prefix"
        )


def drop(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists, along with its version-specific tables."""
    if metadata := _describe_table(spark, name):
        spark.sql(f"DROP {'VIEW' if 'view_text' in metadata else 'TABLE'} {name}")
    _drop_versions(spark, name, keep=())


def create_or_replace_view(spark: SparkSession, name: str, definition: str) -> None:
    """Create a view, replacing any table or view with the same name."""
    if (metadata := _describe_table(spark, name)) and "view_text" not in metadata:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} {definition}")
    if metadata:
        _drop_versions(spark, name, keep=())


def matches_view_definition(spark: SparkSession, name: str, definition: str) -> bool:
    """Return whether ``name`` is a view whose query matches the one in ``definition``."""
    query = _describe_table(spark, name).get("view_text")
    return bool(query) and definition.strip().endswith(query.strip())


def points_to_version(
    spark: SparkSession, root: str, name: str, version: TableVersion
) -> bool:
    """Return whether ``name`` resolves to the given table version."""
    metadata = _describe_table(spark, name)
    if "view_text" in metadata:
        return metadata["view_text"] == _SELECT_ALL_PREFIX + _version_table_name(
            name, version
        )
    location = metadata.get("location", "")
    return not version.partition_by and f"{root}/{version.folder}" in (
        location,
        unquote(location),
    )


def switch_version(
    spark: SparkSession,
    root: str,
    name: str,
    version: TableVersion,
    previous: TableVersion | None = None,
) -> None:
    """Point ``name`` at the given table version. ``previous`` is the version being replaced, if known.

    The name is briefly unavailable only when an unpartitioned table loses columns or becomes partitioned, because
    the table is then replaced by a view.
    """
    metadata = _describe_table(spark, name)
    location = quote_sql_string(f"{root}/{version.folder}")
    if not version.partition_by and not metadata:
        spark.sql(
            f"CREATE TABLE {name} ({version.ddl}) USING parquet LOCATION {location}"
        )
        return
    if not version.partition_by and "view_text" not in metadata:
        current_columns = (
            [*previous.columns.items()] if previous else spark.table(name).dtypes
        )
        target_columns = [*version.columns.items()]
        if (
            target_columns[: len(current_columns)] == current_columns
            and "partition_columns" not in metadata
        ):
            if added_columns_ddl := TableVersion(
                dict(target_columns[len(current_columns) :]), version.folder
            ).ddl:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added_columns_ddl})")
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return

    version_table = _register_version(spark, root, name, version)
    if "view_text" in metadata:
        spark.sql(f"ALTER VIEW {name} AS {_SELECT_ALL_PREFIX}{version_table}")
        # Keep the previous backing table until the next switch, since a reader may have just resolved the view to it.
        _drop_versions(
            spark,
            name,
            keep=(
                version_table,
                metadata["view_text"].removeprefix(_SELECT_ALL_PREFIX),
            ),
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE VIEW {name} AS {_SELECT_ALL_PREFIX}{version_table}")


def measure(spark: SparkSession, name: str, version: TableVersion) -> None:
    """Compute size statistics for a partitioned version, which Spark otherwise treats as infinitely large."""
    spark.sql(
        f"ANALYZE TABLE {_version_table_name(name, version)} COMPUTE STATISTICS NOSCAN"
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def _version_table_name(name: str, version: TableVersion) -> str:
    return f"{name}__{version.folder.rsplit('-', 1)[1]}"


def _register_version(
    spark: SparkSession, root: str, name: str, version: TableVersion
) -> str:
    version_table = _version_table_name(name, version)
    location = quote_sql_string(f"{root}/{version.folder}")
    partition_clause = (
        f"PARTITIONED BY ({version.partition_by})" if version.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {version_table} ({version.ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    partition_specs = [
        f"PARTITION ({version.partition_by} = {'NULL' if value == NULL_PARTITION else quote_sql_string(value)})"
        f" LOCATION {quote_sql_string(f'{root}/{partition_dir}')}"
        for value, partition_dir in version.partitions.items()
    ]
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {version_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    return version_table


def _drop_versions(spark: SparkSession, name: str, keep: tuple[str, ...]) -> None:
    namespace, base_name = name.split(".")
    for row in spark.sql(f"SHOW TABLES IN {namespace} LIKE '{base_name}__*'").collect():
        version_table = f"{namespace}.{row.tableName}"
        if not row.isTemporary and version_table not in keep:
            spark.sql(f"DROP TABLE {version_table}")
