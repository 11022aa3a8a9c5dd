"""Read snapshots: folders that store the raw tables as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import (
    BRONZE_SCHEMAS,
    ERASURE_REQUESTS_SCHEMA,
    ERASURE_REQUESTS,
    EXTRACT_LINES,
    LINE_ARCHIVE_SCHEMA,
    UPDATE_SCHEMAS,
)

SNAPSHOT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    **UPDATE_SCHEMAS,
    EXTRACT_LINES: LINE_ARCHIVE_SCHEMA,
    ERASURE_REQUESTS: ERASURE_REQUESTS_SCHEMA,
}


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in a snapshot."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SNAPSHOT_SCHEMAS[table]).parquet(table_path(folder, table))
