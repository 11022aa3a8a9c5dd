"""Load tables with schema enforcement for columns, types and maximum string length."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.operators.conform import (
    cast_to_schema,
    conform_schema,
    first_oversized_column,
)
from cupel.warehouse.tables import Warehouse


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"quarantine.{table.split('.')[1]}"


def load_with_schema(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    schema: StructType,
    strict: bool = False,
) -> None:
    """Overwrite a table with the rows that conform to ``schema``. A missing column raises an error.

    Rows with oversized strings go to the quarantine table, where ``too_wide`` names the first offending column. With
    ``strict``, such rows fail the load instead and nothing is written.
    """
    if strict:
        warehouse.full_refresh(table, conform_schema(df, schema))
        return
    typed_df = cast_to_schema(df, schema)
    oversized_column = first_oversized_column(schema)
    rejected_df = typed_df.filter(oversized_column.isNotNull()).withColumn(
        "too_wide", oversized_column
    )
    warehouse.publish_tables(
        {
            table: typed_df.filter(oversized_column.isNull()),
            quarantine_table_name(table): rejected_df,
        }
    )
