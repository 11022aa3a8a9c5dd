"""Create the warehouse layers and their typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cupel.operators.conform import cast_to_schema
from cupel.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from cupel.warehouse import Warehouse

DECLARED_TABLES = {"bronze": BRONZE_SCHEMAS, "silver": SILVER_SCHEMAS, "gold": {}}


def create_missing_tables(warehouse: Warehouse) -> None:
    """Create the three namespaces and an empty table for each declared table that does not exist yet."""
    staged_tables = []
    for layer, schemas in DECLARED_TABLES.items():
        warehouse.namespace(layer)
        for feed, schema in schemas.items():
            if not warehouse.has(table := f"{layer}.{feed}"):
                staged_tables.append(warehouse.stage_empty(table, schema))
    if staged_tables:
        warehouse.publish(*staged_tables)


def init_warehouse(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame] | None = None
) -> None:
    """Clear the warehouse and reinitialize its tables.

    Args:
        raw_tables: Already typed DataFrames, keyed by feed, to store unchanged as the bronze layer.
    """
    warehouse.clear()
    if raw_tables:
        bronze_tables = {
            f"bronze.{feed}": cast_to_schema(df, BRONZE_SCHEMAS[feed])
            for feed, df in raw_tables.items()
        }
        warehouse.publish_tables(bronze_tables)
    create_missing_tables(warehouse)
