"""Conform DataFrames to a target schema. Oversized strings are reported or rejected, never truncated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from cupel.schemas import TEXT_WIDTH


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types. Other columns are dropped."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"declared columns are missing: {', '.join(missing)}")
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def first_oversized_column(schema: StructType, max_length: int = TEXT_WIDTH) -> Column:
    """Return the name of each row's first string column longer than ``max_length`` code points, or null if none."""
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return coalesce(
        *(when(length(name) > max_length, name) for name in string_cols),
        lit(None).cast("string"),
    )


def conform_schema(
    df: DataFrame, schema: StructType, max_length: int = TEXT_WIDTH
) -> DataFrame:
    """Cast ``df`` to ``schema``. A string longer than ``max_length`` code points fails the job that reads it."""

    def enforce_max_length(field: StructField) -> Column:
        value = col(field.name)
        if not isinstance(field.dataType, StringType):
            return value
        length_error = raise_error(
            f"{field.name} holds text of more than {max_length} characters"
        )
        return (
            when(length(value) > max_length, length_error)
            .otherwise(value)
            .alias(field.name)
        )

    return cast_to_schema(df, schema).select(*map(enforce_max_length, schema))
