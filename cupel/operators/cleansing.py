"""Row-level cleansing transformations. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substr, trim

from cupel.functions import timestamp_literal
from cupel.schemas import LOAD_TIME


class KeyPart(NamedTuple):
    """A substring of a fixed-position key: its 1-based start, optional length and optional string replacement."""

    start: int
    length: int | None = None
    replace: tuple[str, str] | None = None

    def of(self, key: Column | str) -> Column:
        """Extract and trim this part of ``key``. The result is empty if the key ends before ``start``."""
        length = None if self.length is None else lit(self.length)
        part = trim(substr(key, lit(self.start), length))
        return F.replace(part, *map(lit, self.replace)) if self.replace else part


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(*(col(old).alias(new) for old, new in column_mapping.items()))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, the filter is pushed down to a Parquet scan."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def trim_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces."""
    return df.withColumns({name: trim(name) for name in columns})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def truncate_to_date(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to date, dropping the time of day."""
    return df.withColumns({name: col(name).cast("date") for name in columns})


def split_composite_key(
    df: DataFrame, column: str, parts: Mapping[str, KeyPart]
) -> DataFrame:
    """Add one column per part of a fixed-position key. A part may overwrite the key column itself."""
    return df.withColumns({name: part.of(column) for name, part in parts.items()})


def add_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp to every row as an audit column."""
    return df.withColumn(LOAD_TIME, timestamp_literal(load_time))
