"""DataFrame helpers shared by the text operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cupel.files import ManagedFolder
from cupel.operators.skew import skewed_join
from cupel.scratch import store

# With a few numeric columns per row, a hash table of this size takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

ROW = "row"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(f"`{name.replace('`', '``')}`")


def fold(df: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a struct named ``ROW`` to avoid name collisions with intermediate columns."""
    return struct(*(column(name) for name in df.columns if name not in exclude)).alias(
        ROW
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, result_columns: dict[str, Column]
) -> DataFrame:
    """Unpack the original columns in order, then add the result columns, replacing any with the same name."""
    columns = {name.lower(): col(ROW)[name].alias(name) for name in original_df.columns}
    columns |= {
        name.lower(): value.alias(name) for name, value in result_columns.items()
    }
    return df.select(*columns.values())


def materialize_to_scratch(
    df: DataFrame, folder: ManagedFolder | None = None
) -> DataFrame:
    """Materialize the DataFrame in the shared scratch folder and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return store(df, folder)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


class _PickledByValue:
    """Pickles the wrapped value with its class definitions, which a plain broadcast would import on the executor."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is defined in this package. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def join_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow table, broadcasting it to avoid a shuffle if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    if narrow_df.count() <= MAX_BROADCAST_ROWS:
        return wide_df.join(F.broadcast(narrow_df), on, how)
    return skewed_join(wide_df, narrow_df, on, how)
