"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cupel.files import ManagedFolder
from cupel.sizes import SORTABLE_BYTES, fits_single_task, small_scans

COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 8,
    # High-cardinality columns, such as order numbers, compress better without dictionary encoding.
    "parquet.dictionary.page.size": 96 * 1024,
    # A row group cannot be split across read tasks.
    "parquet.block.size": SORTABLE_BYTES // 2,
}

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    spark_context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "cupel")
    folder.remove_at_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Use it for jobs that publish their results."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def store(df: DataFrame, target_folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch folder and read it back.

    Args:
        target_folder: An unused scratch folder created outside the current scope, if the result must outlive it.
    """
    path = f"{(target_folder or create_scratch_folder(df.sparkSession)).path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is small enough that recomputing it is cheaper."""
    return df if fits_single_task(df) else store(df)


def materialize_bucketed(
    df: DataFrame, join_keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like ``store``, but bucket the rows so that a join on ``join_keys`` does not shuffle them."""
    spark = df.sparkSession
    folder = create_scratch_folder(df.sparkSession)
    table_name = folder.name.replace("-", "_")
    with small_scans(df):
        writer = df.write.options(**COMPACT_PARQUET).bucketBy(num_buckets, *join_keys)
        writer.saveAsTable(table_name, format="parquet", path=f"{folder.path}/rows")
    try:
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog table. The table is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE {table_name}")
