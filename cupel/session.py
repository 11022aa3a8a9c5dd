"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance and resource usage, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With a class loader per session, every stream would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep the plan description short, as it is sent to the listeners again after every stage.
    "spark.sql.ui.explainMode": "simple",
    # List several years of monthly partitions on the driver instead of launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (session, config key) to the original value, followed by the overrides of running jobs.
_conf_overrides: dict[tuple[SparkSession, str], list[str | int | None]] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("cupel").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same config and the given shuffle partition count. ``spark`` is not modified."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            new_session.conf.set(name, value)
    new_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return new_session


@contextmanager
def tuned(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark setting that does not affect results.

    If several contexts overlap, the last one to exit restores the original value.
    """
    with _conf_overrides_lock:
        values = _conf_overrides.setdefault((spark, name), [spark.conf.get(name, None)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            values.remove(value)
            if len(values) == 1:
                del _conf_overrides[spark, name]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
