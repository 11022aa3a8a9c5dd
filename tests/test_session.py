"""Test derived Spark sessions, concurrent actions and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from cupel.scratch import get_checkpoint_dir, store
from cupel.session import (
    run_concurrently,
    get_shuffle_partitions,
    with_shuffle_partitions,
)
from tests.support import INJECTED_FAILURE_MESSAGE, assert_rows, configured


def test_derived_session_inherits_config_without_modifying_parent(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        derived_session = with_shuffle_partitions(spark, 3)
    assert derived_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (get_shuffle_partitions(derived_session), get_shuffle_partitions(spark)) == (
        3,
        8,
    )


def test_run_concurrently_preserves_order_and_finishes_all_actions_before_raising(
    spark,
):
    def fail() -> None:
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    results = []
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        run_concurrently(spark, [fail, lambda: results.append(spark.range(5).count())])
    assert results == [5]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    stored_df = store(spark.range(2))
    assert_rows(stored_df, [(0,), (1,)])
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in stored_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="every executor can reach"):
        get_checkpoint_dir(make_fake_cluster_session({}))
