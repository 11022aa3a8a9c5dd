"""Test physical plan properties that affect cluster performance but are not visible in small query results."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from cupel.layers import open_layers
from cupel.operators.skew import skewed_join
from cupel.registry import get_all_queries
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from tests.support import configured, physical_plan

# The JVM does not JIT-compile methods larger than this many bytes. A stage containing one runs about ten times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def silver(spark, snapshots):
    return open_layers(spark, snapshots["sample"]).silver


@pytest.mark.parametrize("feed", [SALES, DEMOGRAPHICS, LOCATIONS])
def test_row_level_cleaning_does_not_shuffle(silver, feed):
    assert "Exchange" not in physical_plan(silver[feed])


def test_cleaning_preserves_predicate_pushdown_and_column_pruning(silver):
    plan = physical_plan(
        silver[SALES].filter(col("sls_cust_id") == 7).select("sls_order_dt")
    )
    assert (
        "EqualTo(sls_cust_id,7)" in plan
        and "ReadSchema: struct<sls_cust_id:bigint,sls_order_dt:int>" in plan
    )


def test_customer_deduplication_uses_partial_aggregation_and_column_pruning(silver):
    assert "partial_min" in physical_plan(silver[CUSTOMERS])
    assert "ReadSchema: struct<cst_id:bigint>" in physical_plan(
        silver[CUSTOMERS].select("cst_id")
    )


@pytest.mark.parametrize(
    "name", ["fact_sales", "number_sales_lines", "customer_report", "rfm_scores"]
)
def test_global_keys_and_ranks_avoid_single_partition_and_forced_broadcast(
    at_scale, snapshots, name
):
    plan = physical_plan(get_all_queries()[name](at_scale, snapshots["sample"]))
    assert "SinglePartition" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("threshold", "join"),
    [
        ("16k", "BroadcastHashJoin"),
        ("2k", "ShuffledHashJoin"),
        ("100", "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_size(spark, threshold, join):
    skewed_df = spark.range(30_000).select(
        greatest(col("id") - 10_000, lit(0)).alias("id")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = skewed_join(skewed_df, spark.range(1000), "id")
        assert join in physical_plan(joined_df)
        assert joined_df.count() == 11_000


@pytest.mark.parametrize(
    "name", ["silver_sales", "fact_sales", "shipping_performance", "open_order_backlog"]
)
def test_sales_query_codegen_stays_below_jit_method_size_limit(
    spark, snapshots, capsys, name
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        get_all_queries()[name](spark, snapshots["sample"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
