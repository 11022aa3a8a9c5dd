"""Tests for shuffle volume and rows per task in large jobs, with thresholds lowered so small tables count as large."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from cupel import schemas
from cupel.jobs.silver import load_silver_table
from cupel.layers import open_layers
from cupel.models.recommendations import recommend_products
from cupel.operators.joins import integrate_sources
from cupel.operators.skew import skewed_join
from cupel.reports.queries import customer_report
from cupel.session import tuned
from cupel.settings import SNAPSHOT_SETTINGS
from cupel.sources.snapshot import read_table
from cupel.statements import get_statement
from cupel.warehouse import scratch_warehouse
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import assert_rows, write_snapshot

NUM_SALES_LINES = 12_000


@pytest.fixture(scope="module")
def busy(tmp_path_factory) -> str:
    """Write a snapshot of the edge-case tables plus many synthetic sales lines, a third of them for customer 1."""
    randrange = random.Random(3).randrange
    lines = [
        (
            f"B{n // 2}",
            f"P{randrange(300)}",
            randrange(900) if n % 3 else 1,
            20190101 + 100 * randrange(3),
            0,
            0,
            randrange(99),
            1,
            None,
        )
        for n in range(NUM_SALES_LINES)
    ]
    tables = {
        **EDGE_CASE_TABLES,
        schemas.SALES: [*EDGE_CASE_TABLES[schemas.SALES], *lines],
    }
    return write_snapshot(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture
def cramped(spark, monkeypatch) -> SparkSession:
    """Return a session with auto-broadcast disabled and size limits too low for one task to hold the ``busy`` sales."""
    monkeypatch.setattr("cupel.sizes.SORTABLE_BYTES", 20_000)
    monkeypatch.setattr("cupel.sizes.COUNTABLE_BYTES", 3_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    # Make hot key detection sample only a subset of the rows, as it would on a large table.
    monkeypatch.setattr("cupel.operators.skew._SAMPLE_BYTES", 20_000)
    return session


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stage_ids = [stage for stage in stage_ids if tracker.getStageInfo(stage)]
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_stage_ids))


def count_full_shuffles(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() >= NUM_SALES_LINES for stage in stages)


def max_rows_per_task(stages: list) -> float:
    return max(
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in stages
        if stage.numTasks()
    )


def test_overlapping_config_overrides_restore_original_value(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    first_override = tuned(session, config_key, 1000)
    first_override.__enter__()
    with tuned(session, config_key, 2000):
        first_override.__exit__(None, None, None)
        assert session.conf.get(config_key) == "2000"
    assert session.conf.get(config_key, None) is None


@pytest.mark.parametrize("hot", [[], [1, None]], ids=["even", "hot"])
def test_bucketed_join_matches_plain_join_without_full_shuffle(cramped, busy, hot):
    sales_df = read_table(cramped, busy, schemas.SALES)
    labels_df = cramped.range(600).selectExpr("id % 500 AS sls_cust_id", "id AS label")
    expected = sales_df.join(labels_df, "sls_cust_id", "left").collect()
    tables_before = cramped.catalog.listTables()
    with recorded_stages(cramped) as stages:
        assert_rows(
            skewed_join(
                sales_df, labels_df, "sls_cust_id", "left", left_hot=hot, bucketed=True
            ),
            expected,
        )
    assert count_full_shuffles(stages) == 0
    assert cramped.catalog.listTables() == tables_before


def test_large_sales_table_is_partitioned_by_month_without_full_shuffle(cramped, busy):
    warehouse = scratch_warehouse(cramped)
    monthly_settings = replace(SNAPSHOT_SETTINGS, sales_by_month=True)
    sales_df = read_table(cramped, busy, schemas.SALES)
    with recorded_stages(cramped) as stages:
        counts = load_silver_table(warehouse, schemas.SALES, sales_df, monthly_settings)
    assert count_full_shuffles(stages) == 0
    assert (
        counts.rows_out
        == warehouse.read(f"silver.{schemas.SALES}").count()
        == sales_df.count()
    )


def brute_force_recommendations(purchases: list[tuple[int, str]]) -> Iterator[tuple]:
    """Yield the expected recommendations after one pass by scoring every unpurchased product for each customer."""
    purchase_counts = Counter(purchases)
    buyer_counts = Counter(product for _, product in purchase_counts)
    popularity_rank = {
        product: i
        for i, product in enumerate(
            sorted(buyer_counts, key=lambda p: (-buyer_counts[p], p))
        )
    }

    def count_neighbor_labels(edges: list[tuple], source_labels: dict) -> dict:
        counts = defaultdict(Counter)
        for target, source in edges:
            counts[target][source_labels[source]] += 1
        return counts

    cluster_labels = popularity_rank
    for edges in (purchases, [pair[::-1] for pair in purchases]):
        cluster_sizes = Counter(cluster_labels[source] for _, source in edges)
        cluster_labels = {
            target: min(
                (
                    counts.total() * (cluster_sizes[label] / len(purchases))
                    - counts[label],
                    label,
                )
                for label in counts
            )[1]
            for target, counts in count_neighbor_labels(edges, cluster_labels).items()
        }
    cluster_buyer_counts = Counter(
        cluster_labels[product] for _, product in purchase_counts
    )
    for customer, counts in count_neighbor_labels(purchases, cluster_labels).items():
        scores = {
            product: (1 - 1 / 3)
            * (
                counts[label]
                / counts.total()
                * (buyer_counts[product] / cluster_buyer_counts[label])
            )
            + 1 / 3 * buyer_counts[product] / len(purchase_counts)
            for product, label in cluster_labels.items()
            if (customer, product) not in purchase_counts
        }
        top_products = sorted(
            (-score, popularity_rank[product], product)
            for product, score in scores.items()
        )[:10]
        yield from (
            (customer, rank, product, -score)
            for rank, (score, _, product) in enumerate(top_products, start=1)
        )


def test_recommendations_match_brute_force_and_shuffle_candidates_once(cramped, busy):
    sales_df = (
        open_layers(cramped, busy)
        .silver[schemas.SALES]
        .filter("sls_ord_num RLIKE '^B[0-9]+$'")
    )
    sales_df = sales_df.filter("year(sls_order_dt) = 2019")
    purchases = list(
        map(tuple, sales_df.select("sls_cust_id", "sls_prd_key").collect())
    )
    with recorded_stages(cramped) as stages:
        assert_rows(
            recommend_products(sales_df, date(2020, 1, 1), passes=1),
            brute_force_recommendations(purchases),
        )
    assert count_full_shuffles(stages) == 1


def test_integrate_sources_shuffles_master_table_once(cramped):
    sources = [
        (cramped.range(1000).selectExpr("string(id) AS cid", f"id AS {name}"), "cid")
        for name in "ab"
    ]
    with recorded_stages(cramped) as stages:
        joined_df = integrate_sources(cramped.range(NUM_SALES_LINES), "id", sources)
        assert_rows(
            joined_df,
            [
                (n, n, n) if n < 1000 else (n, None, None)
                for n in range(NUM_SALES_LINES)
            ],
        )
    assert count_full_shuffles(stages) == 1
