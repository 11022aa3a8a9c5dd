"""Test silver cleaning rules that span multiple columns or rows, using hand-written examples."""

import random
from datetime import date, datetime

import pytest

from cupel.operators.conform import cast_to_schema, conform_schema
from cupel.operators.history import keep_latest
from cupel.plans.silver import build_silver_table
from cupel.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DATE,
    FEEDS,
    PRODUCTS,
    SILVER_SCHEMAS,
    TEXT,
    build_schema,
)
from cupel.settings import SNAPSHOT_SETTINGS
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import assert_rows, create_df, collect_sorted_rows


def silver(spark, feed, rows):
    return build_silver_table(
        feed, create_df(spark, rows, BRONZE_SCHEMAS[feed]), SNAPSHOT_SETTINGS
    )


def test_customer_deduplication_keeps_entire_latest_record(spark):
    records = [
        (1, "Old", date(2020, 1, 1)),
        (1, None, date(2020, 6, 1)),
        (1, "Undated", None),
        (2, "  ", None),
        (3, "Ana", date(2020, 1, 1)),
        (3, " Bo", date(2020, 1, 1)),
        (None, "Nobody", date(2021, 1, 1)),
    ]
    customers_df = silver(
        spark,
        CUSTOMERS,
        [(key, None, name, None, None, None, day) for key, name, day in records],
    )
    assert_rows(
        customers_df.select("cst_id", "cst_firstname"), [(1, None), (2, ""), (3, "Bo")]
    )


def test_product_end_date_is_repaired_only_when_before_start_date(either):
    invalid_end = datetime(2019, 5, 5)
    versions = [
        ("AA-AA-P1", datetime(2020, 1, 1), invalid_end, date(2020, 12, 31)),
        ("aa-aa-p1 ", datetime(2021, 1, 1), datetime(2021, 3, 31), date(2021, 3, 31)),
        ("AA-AA-P1", datetime(2022, 1, 1), invalid_end, None),
        ("AA-AA-P2", datetime(2020, 1, 1), None, None),
        ("AA-AA-P2", datetime(2021, 1, 1), None, None),
        ("AA-AA-P3", datetime(2020, 1, 1), datetime(2999, 1, 1), date(2999, 1, 1)),
        ("AA-AA-P4", datetime(2020, 1, 1), invalid_end, None),
        ("BB-BB-P4", datetime(2021, 1, 1), None, None),
        ("AA-AA-P5", datetime(2020, 1, 1, 12), datetime(2020, 1, 1, 8), None),
        (None, datetime(2020, 1, 1), invalid_end, date(2020, 2, 29)),
        (None, datetime(2020, 3, 1), None, None),
    ]
    rows = [
        (product_id, key, None, None, None, start, end)
        for product_id, (key, start, end, _) in enumerate(versions)
    ]
    repaired_df = silver(either, PRODUCTS, rows).select("prd_id", "prd_end_dt")
    assert_rows(
        repaired_df,
        [(product_id, version[-1]) for product_id, version in enumerate(versions)],
    )


def test_product_key_is_split_by_position(spark):
    cases = {
        "AB-CD-P-7 ": ("AB_CD", "P-7"),
        " AB-CD-P": ("AB_C", "-P"),
        "AB-C": ("AB_C", ""),
        None: (None, None),
    }
    products_df = silver(
        spark, PRODUCTS, [(None, key, None, None, None, None, None) for key in cases]
    )
    assert_rows(
        products_df.select("cat_id", "prd_key", "prd_cost"),
        [(*parts, 0) for parts in cases.values()],
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_silver_matches_declared_schema_and_is_independent_of_row_order(spark, feed):
    rows = EDGE_CASE_TABLES[feed]
    silver_df = silver(spark, feed, rows)
    assert silver_df.schema.simpleString() == SILVER_SCHEMAS[feed].simpleString()
    assert_rows(
        silver(spark, feed, random.Random(1).sample(rows, len(rows))),
        collect_sorted_rows(silver_df),
    )


def test_keep_latest_supports_numeric_ordering_column(spark):
    df = create_df(
        spark,
        [("a", -1, "x"), ("a", 2, "y"), ("a", None, "z"), (None, 1, "w")],
        "k string, n int, v string",
    )
    assert_rows(keep_latest(df, ["k"], ["n"]), [("a", 2, "y"), (None, 1, "w")])


def test_conform_schema_matches_columns_by_name_and_never_truncates_strings(spark):
    target_schema = build_schema(name=TEXT, day=DATE)
    source_schema = "day timestamp_ntz, extra int, name string"
    valid_df = create_df(
        spark,
        [(datetime(2024, 1, 1, 23), 1, "𝒳" * 50), (None, None, None)],
        source_schema,
    )
    assert_rows(
        conform_schema(valid_df, target_schema),
        [("𝒳" * 50, date(2024, 1, 1)), (None, None)],
    )
    with pytest.raises(Exception, match="name holds text of more than 50"):
        conform_schema(
            create_df(spark, [(None, 1, "x" + " " * 50)], source_schema), target_schema
        ).collect()
    with pytest.raises(ValueError, match="missing: day"):
        cast_to_schema(valid_df.drop("day"), target_schema)
