"""Test star schema joins and consistency across the derived, view-based and materialized implementations."""

from datetime import date

import pytest
from cupel.layers import open_layers
from cupel.operators.joins import (
    Lookup,
    DuplicateKeyError,
    find_orphans,
    integrate_sources,
    lookup_attributes,
)
from cupel.plans.star import CUSTOMER, DerivedStar
from cupel.reports import customers, products, sales
from cupel.schemas import LOCATIONS
from cupel.statements import get_statement
from tests.support import assert_matches_sql, assert_rows, run_reference_sql, create_df


def test_string_join_keys_ignore_only_case_and_trailing_spaces(either):
    sales_df = create_df(either, zip(["p1 ", " P1", "P2", None]), "sold string")
    products_df = create_df(
        either, [("P1", 1), ("P2", 2), ("p2", 3), (None, 4)], "number string, key int"
    )
    joined_df = lookup_attributes(
        sales_df, Lookup(products_df, "number", "sold", ["key"])
    )
    assert_rows(
        joined_df, [("p1 ", 1), (" P1", None), ("P2", 2), ("P2", 3), (None, None)]
    )


def test_sources_join_on_numeric_key_and_duplicate_keys_fan_out(either):
    master_df = create_df(either, zip([0, 42, 43]), "id bigint")
    demographics_df = create_df(
        either,
        [("00042", "a"), (" +42", "b"), ("", "c"), ("x", "d"), ("7", "e")],
        "cid string, b string",
    )
    locations_df = create_df(
        either, [("42", "x"), ("42", "x"), ("43", "y")], "cid string, home string"
    )
    joined_df = integrate_sources(
        master_df, "id", [(demographics_df, "cid"), (locations_df, "cid")]
    )
    assert_rows(
        joined_df,
        [(0, None, None), (43, None, "y"), *[(42, "a", "x"), (42, "b", "x")] * 2],
    )
    with pytest.raises(DuplicateKeyError, match="cid 42 occurs 2 times"):
        integrate_sources(master_df, "id", [(locations_df, "cid")], require_unique=True)


@pytest.mark.parametrize(
    "keys",
    [[1, 2, 3], [1, 3], [1, 1, 3], []],
    ids=["gapless", "gap", "gap and repeat", "empty"],
)
def test_find_orphans_returns_each_row_with_an_unmatched_dimension_once(spark, keys):
    rows = [
        (customer, product)
        for customer in (None, 0, 2, 3, 4)
        for product in (None, 1, 2)
    ] * 2
    dimensions = {
        "c_": (create_df(spark, zip(keys), "c bigint"), "c"),
        "p_": (create_df(spark, [(1,)], "p bigint"), "p"),
    }
    joined_rows = [
        (c, p, c if c in keys else None, p if p == 1 else None) for c, p in rows
    ]
    orphans_df = find_orphans(create_df(spark, rows, "c bigint, p bigint"), dimensions)
    assert_rows(orphans_df, [row for row in joined_rows if None in row])


def assert_star_matches_sql(star, snapshot):
    results = {
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "fact_sales": star.fact_sales,
        "orphan_sales": star.orphans(),
        "sales_cube": sales.cube(star),
        "customer_report": customers.compute_lifetime_purchases(star),
        "product_report": products.compute_lifetime_sales(star),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, get_statement(name), snapshot)
    expected = run_reference_sql(
        "SELECT * FROM fact_sales WHERE order_date BETWEEN '2023-03-01' AND '2023-05-05'",
        snapshot,
    )
    assert_rows(
        star.ordered_between(date(2023, 3, 1), date(2023, 5, 5)).fact_sales, expected
    )


@pytest.mark.parametrize("wanted", [[], ["country"]])
def test_duplicate_dimension_rows_are_aggregated_into_one_lookup_row(
    spark, snapshots, wanted
):
    duplicates_df = spark.range(250_000).selectExpr("'2' AS cid", "'Chile' AS cntry")
    star = DerivedStar(
        dict(open_layers(spark, snapshots["odd"]).silver) | {LOCATIONS: duplicates_df}
    )
    (lookup_row,) = (
        star._lookup(CUSTOMER, wanted).table.filter("customer_id = 2").collect()
    )
    assert lookup_row[CUSTOMER.copies] >= 250_000
    assert star.sales_with(*wanted).count() == star.fact_sales.count()
