"""Each approximate query stays within its error bound of the exact result."""

import math

import pytest

from cupel.sketches import queries
from tests.support import data_folder, run_reference_sql


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, snapshots) -> str:
    """Return a snapshot path. The large sample has more customers than a sketch has entries."""
    return (
        data_folder("sf0.1") if request.param == "large" else snapshots[request.param]
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    values_by_year = run_reference_sql(
        """
        SELECT year, list(value ORDER BY value)
        FROM (
            SELECT year(min(order_date)) AS year, sum(sales_amount) AS value
            FROM loaded_sales_lines WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
        )
        WHERE year IS NOT NULL AND value IS NOT NULL
        GROUP BY year ORDER BY year
        """,
        folder,
    )
    estimates = sorted(queries.approx_order_value_quantiles(spark, folder).collect())
    for row, (year, values) in zip(estimates, values_by_year, strict=True):
        assert (row.order_year, row.orders) == (year, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            min_rank = math.floor((quantile - 0.001) * len(values))
            max_rank = math.ceil((quantile + 0.001) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_reports_heavy_hitters_with_at_least_one_percent_of_lines(spark, folder):
    heavy_hitters = run_reference_sql(
        """
        SELECT column_name, key_value, count(*)
        FROM (SELECT sls_cust_id::TEXT AS sls_cust_id, product_number AS sls_prd_key FROM loaded_sales_lines)
        UNPIVOT (key_value FOR column_name IN (sls_cust_id, sls_prd_key))
        GROUP BY ALL
        HAVING 100 * count(*) >= (SELECT count(*) FROM crm_sales_details)
        """,
        folder,
    )
    assert sorted(queries.approx_heavy_keys(spark, folder).collect()) == sorted(
        heavy_hitters
    )
