"""Fulfilment reports: shipping lead times and open order backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from cupel.functions import month_of
from cupel.plans.star import Star
from cupel.reports.daily import MeasureDelta, Period, compute_daily_balances


def compute_shipping_times(star: Star) -> DataFrame:
    """Compute the mean, exact median and exact 95th percentile of days to ship, per country and month."""
    shipped = star.sales_with("country").filter(
        col("shipping_date") >= col("order_date")
    )
    # Pre-aggregate by lead time to reduce each country and month to a small histogram.
    histogram = shipped.groupBy(
        "country",
        month_of("order_date").alias("order_month"),
        datediff("shipping_date", "order_date").alias("days"),
    ).agg(
        count("*").alias("rows"),
        count_if(col("shipping_date") > col("due_date")).alias("after_due"),
    )
    window = Window.partitionBy("country", "order_month")
    cumulative_counts = histogram.withColumns(
        {
            "through": F.sum("rows").over(window.orderBy("days")),
            "whole": F.sum("rows").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("through") * 100 >= col("whole") * percent, col("days")))

    return cumulative_counts.groupBy("country", "order_month").agg(
        F.sum("rows").alias("shipped_rows"),
        (F.sum(col("days") * col("rows")) / F.sum("rows")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.sum("after_due").alias("shipped_after_due"),
    )


def compute_daily_backlog(sales: DataFrame, period: Period) -> DataFrame:
    """Compute the count, quantity and amount of silver lines ordered but not yet shipped as of each day."""
    order_date = col("sls_order_dt")
    ship_date = col("sls_ship_dt")
    increments = [lit(1), col("sls_quantity").cast("bigint"), col("sls_sales")]
    # A line shipped before its order date closes on the order date, so it has no net effect on the backlog.
    close_date = when(ship_date >= order_date, ship_date).when(
        ship_date < order_date, order_date
    )
    deltas = [
        MeasureDelta(order_date, increments),
        MeasureDelta(close_date, [-increment for increment in increments]),
    ]
    return compute_daily_balances(
        sales, deltas, ["open_lines", "open_quantity", "open_amount"], period
    )
