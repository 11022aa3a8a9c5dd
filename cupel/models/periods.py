"""Detect the business's trading period, excluding outlier dates such as 1900 or 2099."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions import month_of
from cupel.reports.daily import Period

_MAX_SALES_GAP = timedelta(days=366)


def find_trading_period(line_counts: DataFrame) -> Period | None:
    """Return the period with the most order lines and no sales gap over a year, or None if no line has a date.

    Args:
        line_counts: Rows with ``order_date`` and ``line_count``. One row per month is collected to the driver.
    """
    by_month = line_counts.dropna(subset="order_date").groupBy(month_of("order_date"))
    monthly_stats = by_month.agg(
        F.min("order_date"), F.max("order_date"), F.sum("line_count")
    )
    periods: list[tuple[int, Period]] = []
    for _, start_date, end_date, num_lines in sorted(monthly_stats.collect()):
        if periods and start_date - periods[-1][1].last <= _MAX_SALES_GAP:
            prev_num_lines, (start_date, _) = periods.pop()
            num_lines += prev_num_lines
        periods.append((num_lines, Period(start_date, end_date)))
    return max(periods)[1] if periods else None
