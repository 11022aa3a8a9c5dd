"""The date dimension, which lets dashboards group fact dates by week, quarter or weekday."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    explode,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from cupel.schemas import SALES_DATES


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per day for each year that has an order, shipping or due date in silver sales.

    Other years are skipped, so an outlier such as 1900 or 2099 does not add a century of rows. ``date_key``
    uses the source systems' yyyyMMdd format, and ``weekday`` starts at 1 for Monday.
    """
    years = sales.select(
        explode(array(*map(year, SALES_DATES))).alias("year")
    ).distinct()
    year_dates = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    day = col("calendar_date")
    return years.withColumn("calendar_date", explode(year_dates)).select(
        (col("year") * 10_000 + month(day) * 100 + dayofmonth(day)).alias("date_key"),
        day,
        "year",
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dayofmonth(day).alias("day_of_month"),
        weekofyear(day).alias("iso_week"),
        (weekday(day) + 1).alias("weekday"),
        (weekday(day) >= 5).alias("is_weekend"),
        (day == last_day(day)).alias("is_month_end"),
    )
