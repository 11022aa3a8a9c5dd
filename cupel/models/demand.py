"""Forecast monthly demand per category using classical decomposition into seasonality and trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from cupel.functions import month_number, month_of, ratio, total
from cupel.models.periods import find_trading_period
from cupel.plans.star import Star
from cupel.scratch import store

# Half-lives of the exponential decay weights, in months. Seasonality changes more slowly than trend.
_SEASON_HALF_LIFE = 36
_TREND_HALF_LIFE = 9


def category_forecast(star: Star, cutoff: date, months_ahead: int = 6) -> DataFrame:
    """Return monthly forecast, actual and prior-year units per category from ``cutoff``, the first day of a month.

    Seasonal factors are pooled across categories to reduce noise, and each category has its own linear trend. Every
    month since trading began is used, with older months weighted less.
    """
    step = col("step")
    series = store(_aggregate_monthly_units(star, cutoff, months_ahead))
    history = series.filter((step < 0) & (step >= col("first_step")))
    seasonality = _compute_seasonal_factors(history)
    factor = coalesce("factor", lit(1.0))

    trends = _fit_trends(
        history.join(seasonality, "month_of_year", "left").withColumn(
            "level", ratio("units", factor)
        )
    )
    horizon = (
        series.filter(step >= 0)
        .join(trends, "category", "left")
        .join(seasonality, "month_of_year", "left")
    )
    return horizon.select(
        "category",
        add_months(lit(cutoff), step).alias("forecast_month"),
        col("units").alias("actual_quantity"),
        col("units_year_before").alias("last_year_quantity"),
        greatest((col("level") + col("slope") * step) * factor, lit(0.0)).alias(
            "forecast_quantity"
        ),
    )


def _aggregate_monthly_units(star: Star, cutoff: date, months_ahead: int) -> DataFrame:
    """Build a gap-filled series per category sold before the cutoff. ``step`` is the month offset from the cutoff."""
    step = col("step")
    order_lines = star.sales_with("category").filter(
        col("category").isNotNull() & col("order_date").isNotNull()
    )
    by_month = order_lines.groupBy(
        "category", month_of("order_date").alias("order_date")
    )
    monthly_sales = store(
        by_month.agg(total("quantity").alias("units"), count("*").alias("line_count"))
    )
    trading_period = find_trading_period(
        monthly_sales.filter(col("order_date") < lit(cutoff))
    )
    min_step = month_number(
        lit(trading_period.first if trading_period else cutoff)
    ) - month_number(lit(cutoff))
    in_range = step.between(least(min_step, lit(-12)), months_ahead - 1)
    categories = (
        monthly_sales.withColumn(
            "step", month_number("order_date") - month_number(lit(cutoff))
        )
        .groupBy("category")
        .agg(
            F.min(step).alias("earliest"),
            F.min(when(in_range, step)).alias("first_step"),
            map_from_entries(collect_list(when(in_range, struct(step, "units")))).alias(
                "by_step"
            ),
        )
        .filter(col("earliest") < 0)
    )
    return categories.withColumn(
        "step", explode(sequence(min_step, lit(months_ahead - 1)))
    ).select(
        "category",
        "first_step",
        step,
        pmod(step, lit(12)).alias("month_of_year"),
        coalesce(try_element_at("by_step", step), lit(0)).alias("units"),
        coalesce(try_element_at("by_step", step - 12), lit(0)).alias(
            "units_year_before"
        ),
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute a factor per month of the year: the ratio of units to their centered 12-month moving average."""
    window = Window.partitionBy("category").orderBy("step").rangeBetween(-6, 5)
    smoothed = history.withColumn(
        "usual", when(count("*").over(window) == 12, avg("units").over(window))
    )
    full_windows = smoothed.filter(col("usual").isNotNull())
    units, baseline = (
        F.sum(col(name) * _decay_weight(_SEASON_HALF_LIFE))
        for name in ("units", "usual")
    )
    return full_windows.groupBy("month_of_year").agg(
        ratio(units, baseline).alias("factor")
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit each category's ``level`` at the cutoff and its monthly ``slope`` by weighted least squares."""
    step = col("step")
    level = col("level")
    weight = _decay_weight(_TREND_HALF_LIFE)

    def weighted_mean(value: Column) -> Column:
        return ratio(F.sum(value * weight), F.sum(weight))

    raw_slope = ratio(
        weighted_mean(step * level) - weighted_mean(step) * weighted_mean(level),
        weighted_mean(step**2) - weighted_mean(step) ** 2,
    )
    slope = coalesce(when(count("*") > 1, raw_slope), lit(0.0))
    by_category = history.filter(level.isNotNull()).groupBy("category")
    return by_category.agg(
        (weighted_mean(level) - slope * weighted_mean(step)).alias("level"),
        slope.alias("slope"),
    )


def _decay_weight(half_life: int) -> Column:
    return F.pow(lit(2.0), col("step") / half_life)
