"""Detect anomalies in daily sales, which indicate a faulty load or an unusual event.

A market is a country and a category. Either may be rolled up to *all*, so that a shortfall too small to detect in
any single market still shows in the aggregate. A market's expected line count is its baseline for the year,
multiplied by month and weekday factors shared by all markets.

Scores are in standard deviations. Each uses the same formula for all markets and treats low line counts as weak
evidence. A window partitioned by market holds one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dayofweek,
    explode,
    greatest,
    grouping,
    lit,
    log,
    median,
    month,
    percentile,
    sequence,
    signum,
    sqrt,
    when,
    year,
)

from cupel.functions import ratio, total
from cupel.models.periods import find_trading_period
from cupel.plans.star import Star
from cupel.reports.daily import Period
from cupel.scratch import store

_MARKET_COLUMNS = ("scope", "country", "category")
_SCOPES = ["country and category", "country", "category", "all"]
_SUM_COLUMNS = (
    "line_count",
    "sales_amount",
    "paid_lines",
    "log_amounts",
    "log_squares",
)

# The earliest date representable as an eight-digit yyyyMMdd integer.
_EARLIEST_DAY = date(1000, 1, 1)

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745

# Lower bound on the spread of log amounts.
_MIN_VALUE_SPREAD = 0.1

# Days beyond this quantile are excluded from the variance estimate, so that outliers do not mask themselves.
_TRIM_QUANTILE = 0.98


def detect_sales_anomalies(
    star: Star,
    start_date: date | None = None,
    end_date: date | None = None,
    threshold: float = 5.0,
) -> DataFrame:
    """Return the market days more than ``threshold`` standard deviations from expected.

    The date range defaults to the whole trading period. ``alert`` is ``no_sales``, ``too_few_lines`` or
    ``too_many_lines`` based on ``volume_score``; ``broken_money`` based on ``money_score``, when too many lines have
    a null, zero or negative amount; or ``unusual_value`` based on ``value_score``, which scores the positive amounts.
    """
    daily_sales = store(
        _aggregate_daily_sales(
            star.ordered_between(start_date or _EARLIEST_DAY, end_date or date.max)
        )
    )
    trading_period = find_trading_period(daily_sales) or Period(date.max, date.max)
    days = _with_expected_lines(
        store(
            _build_daily_market_series(
                daily_sales,
                Period(
                    start_date or trading_period.first, end_date or trading_period.last
                ),
            )
        )
    )
    scored = (
        days.transform(_with_volume_score)
        .transform(_with_money_score)
        .transform(_with_value_score)
    )
    line_count = col("line_count")
    alert = (
        when(
            col("volume_score") < -threshold,
            when(line_count == 0, "no_sales").otherwise("too_few_lines"),
        )
        .when(col("volume_score") > threshold, "too_many_lines")
        .when(col("money_score") > threshold, "broken_money")
        .when(F.abs("value_score") > threshold, "unusual_value")
    )
    metrics = (
        "line_count",
        "expected_lines",
        "sales_amount",
        "volume_score",
        "money_score",
        "value_score",
    )
    return scored.filter(alert.isNotNull()).select(
        *_MARKET_COLUMNS, "order_date", alert.alias("alert"), *metrics
    )


def _over_market_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy(*_MARKET_COLUMNS))


def _robust_spread(column: str) -> Column:
    return _over_market_window(median(F.abs(column))) / _MAD_SCALE_FACTOR


def _with_volume_score(days: DataFrame) -> DataFrame:
    observed = col("line_count")
    expected = col("expected_lines")
    # The Anscombe transform stabilizes variance across high- and low-volume days.
    residuals = days.withColumn(
        "volume", 2 * (sqrt(observed + 3 / 8) - sqrt(expected + 3 / 8))
    )
    trim_limit = _over_market_window(percentile(F.abs("volume"), _TRIM_QUANTILE))
    trimmed = residuals.withColumn(
        "scatter", when(F.abs("volume") <= trim_limit, (observed - expected) ** 2)
    )
    # Lines arrive in whole orders, causing overdispersion that the MAD misses in markets with no sales on most days.
    dispersion = sqrt(
        ratio(_over_market_window(avg("scatter")), _over_market_window(avg(expected)))
    )
    spread = greatest(_robust_spread("volume"), dispersion, lit(1.0))
    return trimmed.withColumn("volume_score", col("volume") / spread)


def _with_money_score(days: DataFrame) -> DataFrame:
    """Add ``money_score``, the binomial deviance residual of the count of lines without a positive amount."""
    line_count = col("line_count")
    paid_lines = col("paid_lines")
    unpaid_rate = (_over_market_window(F.sum(line_count - paid_lines)) + 1) / (
        _over_market_window(F.sum(line_count)) + 2
    )
    unpaid_lines = line_count - paid_lines
    expected_unpaid = col("expected_unpaid")

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(ratio(observed, expected))).otherwise(
            0.0
        )

    deviance = greatest(
        2
        * (
            deviance_term(unpaid_lines, expected_unpaid)
            + deviance_term(paid_lines, line_count - expected_unpaid)
        ),
        lit(0.0),
    )
    score = signum(unpaid_lines - expected_unpaid) * sqrt(deviance)
    return days.withColumn("expected_unpaid", unpaid_rate * line_count).withColumn(
        "money_score", score
    )


def _with_value_score(days: DataFrame) -> DataFrame:
    paid_lines = col("paid_lines")
    daily_mean = ratio("log_amounts", paid_lines)
    mean, mean_square = (
        ratio(_over_market_window(F.sum(name)), _over_market_window(F.sum(paid_lines)))
        for name in ("log_amounts", "log_squares")
    )
    spread = greatest(
        _robust_spread("value"),
        sqrt(F.abs(mean_square - mean**2)),
        lit(_MIN_VALUE_SPREAD),
    )
    residuals = days.withColumn(
        "value",
        (daily_mean - _over_market_window(median(daily_mean))) * sqrt(paid_lines),
    )
    return residuals.withColumn("value_score", col("value") / spread)


def _sum_expressions() -> list[Column]:
    return [total(name).alias(name) for name in _SUM_COLUMNS]


def _aggregate_daily_sales(star: Star) -> DataFrame:
    log_amount = when(col("sales_amount") > 0, log("sales_amount"))
    counts = {"line_count": lit(1), "paid_lines": log_amount.isNotNull().cast("int")}
    order_lines = star.sales_with("country", "category").withColumns(
        counts | {"log_amounts": log_amount, "log_squares": log_amount**2}
    )
    return order_lines.groupBy("order_date", "country", "category").agg(
        *_sum_expressions()
    )


def _build_daily_market_series(daily_sales: DataFrame, period: Period) -> DataFrame:
    """Build gap-filled daily totals for each market, from its first sale in the period to the period's end."""
    order_date = col("order_date")
    scope = lit(_SCOPES)[(grouping("country") * 2 + grouping("category")).cast("int")]
    market_cube = daily_sales.filter(order_date.between(*period)).cube(
        order_date, "country", "category"
    )
    totals = market_cube.agg(scope.alias("scope"), *_sum_expressions()).filter(
        order_date.isNotNull()
    )
    date_spine = totals.groupBy(*_MARKET_COLUMNS).agg(
        explode(sequence(F.min(order_date), lit(period.last))).alias("order_date")
    )
    return (
        totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*_MARKET_COLUMNS, order_date)
        .agg(*_sum_expressions())
    )


def _with_expected_lines(days: DataFrame) -> DataFrame:
    order_date = col("order_date")
    line_count = col("line_count")
    yearly_mean = col("usual")

    def line_rate(denominator: Column, *keys: Column | str) -> Column:
        return ratio(
            *(
                F.sum(value).over(Window.partitionBy(*keys))
                for value in (line_count, denominator)
            )
        )

    overall = days.filter(col("scope") == "all").withColumn(
        "usual", line_rate(lit(1), year(order_date))
    )
    with_month_factor = overall.withColumn(
        "season", line_rate(yearly_mean, month(order_date))
    )
    weekday_factor = line_rate(yearly_mean * col("season"), dayofweek(order_date))
    daily_factors = with_month_factor.select(
        order_date, (col("season") * weekday_factor).alias("factor")
    )
    baseline = line_rate(col("factor"), *_MARKET_COLUMNS, year(order_date))
    return days.join(daily_factors, "order_date").withColumn(
        "expected_lines", baseline * col("factor")
    )
