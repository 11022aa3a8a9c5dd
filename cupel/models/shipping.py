"""Predict, at order time, how long an order will take to ship in full."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from cupel.functions import code_of
from cupel.models.regression import fit_linear
from cupel.operators.skew import skewed_join
from cupel.plans.star import Star
from cupel.scratch import store

# Longer lead times are treated as data entry errors.
_MAX_SHIPPING_DAYS = 365

# Smoothing prior: each country's effect is shrunk as if it had this many extra orders at the global mean.
_PRIOR_ORDERS = 10


def shipping_days(star: Star, cutoff: date) -> DataFrame:
    """Return actual and predicted days until the last shipment of each order placed on or after ``cutoff``.

    The model is trained on the country, month, size and payment terms of earlier orders. It fits the logarithm of
    the lead time, so that a few back orders do not inflate the typical prediction.
    """
    lead_time = datediff("shipping_date", "order_date")
    is_plausible = lead_time.between(0, _MAX_SHIPPING_DAYS)
    order_lines = star.sales_with("country").filter(col("order_number").isNotNull())
    # Build features from all lines of an order, since it is not known at order time which of them will ship.
    orders = store(
        order_lines.groupBy("order_number")
        .agg(
            F.min(when(is_plausible, col("order_date"))).alias("order_date"),
            F.max(when(is_plausible, lead_time)).alias("actual_days"),
            F.month(F.min("order_date")).alias("month"),
            F.max(xxhash64(code_of(col("country")))).alias("country"),
            count("*").alias("lines"),
            greatest(F.max("quantity"), lit(0)).alias("most_units"),
            greatest(F.max(datediff("due_date", "order_date")), lit(0)).alias(
                "days_to_pay"
            ),
        )
        .filter(col("actual_days").isNotNull())
    )
    is_training = col("order_date") < lit(cutoff)
    # Collapse orders with identical features into one weighted example.
    by_features = orders.filter(is_training).groupBy(
        "country", "month", "lines", "most_units", "days_to_pay"
    )
    examples = store(
        by_features.agg(
            avg(log1p("actual_days")).alias("log_days"), count("*").alias("orders")
        )
    )
    weighted_sum = F.sum(col("log_days") * col("orders"))
    global_mean = examples.agg(
        coalesce(weighted_sum / F.sum("orders"), lit(0.0))
    ).first()[0]
    country_effect = (weighted_sum - global_mean * F.sum("orders")) / (
        F.sum("orders") + _PRIOR_ORDERS
    )
    country_encoding = store(
        examples.groupBy("country").agg(country_effect.alias("slowness"))
    )
    features = [
        coalesce("slowness", lit(0.0)),
        *(col("month") == month for month in range(2, 13)),
        log("lines"),
        log1p("most_units"),
        least("days_to_pay", lit(90)),
    ]
    log_days = fit_linear(
        skewed_join(examples, country_encoding, "country"),
        features,
        col("log_days"),
        col("orders"),
    )
    predicted = least(
        greatest(expm1(log_days), lit(0.0)), lit(float(_MAX_SHIPPING_DAYS))
    )
    holdout = skewed_join(
        orders.filter(~is_training), country_encoding, "country", "left"
    )
    return holdout.select(
        "order_number", "order_date", "actual_days", predicted.alias("predicted_days")
    )
