"""Customer segmentation and repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from cupel.models.regression import fit_logistic
from cupel.reports.customers import filter_valid_purchases, compute_rfm_values
from cupel.scratch import store

_HORIZON_MONTHS = 6


def segments(sales: DataFrame, report_date: date, num_segments: int = 5) -> DataFrame:
    """Return each buyer's RFM values and a ``segment`` from k-means on their standardized logarithms."""
    rfm = store(compute_rfm_values(sales, report_date))
    features = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "orders", "sales_amount")
    ]
    stats = rfm.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("segment", lit(0))

    scaled = (
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    )
    features_df = rfm.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=60, tol=0.01, seed=1
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def predict_repeat_purchases(sales: DataFrame, cutoff: date) -> DataFrame:
    """For each buyer before ``cutoff``, return the probability of an order within six months and the actual outcome.

    The model is trained on features and labels as of one year earlier, so it covers the same seasons and uses no
    data dated on or after the cutoff.
    """
    order_date = col("order_date")
    as_of_date = col("asked_on")
    training_cutoff = cutoff - timedelta(days=365)
    purchase_dates = (
        filter_valid_purchases(sales).select("customer_id", order_date).distinct()
    )
    purchases_by_cutoff = purchase_dates.withColumn(
        "asked_on", explode(lit([training_cutoff, cutoff]))
    )
    days_ago = when(order_date < as_of_date, datediff(as_of_date, order_date))
    features_df = purchases_by_cutoff.groupBy("customer_id", "asked_on").agg(
        F.min(days_ago).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        count(days_ago).alias("visits"),
        count_if(days_ago <= 365).alias("visits_last_year"),
        count_if(days_ago <= 91).alias("visits_last_quarter"),
        bool_or(
            (order_date >= as_of_date)
            & (order_date < add_months(as_of_date, _HORIZON_MONTHS))
        ).alias("bought_again"),
    )
    features_df = store(features_df.filter(col("visits") > 0))

    avg_gap_days = col("tenure_days") / col("visits")
    features = [
        *map(
            log1p,
            (
                "recency_days",
                "tenure_days",
                "visits",
                "visits_last_year",
                "visits_last_quarter",
            ),
        ),
        least("recency_days", lit(730)),
        log1p(col("recency_days") / avg_gap_days),
    ]
    probability = fit_logistic(
        features_df.filter(as_of_date == lit(training_cutoff)),
        features,
        col("bought_again"),
    )
    return features_df.filter(as_of_date == lit(cutoff)).select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )
