"""Null rate drift detection between an incoming delivery and its merge target."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sqrt, struct

from cupel.functions import ratio


def detect_null_drift(
    stored: DataFrame, delivered: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compare the null rate of each stored column across both tables, scanning each table once.

    ``z_score`` is the two-proportion z-test statistic, positive if the delivery has a higher null rate. It is null if
    either table is empty or the variance is zero. ``drifted`` is true if its absolute value exceeds ``threshold``.
    """
    columns = stored.columns
    combined = stored.withColumn("_is_new", lit(False)).union(
        delivered.select(*columns, lit(True))
    )
    is_new = col("_is_new")

    def count_nulls(name: str) -> Column:
        is_null = col(name).isNull()
        return struct(
            count_if(is_null & ~is_new).alias("stored"),
            count_if(is_null & is_new).alias("delivered"),
        )

    row_counts = (
        count_if(~is_new).alias("stored_rows"),
        count_if(is_new).alias("delivered_rows"),
    )
    counts = combined.agg(
        *row_counts, *(count_nulls(name).alias(name) for name in columns)
    )
    by_column = counts.unpivot(
        ["stored_rows", "delivered_rows"], columns, "column_name", "nulls"
    )

    stored_rate = ratio("nulls.stored", "stored_rows")
    delivered_rate = ratio("nulls.delivered", "delivered_rows")
    pooled = ratio(
        col("nulls.stored") + col("nulls.delivered"),
        col("stored_rows") + col("delivered_rows"),
    )
    variance = (
        pooled
        * (1 - pooled)
        * (ratio(lit(1), "stored_rows") + ratio(lit(1), "delivered_rows"))
    )
    z_score = ratio(delivered_rate - stored_rate, sqrt(variance))
    return by_column.select(
        "column_name",
        stored_rate.alias("stored_null_share"),
        delivered_rate.alias("delivered_null_share"),
        z_score.alias("z_score"),
        (F.abs(z_score) > threshold).eqNullSafe(True).alias("drifted"),
    )
