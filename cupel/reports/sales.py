"""Sales reports by period, market and customer segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    grouping_id,
    lit,
    try_divide,
    upper,
    when,
    year,
)

from cupel.functions import (
    completed_years,
    divide_whole,
    match_key,
    month_number,
    month_of,
    ratio,
    total,
)
from cupel.operators.literals import create_literal_df
from cupel.plans.star import Star
from cupel.schemas import TEXT, build_schema


def lifetime_measures() -> list[Column]:
    """Return the fact table aggregate expressions shared by the customer and product reports."""
    return [
        count_distinct("order_number").alias("orders"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def compute_key_metrics(star: Star) -> DataFrame:
    """Compute sales KPIs for each order year, for ``undated`` sales, and overall (``all``)."""
    count_cols = {
        "orders": "order_number",
        "customers": "customer_id",
        "products": "product_key",
    }
    sum_cols = ("fact_rows", "sales_amount", "quantity")
    lines = star.sales_with("customer_id", "product_key").withColumns(
        {"year": year("order_date"), "fact_rows": lit(1)}
    )
    # Three distinct counts under a rollup would expand each line into eight rows. Instead, pre-aggregate to one row
    # per year and order, customer or product before duplicating rows for the grand total.
    pre_agg = lines.groupingSets(
        [["year", name] for name in count_cols.values()], "year", *count_cols.values()
    ).agg(
        *(
            when(grouping("product_key") == 0, F.sum(name)).alias(name)
            for name in sum_cols
        )
    )
    year_label = coalesce(col("year").cast("string"), lit("undated"))
    exploded = pre_agg.withColumn("period", explode(array(year_label, lit("all"))))
    key_totals = exploded.groupBy("period", *count_cols.values()).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    default_total_row = create_literal_df(
        lines.sparkSession, [("all",)], build_schema(period=TEXT)
    )
    by_period = key_totals.unionByName(
        default_total_row, allowMissingColumns=True
    ).groupBy("period")
    metrics = by_period.agg(
        *(total(name).alias(name) for name in sum_cols),
        *(count(key).alias(name) for name, key in count_cols.items()),
    )
    return metrics.withColumn("average_order_value", ratio("sales_amount", "orders"))


def cube(star: Star) -> DataFrame:
    """Build a sales cube over year, country, category and product line.

    ``rolled_up`` is the grouping id, a bitmask that distinguishes rolled-up dimensions from actual null values. The
    dimensions have bit values 8, 4, 2 and 1, respectively.
    """
    dims = ("order_year", "country", "category", "product_line")
    measures = ("fact_rows", "sales_amount", "quantity")
    sum_exprs = [total(name).alias(name) for name in measures]
    lines = star.sales_with(*dims[1:]).withColumns(
        {"order_year": year("order_date"), "fact_rows": lit(1)}
    )
    # Pre-aggregate to the finest grain so the cube does not expand each fact row into sixteen rows.
    pre_agg = lines.groupBy(*dims).agg(*sum_exprs)
    cubed = pre_agg.cube(*dims).agg(
        grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )
    return cubed.select("rolled_up", *dims, *measures)


def compute_monthly_trend(star: Star) -> DataFrame:
    """Compute monthly sales per country with YTD, three-month average and YoY growth. Missing months count as 0."""
    dated_sales = star.sales_with("country").filter(col("order_date").isNotNull())
    monthly_totals = dated_sales.groupBy(
        "country", month_of("order_date").alias("order_month")
    ).agg(total("sales_amount").alias("sales_amount"))
    month_window = Window.partitionBy("country").orderBy(month_number("order_month"))
    ytd_window = Window.partitionBy("country", year("order_month")).orderBy(
        "order_month"
    )

    def sum_month_range(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum("sales_amount").over(
                month_window.rangeBetween(start_offset, end_offset)
            ),
            lit(0),
        )

    trend = monthly_totals.withColumns(
        {
            "moving_average": sum_month_range(-2, 0) / 3,
            "previous_year_amount": sum_month_range(-12, -12),
        }
    )
    return trend.select(
        *monthly_totals.columns,
        F.sum("sales_amount").over(ytd_window).alias("year_to_date"),
        "moving_average",
        "previous_year_amount",
        ratio(
            col("sales_amount") - col("previous_year_amount"), "previous_year_amount"
        ).alias("growth"),
    )


def compute_category_shares(star: Star) -> DataFrame:
    """Compute each subcategory's share of category sales and total sales."""
    lines = star.sales_with("category", "subcategory")
    # Aggregate first so the windows process one row per subcategory, regardless of sales volume.
    subcategory_sales = lines.groupBy("category", "subcategory").agg(
        total("sales_amount").alias("sales_amount")
    )
    category_amount = F.sum("sales_amount").over(Window.partitionBy("category"))
    return subcategory_sales.withColumn("category_amount", category_amount).withColumns(
        {
            "share_of_category": try_divide("sales_amount", "category_amount"),
            "share_of_total": try_divide(
                "sales_amount", F.sum("sales_amount").over(Window.partitionBy())
            ),
        }
    )


def compute_sales_by_demographics(star: Star) -> DataFrame:
    """Aggregate category sales to known customers by gender, marital status and age decade as of the order date."""
    lines = star.sales_with(
        "customer_id", "gender", "marital_status", "birthdate", "category"
    )
    with_age = lines.filter(col("customer_id").isNotNull()).withColumn(
        "age", completed_years(col("birthdate"), col("order_date"))
    )
    age_decade = (col("age") - col("age") % 10).alias("age_decade")
    return with_age.groupBy("gender", "marital_status", age_decade, "category").agg(
        count("*").alias("fact_rows"),
        count_distinct("customer_id").alias("customers"),
        total("sales_amount").alias("sales_amount"),
    )


def compute_gross_margin(sales_as_of: DataFrame) -> DataFrame:
    """Compute monthly gross margin per category from lines with a non-null amount, quantity and point-in-time cost."""
    line_cost = col("quantity").cast("bigint") * col("cost")
    is_costed = line_cost.isNotNull() & col("sales_amount").isNotNull()
    monthly_totals = (
        sales_as_of.filter(col("order_date").isNotNull())
        .groupBy(
            month_of("order_date").alias("order_month"),
            upper("category_id").alias("category_id"),
        )
        .agg(
            count("*").alias("line_count"),
            count_if(is_costed).alias("costed_lines"),
            total(when(is_costed, col("sales_amount"))).alias("sales_amount"),
            total(when(is_costed, line_cost)).alias("cost_amount"),
        )
    )
    margin = col("sales_amount") - col("cost_amount")
    return monthly_totals.withColumns(
        {"margin": margin, "margin_rate": ratio(margin, "sales_amount")}
    )


def compute_returns(star: Star) -> DataFrame:
    """Compute units sold, units returned and refunds per category and month. Negative quantities are returns."""
    quantity = col("quantity").cast("bigint")
    is_return = col("quantity") < 0
    dated_sales = star.sales_with("category").filter(col("order_date").isNotNull())
    monthly_totals = dated_sales.groupBy(
        "category", month_of("order_date").alias("order_month")
    ).agg(
        total(when(~is_return, quantity)).alias("units_sold"),
        total(when(is_return, -quantity)).alias("units_returned"),
        total(when(is_return, F.abs("sales_amount"))).alias("refunded_amount"),
    )
    return monthly_totals.withColumn(
        "return_rate", ratio("units_returned", "units_sold")
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in silver sales into four effects that sum to the total change.

    For products with positive units in both years, ``volume_effect`` is the change in units valued at the prior
    year's average price, and ``price_effect`` is the remainder. For all other products, current-year sales count as
    ``gained`` and negated prior-year sales count as ``lost``.
    """
    dated_sales = sales.filter(col("sls_order_dt").isNotNull())
    yearly_totals = dated_sales.groupBy(
        match_key("sls_prd_key").alias("product"), year("sls_order_dt").alias("sold_in")
    ).agg(total("sls_quantity").alias("units"), total("sls_sales").alias("amount"))
    is_current_year = col("order_year") == col("sold_in")
    exploded = yearly_totals.withColumn(
        "order_year", explode(array("sold_in", col("sold_in") + 1))
    )
    product_yoy = exploded.groupBy("product", "order_year").agg(
        bool_or(is_current_year).alias("has_lines"),
        *(
            total(when(is_current_year, col(name))).alias(name)
            for name in ("units", "amount")
        ),
        *(
            total(when(~is_current_year, col(name))).alias(f"earlier_{name}")
            for name in ("units", "amount")
        ),
    )
    amount = col("amount")
    prior_amount = col("earlier_amount")
    sold_in_both_years = (col("units") > 0) & (col("earlier_units") > 0)
    amount_at_prior_price = divide_whole(
        prior_amount.cast("decimal(19)") * col("units"), col("earlier_units")
    )
    bridge = product_yoy.groupBy("order_year").agg(
        F.sum(prior_amount).alias("previous_amount"),
        total(when(sold_in_both_years, amount_at_prior_price - prior_amount)).alias(
            "volume_effect"
        ),
        total(when(sold_in_both_years, amount - amount_at_prior_price)).alias(
            "price_effect"
        ),
        total(when(~sold_in_both_years, amount)).alias("gained"),
        total(when(~sold_in_both_years, -prior_amount)).alias("lost"),
        F.sum(amount).alias("sales_amount"),
        bool_or("has_lines").alias("has_lines"),
    )
    return bridge.filter("has_lines").drop("has_lines")
