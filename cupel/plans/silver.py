"""Cleaning rules that transform each bronze table into its silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel import schemas
from cupel.functions import (
    decode_codes,
    derive_unit_price,
    key_suffix,
    match_key,
    month_of,
    normalize_values,
    null_future_dates,
    parse_int_date,
    reconcile_amount,
)
from cupel.operators.cleansing import (
    KeyPart,
    drop_null_keys,
    fill_missing,
    split_composite_key,
    add_load_timestamp,
    trim_text,
    truncate_to_date,
)
from cupel.operators.history import keep_latest, repair_end_dates
from cupel.settings import LoadSettings

# Source system code-to-label mappings, keyed by raw column name.
CODE_LABELS = {
    "cst_marital_status": {"M": "Married", "S": "Single"},
    "cst_gndr": {"F": "Female", "M": "Male"},
    "prd_line": {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"},
    "gen": {"F": "Female", "M": "Male"},
    "cntry": {"DE": "Germany", "US": "United States", "USA": "United States"},
}

# The layout of a raw product key such as KT-SV-GB-00001120: category KT_SV, product number GB-00001120.
PRODUCT_KEY_PARTS = {"cat_id": KeyPart(1, 5, replace=("-", "_")), "prd_key": KeyPart(7)}

# Raw columns that break ties between equally recent records, so results do not depend on input order.
CUSTOMER_TIEBREAK = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
PRODUCT_TIEBREAK = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def standardize_code(column: str) -> Column:
    """Map a raw column's codes to labels. CRM columns allow only known codes; unmapped ERP values pass through."""
    raw, labels = col(column), CODE_LABELS[column]
    if column == "cntry":
        return normalize_values(raw, labels, trim_unmatched=False)
    if column == "gen":
        return normalize_values(raw, labels)
    return decode_codes(raw, labels)


def get_latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer id. Missing values are not filled from older records."""
    return keep_latest(
        drop_null_keys(raw, ["cst_id"]),
        ["cst_id"],
        ["cst_create_date"],
        CUSTOMER_TIEBREAK,
    )


def clean_customer_records(raw: DataFrame) -> DataFrame:
    """Trim customer names and map codes to labels. Other columns pass through unchanged."""
    decoded = raw.withColumns(
        {name: standardize_code(name) for name in ("cst_marital_status", "cst_gndr")}
    )
    return trim_text(decoded, ["cst_firstname", "cst_lastname"])


def clean_product_versions(raw: DataFrame) -> DataFrame:
    """Repair end dates, split the composite key, fill missing costs and decode the product line.

    Versions are grouped by the full raw key, so a product that changed category has two separate histories.
    """
    versions = repair_end_dates(
        raw, match_key("prd_key"), "prd_start_dt", "prd_end_dt", PRODUCT_TIEBREAK
    )
    return (
        versions.transform(split_composite_key, "prd_key", PRODUCT_KEY_PARTS)
        .transform(fill_missing, {"prd_cost": 0})
        .transform(truncate_to_date, ["prd_start_dt"])
        .withColumn("prd_line", standardize_code("prd_line"))
    )


def clean_sales_lines(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse dates and repair the amount and price of each sales line. Other columns pass through unchanged.

    Amount and price are each repaired from the raw values, so amount 20, quantity 2 and price 0 become amount
    0 and price 10.
    """
    measures = col("sls_sales"), col("sls_quantity"), col("sls_price")
    dates = {
        name: parse_int_date(col(name), strict_dates) for name in schemas.SALES_DATES
    }
    return raw.withColumns(
        {
            **dates,
            "sls_sales": reconcile_amount(*measures),
            "sls_price": derive_unit_price(*measures),
        }
    )


def with_order_month(sales: DataFrame) -> DataFrame:
    """Add the order month partition column used for merging silver sales, if it is missing."""
    if schemas.ORDER_MONTH in sales.columns:
        return sales
    return sales.withColumn(schemas.ORDER_MONTH, month_of("sls_order_dt"))


def clean_demographics(raw: DataFrame, settings: LoadSettings) -> DataFrame:
    """Normalize the id to match the CRM, set future birth dates to null and standardize the gender."""
    return raw.select(
        key_suffix(col("cid"), settings.id_width).alias("cid"),
        null_future_dates(col("bdate"), settings.load_time).alias("bdate"),
        standardize_code("gen").alias("gen"),
    )


def clean_locations(raw: DataFrame, settings: LoadSettings) -> DataFrame:
    """Normalize the id to match the CRM and standardize the country."""
    return raw.withColumns(
        {
            "cid": key_suffix(col("cid"), settings.id_width),
            "cntry": standardize_code("cntry"),
        }
    )


def build_silver_table(feed: str, raw: DataFrame, settings: LoadSettings) -> DataFrame:
    """Transform a bronze table into its silver table and add the load timestamp."""
    match feed:
        case schemas.CUSTOMERS:
            cleaned = clean_customer_records(get_latest_customer_records(raw))
        case schemas.PRODUCTS:
            cleaned = clean_product_versions(raw)
        case schemas.SALES:
            cleaned = clean_sales_lines(raw, settings.strict_dates)
        case schemas.DEMOGRAPHICS:
            cleaned = clean_demographics(raw, settings)
        case schemas.LOCATIONS:
            cleaned = clean_locations(raw, settings)
        case schemas.CATEGORIES:
            cleaned = raw
        case _:
            raise KeyError(
                f"{feed} is not one of the feeds: {', '.join(schemas.FEEDS)}"
            )
    return add_load_timestamp(cleaned, settings.load_time).select(
        *schemas.SILVER_SCHEMAS[feed].names
    )
