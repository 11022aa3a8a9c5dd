"""Table names and schemas for every layer.

The source systems have no key constraints, so every column is nullable and rows may be duplicated.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Maximum length of a bronze or silver text column, in code points.
TEXT_WIDTH = 50

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_UPDATES = "crm_cust_updates"
PRODUCT_UPDATES = "crm_prd_updates"
SALES_UPDATES = "crm_sales_updates"

EXTRACT_LINES = "extract_lines"
ERASURE_REQUESTS = "erasure_requests"

LOAD_TIME = "dwh_create_date"
RECEIVED_AT = "received_at"
ORDER_MONTH = "order_month"
BUSINESS_UNIT = "business_unit"


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``, in the order given."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


BRONZE_SCHEMAS = {
    CUSTOMERS: build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

FEEDS = tuple(BRONZE_SCHEMAS)

SILVER_SCHEMAS = {
    CUSTOMERS: build_schema(*BRONZE_SCHEMAS[CUSTOMERS], dwh_create_date=TIMESTAMP),
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
        dwh_create_date=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
        dwh_create_date=TIMESTAMP,
    ),
    DEMOGRAPHICS: build_schema(
        *BRONZE_SCHEMAS[DEMOGRAPHICS], dwh_create_date=TIMESTAMP
    ),
    LOCATIONS: build_schema(*BRONZE_SCHEMAS[LOCATIONS], dwh_create_date=TIMESTAMP),
    CATEGORIES: build_schema(*BRONZE_SCHEMAS[CATEGORIES], dwh_create_date=TIMESTAMP),
}

# Incremental CRM feeds sent between full loads. Each has its bronze table's columns plus an arrival timestamp.
UPDATE_TARGET_TABLES = {
    CUSTOMER_UPDATES: CUSTOMERS,
    PRODUCT_UPDATES: PRODUCTS,
    SALES_UPDATES: SALES,
}
UPDATE_SCHEMAS = {
    feed: build_schema(*BRONZE_SCHEMAS[table], received_at=TIMESTAMP)
    for feed, table in UPDATE_TARGET_TABLES.items()
}

# An archive of extract files, one row per line.
LINE_ARCHIVE_SCHEMA = build_schema(
    feed=TEXT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
)

# Customer requests for personal data erasure.
ERASURE_REQUESTS_SCHEMA = build_schema(cst_id=BIGINT, requested_at=TIMESTAMP)

CUSTOMER_COLUMNS = tuple(BRONZE_SCHEMAS[CUSTOMERS].names)
PRODUCT_COLUMNS = tuple(BRONZE_SCHEMAS[PRODUCTS].names)
SALES_COLUMNS = tuple(BRONZE_SCHEMAS[SALES].names)
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
