"""The sales star schema: a customer dimension, a current product dimension and a sales line fact table.

Surrogate keys are row numbers in a fixed sort order, so they shift when new rows sort before existing ones.
Only CRM customers are deduplicated: a duplicate key in any other table fans out dimension and fact rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from cupel.functions import match_key, prefer_source
from cupel.operators.cleansing import project_rename
from cupel.operators.history import filter_current_versions
from cupel.operators.joins import (
    Lookup,
    find_orphans,
    integrate_sources,
    lookup_attributes,
    resolve_surrogate_keys,
)
from cupel.operators.numbering import assign_surrogate_key
from cupel.operators.skew import find_hot_keys, repartition_with_salt, replicate_rows
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.scratch import store
from cupel.session import run_concurrently
from cupel.sizes import estimate_distinct_count_tasks, fits_single_task, small_tasks

# Silver column names mapped to business names, in gold table column order.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "gender": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "maintenance": "maintenance",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

FACT_COLUMNS = tuple(SALES_COLUMN_MAP.values())
LINE_COLUMNS = tuple(
    name for name in FACT_COLUMNS if name not in ("product_key", "customer_key")
)


@dataclass(frozen=True)
class Dimension:
    """A dimension's columns and the keys that join it to sales. The join ignores the order date.

    Attributes:
        key: The surrogate key, which is the first column and is referenced by the fact table.
        attributes: The remaining columns.
        key_order: The sort order for assigning surrogate keys. Rows that tie are identical in every column.
        natural_key: The attribute that identifies a member in the source systems.
        sales_column: The silver sales column that holds the natural key.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    key_order: tuple[str, ...]
    natural_key: str
    sales_column: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The surrogate key followed by the attributes."""
        return self.key, *self.attributes

    @property
    def copies(self) -> str:
        """The name of the lookup column that counts the identical dimension rows each entry represents."""
        return f"{self.table}_copies"

    def lookup(self, df: DataFrame, columns: Collection[str]) -> Lookup:
        """Build a lookup that enriches silver sales with the requested ``columns`` found in this dimension."""
        return Lookup(
            df,
            self.natural_key,
            self.sales_column,
            [name for name in self.columns if name in columns],
        )


CUSTOMER = Dimension(
    table="dim_customer",
    key="customer_key",
    attributes=tuple(CUSTOMER_COLUMN_MAP.values()),
    key_order=("customer_id", "country", "gender", "birthdate"),
    natural_key="customer_id",
    sales_column="sls_cust_id",
)
PRODUCT = Dimension(
    table="dim_product",
    key="product_key",
    attributes=tuple(PRODUCT_COLUMN_MAP.values()),
    key_order=tuple(
        dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMN_MAP.values()])
    ),
    natural_key="product_number",
    sales_column="sls_prd_key",
)
DIMENSIONS = (PRODUCT, CUSTOMER)

FACT = "fact_sales"
GOLD_TABLES = (CUSTOMER.table, PRODUCT.table, FACT)

# Partition column of the stored fact table.
ORDER_YEAR = "order_year"


def build_customer_members(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension without its surrogate key by joining CRM customers to ERP attributes."""
    erp = [
        (demographics.select("cid", "bdate", "gen"), "cid"),
        (locations.select("cid", "cntry"), "cid"),
    ]
    gender = prefer_source(col("cst_gndr"), col("gen"))
    return project_rename(
        integrate_sources(customers, "cst_id", erp).withColumn("gender", gender),
        CUSTOMER_COLUMN_MAP,
    )


def build_product_members(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension without its surrogate key by joining current versions to their categories."""
    lookup = Lookup(
        categories, "id", via="cat_id", columns=["cat", "subcat", "maintenance"]
    )
    return project_rename(
        lookup_attributes(filter_current_versions(products, "prd_end_dt"), lookup),
        PRODUCT_COLUMN_MAP,
    )


class Star(ABC):
    """Source-independent interface to the three gold tables, used by reports and models."""

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the full dimension table."""

    @abstractmethod
    def sales_with(
        self,
        *columns: str,
        of_line: Sequence[str] = LINE_COLUMNS,
        bucketed: bool = False,
    ) -> DataFrame:
        """Return each fact row enriched with the given dimension columns, which are null for orphans.

        Args:
            of_line: The subset of ``LINE_COLUMNS`` to include.
            bucketed: Reduce disk usage when the full result will be consumed; see ``skewed_join``.
        """

    @abstractmethod
    def ordered_between(self, start_date: date, end_date: date) -> "Star":
        """Return this star filtered by order date. Unlike a post-join filter, this is always pushed down to the scan."""

    @property
    def dim_customer(self) -> DataFrame:
        """CRM customers with their ERP attributes."""
        return self.dimension(CUSTOMER)

    @property
    def dim_product(self) -> DataFrame:
        """Current products with their categories."""
        return self.dimension(PRODUCT)

    @property
    def fact_sales(self) -> DataFrame:
        """Sales lines that reference the dimensions by surrogate key."""
        return self.sales_with(PRODUCT.key, CUSTOMER.key).select(*FACT_COLUMNS)

    def totals_per_member(
        self, dimension: Dimension, measures: Sequence[Column], *columns: str
    ) -> DataFrame:
        """Return each dimension row with aggregates of its fact rows, or nulls if it has none.

        Args:
            measures: Named aggregates over ``LINE_COLUMNS`` and the given ``columns`` of the other dimension.
        """
        hot_keys = find_hot_keys(self.sales_with(dimension.key), dimension.key)
        totals = _aggregate_by_key(
            self.sales_with(dimension.key, *columns), dimension.key, hot_keys, measures
        )
        return self.dimension(dimension).join(totals, dimension.key, "left")

    def orphans(self) -> DataFrame:
        """Check referential integrity: return fact rows missing a customer (``c_``) or a current product (``p_``)."""
        fact = self.fact_sales
        return find_orphans(
            fact,
            {
                "c_": (self.dim_customer, CUSTOMER.key),
                "p_": (self.dim_product, PRODUCT.key),
            },
        )


class DerivedStar(Star):
    """A star schema derived from silver tables on demand, building only what each query needs."""

    def __init__(self, silver: Mapping[str, DataFrame]) -> None:
        self._silver = silver
        self._numbered: dict[Dimension, DataFrame] = {}

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension not in self._numbered:
            members = self._members(dimension)
            self._numbered[dimension] = assign_surrogate_key(
                members, dimension.key_order, dimension.key
            )
        return self._numbered[dimension]

    def sales_with(
        self,
        *columns: str,
        of_line: Sequence[str] = LINE_COLUMNS,
        bucketed: bool = False,
    ) -> DataFrame:
        join_keys = (dimension.sales_column for dimension in DIMENSIONS)
        sales = (
            self._silver[SALES]
            .withColumnsRenamed(SALES_COLUMN_MAP)
            .select(*of_line, *join_keys)
        )
        lines = _apply_join_fanout(
            resolve_surrogate_keys(
                sales, *self._lookups(columns).values(), bucketed=bucketed
            )
        )
        return lines.select(*of_line, *columns)

    def totals_per_member(
        self, dimension: Dimension, measures: Sequence[Column], *columns: str
    ) -> DataFrame:
        # Pre-aggregate by natural key to avoid joining every sales line to this dimension.
        lookups = self._lookups([dimension.key, *columns])
        members = lookups.pop(dimension).table
        lines = _apply_join_fanout(
            lookup_attributes(self._silver[SALES], *lookups.values())
        ).withColumnsRenamed(SALES_COLUMN_MAP)
        join_key = (
            match_key(dimension.sales_column)
            if dimension == PRODUCT
            else col(dimension.sales_column)
        )
        hot_keys = find_hot_keys(self._silver[SALES], join_key)
        totals = _aggregate_by_key(
            lines.withColumn("member", join_key), "member", hot_keys, measures
        )
        return lookup_attributes(
            members, Lookup(totals, "member", dimension.natural_key, totals.columns[1:])
        )

    def ordered_between(self, start_date: date, end_date: date) -> Star:
        sales = self._silver[SALES].filter(
            col("sls_order_dt").between(start_date, end_date)
        )
        return DerivedStar({**self._silver, SALES: sales})

    def _members(self, dimension: Dimension) -> DataFrame:
        if dimension == PRODUCT:
            return build_product_members(
                self._silver[PRODUCTS], self._silver[CATEGORIES]
            )
        return build_customer_members(
            self._silver[CUSTOMERS], self._silver[DEMOGRAPHICS], self._silver[LOCATIONS]
        )

    def _lookups(self, columns: Sequence[str]) -> dict[Dimension, Lookup]:
        builders = [
            partial(self._lookup, dimension, columns) for dimension in DIMENSIONS
        ]
        return dict(
            zip(
                DIMENSIONS,
                run_concurrently(self._silver[SALES].sparkSession, builders),
                strict=True,
            )
        )

    def _lookup(self, dimension: Dimension, columns: Sequence[str]) -> Lookup:
        """Build a minimal lookup for ``columns``, materialized so Spark knows its size and broadcasts it if it fits."""
        if dimension.key in columns:
            return dimension.lookup(self.dimension(dimension), columns)
        # Collapse duplicates into one row with a count: they compress so well that their size would be underestimated.
        natural_key = dimension.natural_key
        row_count = count("*").alias(dimension.copies)
        if attributes := [name for name in dimension.attributes if name in columns]:
            entries = (
                self._members(dimension)
                .groupBy(*dict.fromkeys([natural_key, *attributes]))
                .agg(row_count)
            )
        else:
            # A line with zero or one match yields one fact row, so only duplicate keys affect the result.
            join_key = (
                match_key(natural_key) if dimension == PRODUCT else col(natural_key)
            )
            counts = (
                self._members(dimension)
                .groupBy(join_key.alias(natural_key))
                .agg(row_count)
            )
            entries = counts.filter(col(dimension.copies) > 1)
        return Lookup(
            store(entries),
            natural_key,
            dimension.sales_column,
            [*attributes, dimension.copies],
        )


def _aggregate_by_key(
    lines: DataFrame, key: str, hot_keys: Sequence, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate by key. A distinct count holds all of a task's rows, so large inputs get a salted repartition first."""
    if fits_single_task(lines):
        return lines.groupBy(key).agg(*measures)
    with small_tasks(lines):
        return store(
            repartition_with_salt(
                lines,
                key,
                hot_keys,
                "order_number",
                estimate_distinct_count_tasks(lines),
            )
            .groupBy(key)
            .agg(*measures)
        )


def _apply_join_fanout(lines: DataFrame) -> DataFrame:
    """Reproduce join fan-out by replicating each line by the product of its lookups' duplicate counts."""
    count_cols = [
        dimension.copies
        for dimension in DIMENSIONS
        if dimension.copies in lines.columns
    ]
    if not count_cols:
        return lines
    fanout = reduce(mul, (coalesce(name, lit(1)) for name in count_cols))
    return replicate_rows(
        lines.withColumn(count_cols[0], fanout), count_cols[0], in_place=True
    ).drop(*count_cols)


class PublishedStar(Star):
    """A star schema read from a warehouse. A dimension is joined only if one of its attributes is requested.

    Args:
        gold: The three gold tables. They are loaded together on first use so their surrogate keys are consistent.
    """

    def __init__(self, gold: Mapping[str, DataFrame]) -> None:
        self._gold = gold

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        return dict(self._gold)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._tables[dimension.table].select(*dimension.columns)

    def sales_with(
        self,
        *columns: str,
        of_line: Sequence[str] = LINE_COLUMNS,
        bucketed: bool = False,
    ) -> DataFrame:
        lookups = []
        for dimension in DIMENSIONS:
            if attributes := [name for name in dimension.attributes if name in columns]:
                lookups.append(
                    Lookup(
                        self.dimension(dimension),
                        dimension.key,
                        dimension.key,
                        attributes,
                    )
                )
        fact = self._tables[FACT].drop(
            *{ORDER_YEAR, *LINE_COLUMNS}.difference(of_line, columns)
        )
        keys_to_drop = [
            dimension.key for dimension in DIMENSIONS if dimension.key not in columns
        ]
        return lookup_attributes(
            fact, *lookups, bucketed=bucketed, used_up=keys_to_drop
        ).select(*of_line, *columns)

    def ordered_between(self, start_date: date, end_date: date) -> Star:
        fact = self._tables[FACT].filter(
            col("order_date").between(start_date, end_date)
        )
        if ORDER_YEAR in fact.columns:
            fact = fact.filter(col(ORDER_YEAR).between(start_date.year, end_date.year))
        return PublishedStar(self._tables | {FACT: fact})
