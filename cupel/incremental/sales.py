"""Merge whole-order deliveries into silver sales and incrementally maintain the monthly totals.

Sales are partitioned by order month, and a merge rewrites only the partitions with added or removed lines.
"""

from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cupel.functions import match_key, month_of, total
from cupel.incremental.screening import (
    ValidatedUpdates,
    validate_updates,
    with_arrival_time,
)
from cupel.operators.cleansing import add_load_timestamp
from cupel.operators.skew import (
    find_hot_keys,
    isin_null_safe,
    replicate_rows,
    skewed_join,
)
from cupel.plans.silver import clean_sales_lines, with_order_month
from cupel.schemas import ORDER_MONTH, RECEIVED_AT, SALES, SALES_UPDATES
from cupel.scratch import scratch_scope, store, materialize_if_large
from cupel.sizes import fits_broadcast
from cupel.warehouse import Staged, Warehouse
from cupel.warehouse.tables import BATCH

SILVER_SALES = f"silver.{SALES}"
RAW_DELIVERIES = f"bronze.{SALES_UPDATES}"
MONTHLY_TOTALS = "gold.monthly_product_sales"

_ORDER_KEY = "sls_ord_num"


class OrderChanges(NamedTuple):
    """The change set for a sales merge.

    Attributes:
        orders: The order numbers to replace or insert.
        months: The order months with added or removed lines, with None for undated lines.
        removed: The existing lines to delete.
        added: The cleaned lines to insert.
        hot_orders: The order numbers that are hot keys in the existing lines. May include null.
    """

    orders: DataFrame
    months: list[date | None]
    removed: DataFrame
    added: DataFrame
    hot_orders: list


def compute_order_changes(
    stored: DataFrame,
    accepted_df: DataFrame,
    load_time: datetime,
    grown: DataFrame | None = None,
) -> OrderChanges:
    """Compute the changes that upsert each order's latest delivery, unless the stored lines are at least as recent.

    An order can be in any month, so all partitions are scanned, but only for order numbers and arrival times.

    Args:
        grown: Lines of ``accepted_df`` not merged before. Their delivery is also applied when arrival times tie.
    """
    arrivals_df = accepted_df.select(
        _ORDER_KEY, RECEIVED_AT, lit(False).alias("has_grown")
    )
    if grown is not None:
        arrivals_df = arrivals_df.union(
            grown.select(_ORDER_KEY, RECEIVED_AT, lit(True))
        )
    max_received_at = F.max(RECEIVED_AT)
    has_new_lines = max_received_at.eqNullSafe(
        F.max(when(col("has_grown"), col(RECEIVED_AT)))
    )
    latest_df = store(
        arrivals_df.groupBy(_ORDER_KEY).agg(
            max_received_at.alias(RECEIVED_AT), has_new_lines.alias("has_grown")
        )
    )
    hot_keys = [] if fits_broadcast(latest_df) else find_hot_keys(stored, _ORDER_KEY)
    order_partitions_df = stored.select(_ORDER_KEY, ORDER_MONTH, RECEIVED_AT)
    existing_orders_df = (
        skewed_join(
            order_partitions_df, latest_df, _ORDER_KEY, "left_semi", left_hot=hot_keys
        )
        .groupBy(_ORDER_KEY)
        .agg(
            F.max(RECEIVED_AT).alias("stored_at"),
            collect_set(struct(ORDER_MONTH)).alias("stored_in"),
        )
    )
    stored_at = col("stored_at")
    received_at = col(RECEIVED_AT)
    should_upsert = (
        stored_at.isNull()
        | (received_at > stored_at)
        | ((received_at == stored_at) & col("has_grown"))
    )
    upserts_df = store(
        latest_df.join(existing_orders_df, _ORDER_KEY, "left")
        .filter(should_upsert)
        .select(_ORDER_KEY, RECEIVED_AT, "stored_in")
    )

    upsert_lines_df = skewed_join(
        accepted_df,
        upserts_df.drop("stored_in"),
        [_ORDER_KEY, RECEIVED_AT],
        "left_semi",
    )
    added_df = with_order_month(
        add_load_timestamp(clean_sales_lines(upsert_lines_df), load_time)
    )
    affected_months_df = upserts_df.select(inline("stored_in")).union(
        added_df.select(ORDER_MONTH)
    )
    months = [row[ORDER_MONTH] for row in affected_months_df.distinct().collect()]
    orders_df = upserts_df.select(_ORDER_KEY)
    removed_df = skewed_join(
        stored.filter(isin_null_safe(col(ORDER_MONTH), months)),
        orders_df,
        _ORDER_KEY,
        "left_semi",
        left_hot=hot_keys,
    )
    return OrderChanges(orders_df, months, removed_df, added_df, hot_keys)


class _ReconciledBatch(NamedTuple):
    """A batch reconciled against the raw layer: the rows to persist, its complete deliveries and its new lines."""

    screened: ValidatedUpdates
    whole: DataFrame
    new: DataFrame | None


def _reconcile_with_prior_batches(
    warehouse: Warehouse, validated: ValidatedUpdates, batch: str
) -> _ReconciledBatch:
    """Deduplicate deliveries that span batches, keeping each line's highest occurrence count in any one batch.

    A line already ingested by another batch is indistinguishable from a resend, so it is quarantined.
    """
    if not warehouse.has(RAW_DELIVERIES):
        return _ReconciledBatch(validated, validated.accepted, None)
    accepted_df = validated.accepted
    columns = validated.accepted.columns
    delivery_keys_df = materialize_if_large(
        accepted_df.select(_ORDER_KEY, RECEIVED_AT).distinct()
    )
    recent_df = warehouse.read(RAW_DELIVERIES).filter(
        col(RECEIVED_AT) >= delivery_keys_df.agg(F.min(RECEIVED_AT)).scalar()
    )
    prior_df = store(
        skewed_join(recent_df, delivery_keys_df, [_ORDER_KEY, RECEIVED_AT], "left_semi")
    )
    line_counts_df = (
        accepted_df.select(
            "*", lit(1).alias("sent"), lit(0).alias("held"), lit(0).alias("own")
        )
        .union(
            prior_df.select(*columns, lit(0), lit(1), (col(BATCH) == batch).cast("int"))
        )
        .groupBy(columns)
        .agg(
            greatest(F.sum("sent") - F.sum("held"), lit(0)).alias("new"),
            (least(F.sum("sent"), F.sum("held")) - F.sum("own")).alias("resent"),
        )
    )
    line_counts_df = store(line_counts_df)
    new_df, resent_df = (
        replicate_rows(line_counts_df, count_col).select(columns)
        for count_col in ("new", "resent")
    )
    batch_df = (
        warehouse.read(RAW_DELIVERIES)
        .filter(col(BATCH) == batch)
        .select(columns)
        .union(new_df)
    )
    rejected_df = validated.rejected.unionByName(
        resent_df.withColumn("reason", lit("resent")), allowMissingColumns=True
    )
    return _ReconciledBatch(
        ValidatedUpdates(SALES_UPDATES, batch_df, rejected_df),
        prior_df.select(columns).union(new_df),
        new_df,
    )


def compute_restatements(
    stored: DataFrame, updates: DataFrame, load_time: datetime
) -> DataFrame:
    """Dry-run a merge and return the line counts and amounts it would remove and add per order month."""
    changes = compute_order_changes(
        _with_merge_columns(stored),
        validate_updates(updates, SALES_UPDATES).accepted,
        load_time,
    )
    deltas_df = _to_signed_deltas(changes.added, sign=1).union(
        _to_signed_deltas(changes.removed, sign=-1)
    )
    is_added = col("line_count") > 0
    amount = col("sales_amount")
    return deltas_df.groupBy(ORDER_MONTH).agg(
        count_if(~is_added).alias("lines_removed"),
        count_if(is_added).alias("lines_added"),
        total(when(~is_added, -amount)).alias("amount_removed"),
        total(when(is_added, amount)).alias("amount_added"),
        total(amount).alias("amount_change"),
    )


def _with_merge_columns(stored: DataFrame) -> DataFrame:
    return with_order_month(with_arrival_time(stored))


def merge_sales_orders(
    warehouse: Warehouse, updates: DataFrame, batch: str, load_time: datetime
) -> None:
    """Merge new, late-arriving and corrected orders into silver sales.

    Additional lines for an already stored delivery are added to its order. Monthly totals, if present, are updated
    in the same step. Sales loaded without ``LoadSettings.sales_by_month`` get a one-time full rewrite.
    """
    existing_df = _with_merge_columns(warehouse.read(SILVER_SALES))
    with scratch_scope():
        validated, deliveries_df, new_df = _reconcile_with_prior_batches(
            warehouse, validate_updates(updates, SALES_UPDATES), batch
        )
        changes = compute_order_changes(
            existing_df, deliveries_df, load_time, grown=new_df
        )

        def apply_changes(lines_df: DataFrame) -> DataFrame:
            unchanged_df = skewed_join(
                lines_df,
                changes.orders,
                _ORDER_KEY,
                "left_anti",
                left_hot=changes.hot_orders,
            )
            return unchanged_df.unionByName(
                changes.added, allowMissingColumns=True
            ).hint("rebalance", ORDER_MONTH)

        if warehouse.version(SILVER_SALES).partition_by == ORDER_MONTH:
            merged_df = apply_changes(
                existing_df.filter(isin_null_safe(col(ORDER_MONTH), changes.months))
            )
            writes = [
                partial(
                    warehouse.stage_partitions,
                    SILVER_SALES,
                    merged_df,
                    ORDER_MONTH,
                    changes.months,
                )
            ]
        else:
            writes = [
                partial(
                    warehouse.stage,
                    SILVER_SALES,
                    apply_changes(existing_df),
                    ORDER_MONTH,
                )
            ]
        if warehouse.has(MONTHLY_TOTALS):
            writes.append(
                partial(_stage_monthly_totals, warehouse, existing_df, changes)
            )
        staged_sales, *other_staged = validated.stage_with(warehouse, batch, *writes)
    warehouse.publish(
        staged_sales,
        *other_staged,
        notes={MONTHLY_TOTALS: {"sums_up": staged_sales.version.folder}},
    )


def build_monthly_totals(warehouse: Warehouse) -> Staged:
    """Publish the line count, quantity and amount of silver sales per order month and product number."""
    lineage = {"sums_up": warehouse.version(SILVER_SALES).folder}
    staged_totals = warehouse.stage(
        MONTHLY_TOTALS,
        _aggregate_monthly_totals(
            _to_signed_deltas(warehouse.read(SILVER_SALES), sign=1)
        ),
        ORDER_MONTH,
    )
    warehouse.publish(staged_totals, notes={MONTHLY_TOTALS: lineage})
    return staged_totals


def _stage_monthly_totals(
    warehouse: Warehouse, stored: DataFrame, changes: OrderChanges
) -> Staged:
    deltas_df = _to_signed_deltas(changes.added, sign=1).union(
        _to_signed_deltas(changes.removed, sign=-1)
    )
    if (
        warehouse.note(MONTHLY_TOTALS)["sums_up"]
        != warehouse.version(SILVER_SALES).folder
    ):
        # The totals are stale: a full load has replaced the sales table since they were computed.
        return warehouse.stage(
            MONTHLY_TOTALS,
            _aggregate_monthly_totals(
                deltas_df.union(_to_signed_deltas(stored, sign=1))
            ),
            ORDER_MONTH,
        )
    affected_df = warehouse.read(MONTHLY_TOTALS).filter(
        isin_null_safe(col(ORDER_MONTH), changes.months)
    )
    adjusted_df = _aggregate_monthly_totals(deltas_df.unionByName(affected_df))
    return warehouse.stage_partitions(
        MONTHLY_TOTALS, adjusted_df, ORDER_MONTH, changes.months
    )


def _to_signed_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
    weight = lit(sign).cast("bigint")
    return lines_df.select(
        month_of("sls_order_dt").alias(ORDER_MONTH),
        match_key("sls_prd_key").alias("product_number"),
        weight.alias("line_count"),
        (weight * col("sls_quantity")).alias("quantity"),
        (weight * col("sls_sales")).alias("sales_amount"),
    )


def _aggregate_monthly_totals(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = (
        total(name).alias(name) for name in ("line_count", "quantity", "sales_amount")
    )
    totals_df = deltas_df.groupBy(ORDER_MONTH, "product_number").agg(*sum_exprs)
    return totals_df.filter(col("line_count") > 0).hint("rebalance", ORDER_MONTH)
