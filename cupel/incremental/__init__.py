"""Incremental loads that apply CRM updates to an existing warehouse without a full reload.

Merged rows retain their ``received_at``, which is null for rows from the full load. This makes merges idempotent
and order-independent. ``batch`` identifies one set of updates: accepted rows are stored in the raw layer under that
label and rejected rows in quarantine. Reprocessing a batch adds no duplicates to either.
"""

from cupel.incremental.customers import upsert_customers
from cupel.incremental.keys import (
    add_placeholders,
    extend_key_map,
    resolve_placeholders,
)
from cupel.incremental.products import merge_product_versions
from cupel.incremental.run import apply_updates
from cupel.incremental.sales import build_monthly_totals, merge_sales_orders

__all__ = [
    "add_placeholders",
    "apply_updates",
    "build_monthly_totals",
    "extend_key_map",
    "merge_product_versions",
    "merge_sales_orders",
    "resolve_placeholders",
    "upsert_customers",
]
