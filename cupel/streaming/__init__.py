"""Structured Streaming jobs that update warehouse tables as files arrive in a landing folder.

None of them uses a watermark, because orders can arrive months late and late rows must not be dropped.
"""

from cupel.streaming.batches import Pace
from cupel.streaming.customers import (
    follow_customers,
    follow_pending_sales,
    settle_pending_sales,
)
from cupel.streaming.health import follow_feed_health
from cupel.streaming.sales import (
    follow_daily_sales,
    follow_distinct_lines,
    follow_fact_sales,
    follow_sales_files,
)

__all__ = [
    "Pace",
    "follow_customers",
    "follow_daily_sales",
    "follow_distinct_lines",
    "follow_fact_sales",
    "follow_feed_health",
    "follow_pending_sales",
    "follow_sales_files",
    "settle_pending_sales",
]
