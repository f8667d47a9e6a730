"""Structured Streaming jobs that keep order, review and payment tables current."""

from emporium.streaming.jobs import (
    latest_review_table,
    order_payment_totals_table,
    run_daily_orders,
    run_latest_review_per_order,
    run_order_payment_totals,
    daily_orders_table,
)

__all__ = [
    "daily_orders_table", "latest_review_table", "order_payment_totals_table", "run_daily_orders",
    "run_latest_review_per_order", "run_order_payment_totals",
]
