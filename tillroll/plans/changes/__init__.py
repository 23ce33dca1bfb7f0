"""Change data capture (CDC) plans for orders: merges, status history and incremental aggregates."""

from tillroll.plans.changes.daily import daily_revenue_refresh
from tillroll.plans.changes.history import (
    order_status_history,
    order_status_transitions,
)
from tillroll.plans.changes.merge import orders_merge_changes

__all__ = [
    "daily_revenue_refresh",
    "order_status_history",
    "order_status_transitions",
    "orders_merge_changes",
]
