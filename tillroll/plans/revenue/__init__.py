"""Revenue over time and across dimensions."""

from tillroll.plans.revenue.bridge import category_revenue_bridge
from tillroll.plans.revenue.summaries import (
    daily_revenue_trend,
    order_value_percentiles,
    revenue_cube,
)

__all__ = [
    "category_revenue_bridge",
    "daily_revenue_trend",
    "order_value_percentiles",
    "revenue_cube",
]
