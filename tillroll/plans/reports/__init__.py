"""The ten standard reports, and batches of user-defined SQL reports."""

from tillroll.plans.reports.batch import sql_report_batch
from tillroll.plans.reports.monthly import monthly_report_close
from tillroll.plans.reports.standard import (
    aov_by_segment,
    category_yoy_growth,
    cohort_repeat_rate,
    monthly_category_revenue,
    order_total_mismatches,
    product_pairs,
    product_return_rate,
    top_customers_by_spend,
    top_orders_detail,
    top_rated_products,
)

__all__ = [
    "aov_by_segment",
    "category_yoy_growth",
    "cohort_repeat_rate",
    "monthly_category_revenue",
    "monthly_report_close",
    "order_total_mismatches",
    "product_pairs",
    "product_return_rate",
    "sql_report_batch",
    "top_customers_by_spend",
    "top_orders_detail",
    "top_rated_products",
]
