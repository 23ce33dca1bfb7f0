"""Data quality: constraints, profiles, business rules and order totals."""

from tillroll.plans.quality.constraints import (
    dq_duplicate_keys,
    dq_fk_orphans,
    dq_integrity_report,
    dq_not_null,
    dq_null_keys,
    dq_rating_range,
    dq_row_counts,
)
from tillroll.plans.quality.placeholders import repair_foreign_keys
from tillroll.plans.quality.profile import dq_column_profile
from tillroll.plans.quality.rules import (
    dq_change_rules,
    dq_order_rules,
    dq_product_rules,
)
from tillroll.plans.quality.totals import (
    derive_order_totals,
    dq_order_totals,
    order_total_causes,
    repair_order_totals,
)
from tillroll.plans.quality.volume import dq_daily_volume

__all__ = [
    "derive_order_totals",
    "dq_change_rules",
    "dq_column_profile",
    "dq_daily_volume",
    "dq_duplicate_keys",
    "dq_fk_orphans",
    "dq_integrity_report",
    "dq_not_null",
    "dq_null_keys",
    "dq_order_rules",
    "dq_order_totals",
    "dq_product_rules",
    "dq_rating_range",
    "dq_row_counts",
    "order_total_causes",
    "repair_foreign_keys",
    "repair_order_totals",
]
