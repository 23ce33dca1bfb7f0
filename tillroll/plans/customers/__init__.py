"""Customer analytics: identity resolution, profiles, purchase behaviour, retention and growth."""

from tillroll.plans.customers.activity import (
    cohort_retention_matrix,
    customer_growth_accounting,
    rolling_active_customers,
)
from tillroll.plans.customers.identity import customer_identity_clusters
from tillroll.plans.customers.journeys import (
    category_purchase_sequences,
    customer_order_sequence,
)
from tillroll.plans.customers.profiles import customer_rfm_scores, customer_summary
from tillroll.plans.customers.waits import time_to_second_order

__all__ = [
    "category_purchase_sequences",
    "cohort_retention_matrix",
    "customer_growth_accounting",
    "customer_identity_clusters",
    "customer_order_sequence",
    "customer_rfm_scores",
    "customer_summary",
    "rolling_active_customers",
    "time_to_second_order",
]
