"""Approximate metrics from mergeable sketches, for cases where exact results are too expensive."""

from tillroll.plans.sketches.audiences import (
    approx_category_overlap,
    approx_distinct_buyers,
    approx_similar_products,
)
from tillroll.plans.sketches.quantiles import approx_order_value_quantiles

__all__ = [
    "approx_category_overlap",
    "approx_distinct_buyers",
    "approx_order_value_quantiles",
    "approx_similar_products",
]
