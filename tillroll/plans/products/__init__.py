"""Product analytics: catalogue, sales, pricing and reviews."""

from tillroll.plans.products.catalogue import (
    product_abc_classes,
    product_excess_returns,
    product_scorecard,
    top_categories,
    top_products_per_category,
)
from tillroll.plans.products.price_changes import price_change_impact
from tillroll.plans.products.pricing import (
    category_margin_monthly,
    category_price_elasticity,
    line_price_audit,
)
from tillroll.plans.products.reviews import (
    review_complaint_terms,
    verified_purchase_reviews,
)

__all__ = [
    "category_margin_monthly",
    "category_price_elasticity",
    "line_price_audit",
    "price_change_impact",
    "product_abc_classes",
    "product_excess_returns",
    "product_scorecard",
    "review_complaint_terms",
    "top_categories",
    "top_products_per_category",
    "verified_purchase_reviews",
]
