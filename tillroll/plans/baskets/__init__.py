"""Market basket analysis. A basket is the set of known products in a completed order."""

from tillroll.plans.baskets.network import (
    copurchase_components,
    copurchase_pagerank,
    product_communities,
)
from tillroll.plans.baskets.rules import (
    approx_frequent_pairs,
    cross_sell_rules,
    frequent_itemsets,
)

__all__ = [
    "approx_frequent_pairs",
    "copurchase_components",
    "copurchase_pagerank",
    "cross_sell_rules",
    "frequent_itemsets",
    "product_communities",
]
