"""Models trained on the shop's history. Models with a cutoff date train only on data before it."""

from tillroll.plans.models.forecast import category_demand_forecast
from tillroll.plans.models.lifetime import customer_lifetime_value
from tillroll.plans.models.ratings import predict_review_ratings
from tillroll.plans.models.recommend import recommend_products
from tillroll.plans.models.repurchase import customer_repurchase_model
from tillroll.plans.models.returns import order_return_risk
from tillroll.plans.models.segments import customer_behaviour_clusters
from tillroll.plans.models.sentiment import review_sentiment_model

__all__ = [
    "category_demand_forecast",
    "customer_behaviour_clusters",
    "customer_lifetime_value",
    "customer_repurchase_model",
    "order_return_risk",
    "predict_review_ratings",
    "recommend_products",
    "review_sentiment_model",
]
