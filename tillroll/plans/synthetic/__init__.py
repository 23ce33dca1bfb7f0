"""Synthetic shop data at any scale, for trying out and load-testing the other jobs."""

from tillroll.plans.synthetic.dataset import generate_shop_dataset

__all__ = ["generate_shop_dataset"]
