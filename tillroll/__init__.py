"""Load, validate and analyse an online shop's data with Spark."""

import sys

from pyspark import cloudpickle

from tillroll.session import build_session
from tillroll.sources.shop import Shop

__all__ = ["Shop", "build_session"]

# Pickle this package by value so executors don't need it installed. They still need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
