"""Streaming jobs that incrementally process files in the landing directory.

Each job takes ``(spark, source, out_dir)``, processes all available data and returns the stored result.
Calling it again with the same ``out_dir`` resumes from its checkpoint. Late data is always accepted,
so there are no watermarks: all IDs seen so far are kept in Spark's state store.
"""

from tillroll.streaming.alerts import (
    stream_order_bursts,
    stream_order_reconciliation,
    stream_overdue_shipments,
)
from tillroll.streaming.figures import (
    stream_category_revenue,
    stream_order_book,
    stream_product_ratings,
    stream_sliding_sales,
)
from tillroll.streaming.loading import stream_csv_files_load, stream_orders_ingest

__all__ = [
    "stream_category_revenue",
    "stream_csv_files_load",
    "stream_order_book",
    "stream_order_bursts",
    "stream_order_reconciliation",
    "stream_orders_ingest",
    "stream_overdue_shipments",
    "stream_product_ratings",
    "stream_sliding_sales",
]
