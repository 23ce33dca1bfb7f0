"""Warehouse jobs: typed tables, storage layout, denormalised tables, exports, extracts and data erasure."""

from tillroll.plans.warehouse.erasure import erase_dormant_customers
from tillroll.plans.warehouse.exports import (
    csv_write_roundtrip,
    customer_subset_extract,
    order_documents_export,
)
from tillroll.plans.warehouse.layout import table_layout
from tillroll.plans.warehouse.tables import order_line_fact, table_rebuild

__all__ = [
    "csv_write_roundtrip",
    "customer_subset_extract",
    "erase_dormant_customers",
    "order_documents_export",
    "order_line_fact",
    "table_layout",
    "table_rebuild",
]
