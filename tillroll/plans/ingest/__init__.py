"""Ingestion of storefront CSV exports: validation, full and partial loads, and the nightly job."""

from tillroll.plans.ingest.consolidate import consolidate_storefronts
from tillroll.plans.ingest.load import ingest_csv_exports, ingest_dry_run
from tillroll.plans.ingest.nightly import ingest_and_report
from tillroll.plans.ingest.quarantine import ingest_with_quarantine
from tillroll.plans.ingest.scan import csv_header_check, csv_scan_typed

__all__ = [
    "consolidate_storefronts",
    "csv_header_check",
    "csv_scan_typed",
    "ingest_and_report",
    "ingest_csv_exports",
    "ingest_dry_run",
    "ingest_with_quarantine",
]
