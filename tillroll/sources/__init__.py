"""Readers and writers for the shop's Parquet tables, CSV exports, published tables and scratch space."""
