"""Shared utilities for the text operators: array helpers, block exchanges, tokenizer files and document columns."""
