"""Operators for preparing training text: deduplication, filtering, extraction, redaction, packing."""
