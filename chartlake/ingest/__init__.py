"""Extraction into the RAW zone, change detection and the ingest ledger."""
