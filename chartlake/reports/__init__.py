"""Hospital activity, deduplication and data quality reports."""
