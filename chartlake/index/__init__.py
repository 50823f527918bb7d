"""The central patient index: golden records, identity links and their associated care records."""
