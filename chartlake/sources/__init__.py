"""Data sources and sinks: input tables, CSV exports, databases and lake tables."""
