"""Data sources and sinks: files, catalog tables, the price service and SQL databases."""
