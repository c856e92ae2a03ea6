"""Warehouse ingestion: the book load, the reporting cycle and the feeds that update the book."""
