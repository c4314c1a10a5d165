"""Versioned Parquet tables and the load-control (watermark) table."""
