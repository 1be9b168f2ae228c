"""Incremental totals over purchase and order-line streams, with a Parquet upsert sink."""
