"""Publish full or incremental Parquet table updates atomically, so readers never see a partial write."""
