"""Warehouse storage: atomic Parquet writes, wide tables, the catalog, the registry and replication."""
