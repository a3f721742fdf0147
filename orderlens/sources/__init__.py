"""Readers and writers: raw exports (Parquet, CSV), the fact table, the audit and
report tables."""
