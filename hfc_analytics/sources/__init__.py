"""Telemetry sources: Parquet folders (batch or streaming) and relational databases."""
