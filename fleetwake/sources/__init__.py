"""Readers for hourly dumps, the stores that hold them, and Parquet tables."""
