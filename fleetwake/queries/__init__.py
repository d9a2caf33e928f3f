"""Predefined reports over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Where a result can be expressed exactly, a ``*_SQL`` constant next to the function holds the equivalent
DuckDB query over the same tables. The tests assert that both return the same rows.
"""
