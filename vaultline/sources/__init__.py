"""Readers: Parquet tables, received feed lines, ledgers and relational databases."""
