"""Readers and writers for CSV files, Parquet tables, the catalog and relational databases."""
