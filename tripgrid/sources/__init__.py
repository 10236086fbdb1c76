"""Readers and writers for trip tables: Parquet, landed CSV files and JDBC."""
