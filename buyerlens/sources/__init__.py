"""Readers and writers: Parquet inputs, CSV files, JDBC tables and the catalog."""
