"""Data sources and storage: landing files, databases and Parquet tables."""
