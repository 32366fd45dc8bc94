"""Table definitions: schemas, data quality rules, keys and DataFrame transformations.

This package performs no table I/O. The same plans serve incremental flows and batch queries.
"""
