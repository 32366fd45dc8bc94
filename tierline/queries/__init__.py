"""Predefined queries. Each takes a SparkSession and an extract folder and returns a DataFrame.

Extracts (see :mod:`tierline.queries.extract`) are read-only. Queries that run jobs do so in a new
lakehouse under ``spark.checkpoint.dir`` and return the output written there. Reports derive their
inputs in a single batch plan.
"""
