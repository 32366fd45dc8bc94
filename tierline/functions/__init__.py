"""Scalar expression builders. They take and return Spark SQL strings, so stored rules can use them."""
