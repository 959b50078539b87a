"""Scalar column expressions. All use only built-in Spark functions and take column names."""
