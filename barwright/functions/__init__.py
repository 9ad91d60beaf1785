"""Scalar and aggregate Spark SQL expression builders.

Each function takes SQL expressions (usually column names) and returns a SQL expression, so the
same logic works in `selectExpr`, `where` and `spark.sql`, and always runs in the JVM. None of them
depends on the session time zone or raises on malformed text.
"""
