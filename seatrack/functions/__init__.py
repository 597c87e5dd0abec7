"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings for use with ``selectExpr``, ``where``,
``expr`` or ``spark.sql``. This sends a whole expression to the JVM in one call instead of one call per
operator, and it runs in Spark's generated code.
"""
