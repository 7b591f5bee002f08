"""Builders for scalar and aggregate SQL expressions.

Each takes column names or SQL expressions and returns a Spark SQL string that uses only built-in functions,
so it works in ``selectExpr``, ``where``, ``functions.expr`` and ``spark.sql``.
"""
