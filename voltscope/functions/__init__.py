"""Spark SQL expression builders.

Expressions are SQL strings rather than ``Column`` objects. Strings can be saved in a model
pipeline, and a profile with hundreds of aggregates takes one JVM call instead of
thousands. Use them with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
