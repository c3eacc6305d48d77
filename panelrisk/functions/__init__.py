"""Scalar and aggregate expressions built as Spark SQL strings.

Each function takes SQL expressions (usually column names) and returns a SQL expression. A feature
matrix has more than a thousand expression nodes. SQL strings need only one JVM call per column,
whereas ``Column`` objects would need several calls per node.
"""
