"""Reusable Spark SQL expressions.

Each helper takes column names or SQL fragments and returns a SQL fragment, for `selectExpr`, `where`
and `F.expr`. Building a wide mart this way takes only a few JVM calls; chained `Column` operators need
thousands.
"""
