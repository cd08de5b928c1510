"""Domain-specific scalar functions, implemented as Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL string for ``selectExpr``, ``where`` or
``F.expr``. The expression runs in generated JVM code, and building a formula over eight lanes takes one Py4J
call instead of several hundred. ``catalog.register_functions`` exposes the same functions to SQL clients.
"""
