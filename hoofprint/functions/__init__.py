"""Scalar functions for parsing and cleaning source text fields.

Each function takes and returns Spark SQL expression strings, so the logic runs in the JVM
and works with `selectExpr`, `where`, `F.expr` and `spark.sql`:

    lines.selectExpr(decimal_odds(starting_price("sp")) + " AS dec_odds")

Building a typed result row takes several hundred nested function calls. SQL strings need one Py4J call per
column; with `Column` objects each function would need a dozen, adding seconds to every job and micro-batch.
"""
