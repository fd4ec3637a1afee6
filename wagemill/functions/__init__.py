"""Scalar and aggregate SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the same logic can be used in
`selectExpr`, `F.expr` and persistent view definitions. All expressions are evaluated in the JVM.
"""
