"""Column-level SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the same definition works in
``selectExpr``, ``where``, ``F.expr`` and catalog view definitions. All expressions run in
generated code on the executors.
"""
