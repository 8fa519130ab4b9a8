"""Named jobs over a folder of stored tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` and composes the operators.  Where the
result can be stated in SQL, the module also holds that SQL as a constant
named for what it computes; the test suite runs it in DuckDB over the same
tables and compares.
"""
