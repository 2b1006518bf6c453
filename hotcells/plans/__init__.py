"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of the standard tables.

Each runs an analysis or job on those tables with the default settings. Queries that write output
use a new scratch directory and return the data read back from it. Where a result can be expressed
in SQL, a ``..._SQL`` constant next to the function holds a DuckDB reference implementation, written
for clarity rather than speed, and the tests check that the two match.
"""
