"""Spark SQL expression builders and NumPy helpers.

The builders take and return Spark SQL expression strings for use with ``selectExpr`` or ``expr``. The tables are
wide, and sending one string per column to the JVM is much faster than making hundreds of ``Column`` calls.

The NumPy helpers run on executors and operate on one bounded batch, block or tile at a time.
"""
