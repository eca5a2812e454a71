"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

The directory contains the tables described in the README as ``<name>.parquet``. Queries that run jobs write to a
new directory under ``spark.checkpoint.dir``; call ``arrears.jobs`` directly to choose the output path.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
