"""Batch jobs. Each takes input tables and an output directory, writes its results, and returns the main table."""
