"""I/O for Parquet tables, CSV files, train/test splits, checkpoints and incrementally updated tables."""
