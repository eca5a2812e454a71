"""Read and write train/test splits, stored as ``train`` and ``test`` directories under a common prefix.

Both splits are loaded into one DataFrame, with a ``split_name`` column identifying each row's split. The id and
label are stored in the same row as the features, so nothing depends on row order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.session import run_concurrently
from arrears.sources.csv_files import read_csv, write_csv
from arrears.sources.files import exists
from arrears.sources.tables import write_table

SPLIT_NAMES = ("train", "test")
SPLIT_KEYS = ("id", "split_name", "label")
WRITERS = {"parquet": write_table, "csv": write_csv}


def get_feature_columns(splits_df: DataFrame) -> list[str]:
    """Return all column names except id, split_name and label."""
    return [name for name in splits_df.columns if name not in SPLIT_KEYS]


def get_train_rows(splits_df: DataFrame) -> DataFrame:
    return splits_df.filter("split_name = 'train'")


def get_test_rows(splits_df: DataFrame) -> DataFrame:
    return splits_df.filter("split_name = 'test'")


def write_splits(
    splits_df: DataFrame, prefix: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite both splits as Parquet or CSV, and return a DataFrame that reads them back."""

    def write_split(split_name: str) -> DataFrame:
        split_df = splits_df.filter(F.col("split_name") == split_name).drop(
            "split_name"
        )
        return WRITERS[file_format](split_df, f"{prefix}/{split_name}")

    return _union_splits(
        *run_concurrently(splits_df.sparkSession, write_split, SPLIT_NAMES)
    ).select(*splits_df.columns)


def read_splits(
    spark: SparkSession,
    prefix: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read both splits, or a single table that already has ``split_name``. The CSV schema is inferred if omitted."""

    def read_path(path: str) -> DataFrame:
        return (
            read_csv(spark, path, schema)
            if file_format == "csv"
            else spark.read.parquet(path)
        )

    if not exists(spark, f"{prefix}/train"):
        return read_path(prefix)
    return _union_splits(
        *(read_path(f"{prefix}/{split_name}") for split_name in SPLIT_NAMES)
    )


def _union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return train_df.selectExpr("*", "'train' AS split_name").unionByName(
        test_df.selectExpr("*", "'test' AS split_name")
    )
