"""Parquet table I/O and input schemas."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrears.schema import FEATURE_TYPES, RAW_NAMES
from arrears.session import run_concurrently

UPLOAD_LINES_SCHEMA = "upload_id bigint, line_no bigint, uploaded_at timestamp, header_line string, line_text string"
MODEL_SCORES_SCHEMA = "score_id bigint, run_id bigint, id bigint, scored_at timestamp, label int, prediction int, score double"
FEATURE_SPLITS_SCHEMA = "id bigint, split_name string, label int, " + ", ".join(
    f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items()
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``. It can be a single Parquet file or a directory of them."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``, and return a DataFrame that reads it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``output_dir/name``, and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from small local data. Uses Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def require_columns(table: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    existing_columns = set(table.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        display_names = (
            f"{name} (or {RAW_NAMES[name]})" if name in RAW_NAMES else name
            for name in missing_columns
        )
        raise ValueError(f"Required columns are absent: {', '.join(display_names)}")
