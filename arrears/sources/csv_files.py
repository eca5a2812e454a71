"""CSV readers and writers for typed tables, spreadsheet exports, and uploads with per-file headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.sources.workspace import broadcast_if_small, materialize

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files that include a header, and return a DataFrame that reads them back."""
    table.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv(table.sparkSession, path, table.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that share the same header.

    With a schema, a mismatched header or malformed field raises an error. Without one, the schema is
    inferred in an extra pass over the files.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, mode="FAILFAST")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share the same header, leaving all columns as strings for the cleaning step to parse."""
    return spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(path)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read spreadsheet exports as (file_name, line_no, exported_at, line_text). exported_at is the file's mtime."""
    return _read_numbered_lines(spark, path).selectExpr(
        "file_name", "line_no", "modified_at AS exported_at", "line_text"
    )


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines of uploaded files, each with its file's header. upload_id is a hash of file_name."""
    lines_df = _read_numbered_lines(spark, path).filter("line_no > 1")
    return lines_df.selectExpr(
        "xxhash64(file_name) AS upload_id",
        "line_no",
        "modified_at AS uploaded_at",
        "first_line AS header_line",
        "line_text",
        "file_name",
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and add a 1-based line number within each file.

    Large files are read in multiple blocks. Line numbers come from a running total of the per-block
    line counts, which avoids sorting a file or loading it into a single task.
    """
    lines_df = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_modification_time AS modified_at",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY block)"
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(
            F.count("*").alias("n"),
            F.max("position").alias("last_position"),
            F.min_by("line_text", "position").alias("first_line"),
        )
        .selectExpr(
            "file_name",
            "block",
            f"sum(n) {file_window} - last_position AS shift",
            f"first(first_line) {file_window} AS first_line",
        )
    )
    joined_df = lines_df.join(
        broadcast_if_small(block_offsets_df), ["file_name", "block"]
    )
    return joined_df.withColumn("line_no", F.expr("position + shift"))
