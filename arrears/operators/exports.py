"""Parsing of spreadsheet exports: CSV files with a banner line, a header line and then one account per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.cells import split_csv_line
from arrears.functions.sql import all_not_null
from arrears.operators.cleaning import decode
from arrears.operators.rows import latest_per_key, filter_without_pushdown
from arrears.schema import CLEAN_COLUMNS, RAW_COLUMNS

HEADER_LINE_NO = 2
LINEAGE_COLUMNS = ("file_name", "line_no", "exported_at")


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line against the 25-column export schema and assign it exactly one ``status``.

    The status is 'skipped' for banners, headers and blank lines, 'malformed' for the wrong number of fields,
    'incomplete' for a missing value and 'clean' otherwise. ``line_text`` is set to null for clean lines.
    """
    cells_df = lines_df.selectExpr(
        *LINEAGE_COLUMNS, "line_text", f"{split_csv_line('line_text')} AS cells"
    )
    raw_df = cells_df.selectExpr(
        *LINEAGE_COLUMNS,
        "line_text",
        f"""CASE WHEN line_no <= {HEADER_LINE_NO} OR trim(line_text) = '' OR cells[0] = 'ID' THEN 'skipped'
                 WHEN size(cells) != {len(RAW_COLUMNS)} THEN 'malformed' END AS status""",
        *(
            f"get(cells, {position}) AS {name}"
            for position, name in enumerate(RAW_COLUMNS)
        ),
    )
    return (
        decode(raw_df, keep=[*LINEAGE_COLUMNS, "line_text", "status"])
        .withColumn(
            "status",
            F.expr(
                f"coalesce(status, IF({all_not_null(CLEAN_COLUMNS)}, 'clean', 'incomplete'))"
            ),
        )
        .withColumn("line_text", F.expr("IF(status = 'clean', NULL, line_text)"))
    )


def clean_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the clean account records with their lineage columns."""
    return filter_without_pushdown(parsed_df, "status = 'clean'").selectExpr(
        *CLEAN_COLUMNS, *LINEAGE_COLUMNS
    )


def quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed and incomplete lines with their rejection reason."""
    invalid_df = filter_without_pushdown(
        parsed_df, "status IN ('malformed', 'incomplete')"
    )
    return invalid_df.selectExpr(
        "file_name", "line_no", "status AS reason", "line_text"
    )


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate to the latest export of each account, breaking ties by highest file name, then line number."""
    return latest_per_key(accounts, ["id"], ["exported_at", "file_name", "line_no"])
