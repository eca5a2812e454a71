"""Parse CSV files uploaded for scoring. Each file has its own header and is either raw or already encoded.

Data is partitioned by line, never by upload, so one huge file does not cause skew.
Lines may be delivered more than once. The single deduplication shuffle also balances the expensive parsing step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.cells import (
    split_csv_line,
    parse_decimal,
    parse_boolean_or_decimal,
    normalize_header,
    is_integer,
    matches_any_word,
)
from arrears.functions.sql import (
    all_not_null,
    array_to_columns,
    finite_or_null,
    literal,
    literal_array,
    vector,
)
from arrears.operators.cleaning import decode
from arrears.operators.encoding import encode
from arrears.operators.rows import Lookup, filter_without_pushdown
from arrears.schema import (
    ACCOUNT_COLUMNS,
    ENCODED_NAME_PATTERN,
    FEATURES,
    RAW_COLUMNS,
    RAW_FIRST_STATUS,
    RAW_LABEL,
)

LINE_KEY = ("upload_id", "line_no")

# Strings treated as null during type inference.
NULL_VALUES = ("", "NaN", "nan", "NULL", "null", "NA", "N/A", "n/a")


def describe_headers(headers_df: DataFrame) -> DataFrame:
    """Parse ``header_line`` and add schema metadata columns.

    Adds ``layout``, ``n_columns``, ``missing_columns``, ``accepted`` and two arrays of field indices:
    ``raw_places`` for the 25 raw columns and ``feature_places`` for the 42 features.
    An index of -1 means the column is not read.
    """

    def column_index_expr(name_expr: str) -> str:
        return f"int(array_position(names, {name_expr})) - 1"

    resolved_name = f"IF(name = '{RAW_FIRST_STATUS}' AND array_contains(names, 'pay_1'), 'pay_1', name)"
    required_columns = literal_array(name for name in RAW_COLUMNS if name != RAW_LABEL)
    feature_columns = literal_array(FEATURES)
    return (
        headers_df.selectExpr(
            "*",
            f"transform({split_csv_line('header_line')}, h -> {normalize_header('h')}) AS names",
        )
        .selectExpr(
            "*",
            f"exists(names, name -> name RLIKE {literal(ENCODED_NAME_PATTERN)}) AS encoded",
        )
        .selectExpr(
            "*",
            f"filter(IF(encoded, {feature_columns}, {required_columns}), name -> {column_index_expr(resolved_name)} < 0) AS absent",
        )
        .selectExpr(
            *headers_df.columns,
            "IF(encoded, 'encoded', 'raw') AS layout",
            "size(names) AS n_columns",
            "array_join(sort_array(absent), ',') AS missing_columns",
            "encoded OR size(absent) = 0 AS accepted",
            f"""transform({literal_array(RAW_COLUMNS)},
                    name -> IF(encoded AND name NOT IN ('id', '{RAW_LABEL}'), -1, {column_index_expr(resolved_name)})) AS raw_places""",
            f"IF(encoded, transform({feature_columns}, name -> {column_index_expr('name')}), NULL) AS feature_places",
        )
    )


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per upload with its layout, column and line counts, and missing required columns."""
    keyed_df = _with_header_key(lines_df)
    line_counts_df = keyed_df.groupBy("upload_id", "header_key").agg(
        F.count_distinct("line_no").alias("n_lines")
    )
    headers_df = describe_headers(
        keyed_df.select("upload_id", "header_key", "header_line").distinct()
    )
    return headers_df.join(line_counts_df, ["upload_id", "header_key"]).select(
        "upload_id",
        "header_line",
        "layout",
        "n_columns",
        "n_lines",
        "missing_columns",
        "accepted",
    )


def rejected_uploads(lines_df: DataFrame) -> DataFrame:
    """Return the raw uploads that are missing required columns, with the names of those columns."""
    headers_df = describe_headers(
        lines_df.select("upload_id", "header_line").distinct()
    )
    return filter_without_pushdown(headers_df, "NOT accepted").select(
        "upload_id", "missing_columns"
    )


def parse_upload_lines(
    lines_df: DataFrame, keep: Sequence[str] = LINE_KEY, are_distinct: bool = False
) -> DataFrame:
    """Parse each line against its header into the ``keep`` columns, ``status``, id, label and a 42-feature ``vector``.

    The status is 'rejected' for an invalid header, 'malformed' for a wrong field count,
    'incomplete' for a raw line with a missing value, and otherwise 'usable'. Raw lines are cleaned and
    encoded. Encoded lines are passed through, with missing or unparseable features set to 0.
    Each distinct header is parsed only once, and both layouts are handled in a single pass. Lines are
    deduplicated unless ``are_distinct`` is true.
    """
    headers_df = describe_headers(
        _with_header_key(lines_df.select("header_line").distinct())
    )
    keyed_df = _with_header_key(lines_df).select(*keep, "header_key", "line_text")
    split_df = (
        Lookup.of(headers_df.drop("header_line"), ["header_key"])
        .attach_to(
            keyed_df if are_distinct else deduplicate_lines(keyed_df),
            spread_by=F.struct(*keep),
        )
        .withColumn("cells", F.expr(split_csv_line("line_text")))
    )
    passthrough_columns = [*keep, "cells", "feature_places"]
    raw_df = split_df.selectExpr(
        *passthrough_columns,
        """CASE WHEN NOT accepted THEN 'rejected'
                WHEN size(cells) != n_columns THEN 'malformed'
                WHEN layout = 'encoded' THEN 'usable' END AS status""",
        *(
            f"get(cells, get(raw_places, {i})) AS {name}"
            for i, name in enumerate(RAW_COLUMNS)
        ),
    )
    decoded_df = decode(raw_df, keep=[*passthrough_columns, "status"]).withColumn(
        "status",
        F.expr(
            f"coalesce(status, IF({all_not_null(ACCOUNT_COLUMNS)}, 'usable', 'incomplete'))"
        ),
    )
    pre_encoded_expr = "transform(feature_places, place -> get(cells, place))"
    pre_encoded_expr = (
        f"transform({pre_encoded_expr}, cell -> {parse_boolean_or_decimal('cell')})"
    )
    pre_encoded_expr = f"transform({pre_encoded_expr}, number -> coalesce({finite_or_null('number')}, 0D))"
    return encode(
        decoded_df, keep=[*passthrough_columns, "status", "id", "label"]
    ).selectExpr(
        *keep,
        "status",
        "id",
        "label",
        f"coalesce({pre_encoded_expr}, {vector(FEATURES)}) AS vector",
    )


def parse_valid_lines(
    lines_df: DataFrame, keep: Sequence[str] = LINE_KEY, are_distinct: bool = False
) -> DataFrame:
    """Return the ``keep`` columns, id, label and 42 features of each line that can be scored."""
    valid_df = filter_without_pushdown(
        parse_upload_lines(lines_df, keep, are_distinct), "status = 'usable'"
    )
    return valid_df.selectExpr(
        *keep, "id", "label", *array_to_columns("vector", FEATURES)
    )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop duplicate lines by upload ID and line number."""
    return lines_df.dropDuplicates(list(LINE_KEY))


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (empty, boolean, integer, double or string) for each column of each upload.

    Inference uses every line whose field count matches its header.
    """
    keyed_df = _with_header_key(lines_df)
    deduplicated_df = deduplicate_lines(
        keyed_df.selectExpr(
            *LINE_KEY,
            "header_key",
            "line_text",
            f"size({split_csv_line('header_line')}) AS n_columns",
        )
    )
    column_keys = ["upload_id", "header_key", "position"]
    type_counts_df = (
        deduplicated_df.withColumn("cells", F.expr(split_csv_line("line_text")))
        .selectExpr(
            "*",
            "posexplode(IF(size(cells) = n_columns, cells, NULL)) AS (position, cell)",
        )
        .filter(f"trim(cell) NOT IN ({', '.join(map(literal, NULL_VALUES))})")
        .selectExpr(
            *column_keys,
            f"""CASE WHEN {is_integer("cell")} THEN 'integer'
                     WHEN {matches_any_word("cell", "true|false")} THEN 'boolean'
                     WHEN {finite_or_null(parse_decimal("cell"))} IS NOT NULL THEN 'double' END AS kind""",
        )
        .groupBy(*column_keys)
        .agg(
            F.count("*").alias("filled"),
            *(
                F.count_if(F.col("kind") == dtype).alias(f"{dtype}s")
                for dtype in ("boolean", "integer", "double")
            ),
        )
    )
    headers_df = keyed_df.select("upload_id", "header_key", "header_line").distinct()
    columns_df = headers_df.selectExpr(
        "*", f"posexplode({split_csv_line('header_line')}) AS (position, column_name)"
    )
    return columns_df.join(type_counts_df, column_keys, "left").selectExpr(
        "upload_id",
        "position + 1 AS column_no",
        "column_name",
        "coalesce(filled, 0) AS n_filled",
        """CASE WHEN filled IS NULL THEN 'empty'
                WHEN filled = booleans THEN 'boolean'
                WHEN filled = integers THEN 'integer'
                WHEN filled = integers + doubles THEN 'double'
                ELSE 'string' END AS inferred_type""",
    )


def _with_header_key(lines_df: DataFrame) -> DataFrame:
    """Add a hash of the header as a compact join key, to avoid shuffling the full header with every line."""
    return lines_df.withColumn("header_key", F.xxhash64("header_line"))
