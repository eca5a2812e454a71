"""Cast, decode and filter raw account records. None of these transformations requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.cells import to_binary_label, parse_decimal, trim_to_null, whole
from arrears.functions.sql import (
    all_not_null,
    finite_or_null,
    literal_array,
    map_lookup,
    quoted,
)
from arrears.operators.rows import filter_without_pushdown
from arrears.schema import (
    ACCOUNT_COLUMNS,
    CLEAN_COLUMNS,
    CATEGORY_CODES,
    LEVEL_ORDER,
    NUMERIC_COLUMNS,
    RAW_NAMES,
    STATUS_COLUMNS,
    column_name,
)
from arrears.sources.tables import require_columns


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names to snake_case and map raw aliases to ``pay_1`` and ``label``."""
    names = [column_name(header) for header in df.columns]
    for standard_name, raw_name in RAW_NAMES.items():
        if standard_name not in names:
            names = [standard_name if name == raw_name else name for name in names]
    return df if names == df.columns else df.toDF(*names)


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce the columns to finite numbers, replacing invalid values with null. Integer columns are unchanged."""

    def coerce_expr(name: str, kind: str) -> str:
        if name not in columns or kind not in ("string", "float", "double"):
            return quoted(name)
        return f"{finite_or_null(parse_decimal(quoted(name)) if kind == 'string' else quoted(name))} AS {quoted(name)}"

    return df.selectExpr(*(coerce_expr(name, kind) for name, kind in df.dtypes))


def decode(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and decode the account columns; unparseable numbers and unknown codes become null.

    Input columns may be strings or numeric. The label is optional, so that new accounts can be
    prepared for scoring. The ``keep`` columns are passed through and precede the account columns.
    """
    raw_df = normalize_columns(raw_df)
    require_columns(raw_df, ACCOUNT_COLUMNS)
    columns = _get_account_columns(raw_df)
    numeric_df = coerce_numbers(raw_df, [name for name in columns if name != "id"])
    dtypes = dict(numeric_df.dtypes)
    return numeric_df.selectExpr(
        *keep, *(f"{_decode_expr(name, dtypes[name])} AS {name}" for name in columns)
    )


def drop_incomplete(decoded_df: DataFrame) -> DataFrame:
    """Drop rows with a null in any account column."""
    return filter_without_pushdown(
        decoded_df, all_not_null(_get_account_columns(decoded_df))
    )


def clean(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode the accounts and drop incomplete rows."""
    return drop_incomplete(decode(raw_df, keep))


def mark_complete(decoded_df: DataFrame) -> DataFrame:
    """Add an ``is_complete`` flag that is true for the rows ``clean`` retains."""
    return decoded_df.withColumn(
        "is_complete", F.expr(all_not_null(_get_account_columns(decoded_df)))
    )


def with_level_ranks(decoded_df: DataFrame) -> DataFrame:
    """Add a zero-based ``<column>_rank`` for each ordinal column."""
    rank_exprs = (
        f"int(array_position({literal_array(levels)}, {name})) - 1 AS {name}_rank"
        for name, levels in LEVEL_ORDER.items()
    )
    return decoded_df.selectExpr("*", *rank_exprs)


def _get_account_columns(df: DataFrame) -> tuple[str, ...]:
    return CLEAN_COLUMNS if "label" in df.columns else ACCOUNT_COLUMNS


def _decode_expr(name: str, kind: str) -> str:
    if name in NUMERIC_COLUMNS:
        return f"double({name})"
    if name in STATUS_COLUMNS:
        return name if kind == "int" else whole(name)
    if name in CATEGORY_CODES:
        return map_lookup(name, CATEGORY_CODES[name])
    if name == "label":
        return to_binary_label(name)
    return trim_to_null(name) if kind == "string" else f"string({name})"
