"""Feature engineering for decoded accounts: payment history, one-hot encoding and column alignment."""

import itertools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.cells import parse_boolean_or_decimal
from arrears.functions.sql import array, finite_or_null, literal, literal_array, quoted
from arrears.operators.cleaning import clean, normalize_columns
from arrears.schema import (
    BILL_COLUMNS,
    ENCODED_NAME_PATTERN,
    FEATURE_TYPES,
    FEATURES,
    CATEGORY_LEVELS,
    NO_CONSUMPTION,
    PAID_DULY,
    STATUS_COLUMNS,
)
from arrears.sources.splits import get_feature_columns
from arrears.sources.tables import require_columns

Levels = Mapping[str, Sequence[str]]

MAX_DUMMY_COLUMNS = 10_000


def with_payment_history(accounts_df: DataFrame) -> DataFrame:
    """Replace each monthly status with two flags and the delay in months, and add ``avg_bill``.

    The result is the feature table before one-hot encoding. ``avg_bill`` ignores null bills and is added only if
    all six bill columns are present.
    """
    accounts_df = normalize_columns(accounts_df)
    require_columns(accounts_df, STATUS_COLUMNS)
    select_exprs = [
        quoted(name) for name in accounts_df.columns if name not in STATUS_COLUMNS
    ]
    for status in STATUS_COLUMNS:
        select_exprs += [
            f"{status} <=> {NO_CONSUMPTION} AS {status}_no_consumption",
            f"{status} <=> {PAID_DULY} AS {status}_paid_duly",
            f"IF({status} < 0, 0, {status}) AS {status}_delay",
        ]
    if set(BILL_COLUMNS) <= set(accounts_df.columns):
        bill_total = " + ".join(f"coalesce({bill}, 0D)" for bill in BILL_COLUMNS)
        bill_count = " + ".join(f"int({bill} IS NOT NULL)" for bill in BILL_COLUMNS)
        select_exprs.append(f"try_divide({bill_total}, {bill_count}) AS avg_bill")
    return accounts_df.selectExpr(*select_exprs)


def encode(decoded_df: DataFrame, keep: Sequence[str] = ("id", "label")) -> DataFrame:
    """Return the ``keep`` columns and the 42 features, with all nine one-hot columns even if some levels are absent."""
    return normalize_columns(
        one_hot(with_payment_history(decoded_df), CATEGORY_LEVELS)
    ).selectExpr(*keep, *FEATURES)


def text_features(df: DataFrame) -> list[str]:
    """Return the columns that need one-hot encoding: all string columns except the id, split and label."""
    dtypes = dict(df.dtypes)
    return [name for name in get_feature_columns(df) if dtypes[name] == "string"]


def fit_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_DUMMY_COLUMNS
) -> Levels:
    """Collect the sorted distinct non-null values of each column as strings, in a single pass.

    Each level becomes a column, so more than ``max_levels`` in total raises a ``ValueError``.
    """
    values_expr = array(f"string({quoted(name)})" for name in columns)
    levels_df = df.selectExpr(
        f"posexplode({values_expr}) AS (column_no, level)"
    ).filter("level IS NOT NULL")
    rows = levels_df.distinct().orderBy("column_no", "level").take(max_levels + 1)
    if len(rows) > max_levels:
        raise ValueError(
            f"{', '.join(columns)} have more than {max_levels} levels, too many for columns"
        )
    return {
        name: [row.level for row in rows if row.column_no == i]
        for i, name in enumerate(columns)
    }


def one_hot(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace each column in ``levels`` with one boolean ``<column>_<level>`` per level; unknown values are all false.

    Spark column names are case-insensitive, so a colliding name gets a suffix such as ``_2``, and the original name
    is stored in the column metadata under ``dummy``.
    """
    passthrough_cols = [name for name in df.columns if name not in levels]
    column_levels = [(name, level) for name in levels for level in levels[name]]
    flag_exprs = (
        f"string({quoted(name)}) <=> {literal(level)}" for name, level in column_levels
    )
    used_names = {name.casefold() for name in passthrough_cols}
    dummy_by_column = {}
    for dummy in (f"{name}_{level}" for name, level in column_levels):
        candidate_names = itertools.chain(
            [dummy], (f"{dummy}_{suffix}" for suffix in itertools.count(2))
        )
        column = next(
            name for name in candidate_names if name.casefold() not in used_names
        )
        used_names.add(column.casefold())
        dummy_by_column[column] = dummy
    wide_df = df.selectExpr(*map(quoted, passthrough_cols), *flag_exprs).toDF(
        *passthrough_cols, *dummy_by_column
    )
    metadata_by_column = {
        name: {"dummy": dummy}
        for name, dummy in dummy_by_column.items()
        if name != dummy
    }
    renamed_cols = {
        name: F.col(quoted(name)).alias(name, metadata=metadata)
        for name, metadata in metadata_by_column.items()
    }
    return (
        wide_df.select(
            *(renamed_cols.get(name, quoted(name)) for name in wide_df.columns)
        )
        if renamed_cols
        else wide_df
    )


def unpivot_dummies(wide_df: DataFrame) -> DataFrame:
    """Unpivot a key and its one-hot columns into (key, dummy, is_set) rows, restoring the original dummy names."""
    key, *dummies = (
        field.metadata.get("dummy", field.name) for field in wide_df.schema
    )
    positional_cols = [f"_{i}" for i in range(len(dummies))]
    explode_expr = f"posexplode(CAST({array(positional_cols)} AS ARRAY<BOOLEAN>)) AS (dummy_no, is_set)"
    long_df = wide_df.toDF(key, *positional_cols).selectExpr(quoted(key), explode_expr)
    return long_df.selectExpr(
        quoted(key), f"string({literal_array(dummies)}[dummy_no]) AS dummy", "is_set"
    )


def restore_types(df: DataFrame, keep_doubles: bool = False) -> DataFrame:
    """Cast features, statuses and the label back to their schema types after a round trip through text or another tool.

    Flags may arrive as true/false or 1/0, and delays as '2.0'. Missing columns are skipped. With ``keep_doubles``,
    columns that are already doubles are left unchanged.
    """
    df = normalize_columns(df)
    target_types = {**FEATURE_TYPES, **dict.fromkeys([*STATUS_COLUMNS, "label"], "int")}
    return df.withColumns(
        {
            name: F.expr(
                f"try_cast({_to_double_expr(name, dtype)} AS {target_types[name]})"
            )
            for name, dtype in df.dtypes
            if target_types.get(name, dtype) != dtype
            and not (keep_doubles and dtype == "double")
        }
    )


def zero_fill(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill missing feature values with 0, or false for boolean columns."""
    return df.fillna(0, list(features)).fillna(False, list(features))


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and a model's expected features as doubles; missing columns and invalid values become 0."""
    dtypes = dict(df.dtypes)
    feature_exprs = (
        (
            f"coalesce({_to_double_expr(name, dtypes[name])}, 0D)"
            if name in dtypes
            else "0D"
        )
        for name in features
    )
    return df.selectExpr(*map(quoted, keep), *feature_exprs).toDF(*keep, *features)


def prepare_table(df: DataFrame) -> DataFrame:
    """Convert raw or already encoded accounts to the 42 features as doubles, keeping id and label if present."""
    df = normalize_columns(df)
    keep = [name for name in ("id", "label") if name in df.columns]
    if any(re.search(ENCODED_NAME_PATTERN, name) for name in df.columns):
        return align_features(restore_types(df), FEATURES, keep)
    return align_features(encode(clean(df), keep), FEATURES, keep)


def _to_double_expr(name: str, kind: str) -> str:
    if kind == "string":
        return finite_or_null(parse_boolean_or_decimal(quoted(name)))
    return (
        finite_or_null(f"double({quoted(name)})")
        if kind in ("float", "double")
        else f"double({quoted(name)})"
    )
