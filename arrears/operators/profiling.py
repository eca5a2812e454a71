"""Data profiling: missing values, level frequencies and tests of association.

All columns are unpivoted and counted in one pass. Every report is then derived from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.special import chi_square_p_value
from arrears.functions.sql import all_not_null, array, literal, quoted, zero_below
from arrears.operators.ordering import over
from arrears.operators.rows import with_feature_names
from arrears.sources.tables import create_small_df

RARE_SHARE = 0.01
RARE_LEVEL = "others"

_FEATURE_WINDOW = over(["feature"])


def column_profile(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return each column's type, non-null and null counts, and an exact distinct count for categorical columns."""
    # Replace non-categorical values with a single placeholder so their distinct values are never shuffled.
    values_expr = array(
        (
            f"string({quoted(name)})"
            if name in categorical_cols
            else f"IF({quoted(name)} IS NULL, NULL, '')"
        )
        for name in df.columns
    )
    grouped_values = df.selectExpr(
        f"posexplode({values_expr}) AS (column_no, value)"
    ).groupBy("column_no", "value")
    totals_df = (
        grouped_values.agg(F.count("*").alias("n"))
        .groupBy("column_no")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
        )
    )
    columns_df = create_small_df(
        df.sparkSession,
        [
            (i, name, dtype, name in categorical_cols)
            for i, (name, dtype) in enumerate(df.dtypes)
        ],
        "column_no int, column_name string, data_type string, categorical boolean",
    )
    profile_df = columns_df.join(totals_df, "column_no", "left").fillna(0)
    return profile_df.selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        "n_rows - n_missing AS n_filled",
        "n_missing",
        "IF(categorical, n_distinct, NULL) AS n_distinct",
    )


def drop_audit(df: DataFrame) -> DataFrame:
    """Return a one-row summary of row counts before and after dropping rows with nulls, and the null cell count."""
    null_count_expr = " + ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    audit_df = df.selectExpr(
        "count(*) AS rows_before",
        f"count_if({all_not_null(df.columns)}) AS rows_after",
        f"{null_count_expr} AS cells",
    )
    return audit_df.selectExpr(
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS rows_removed",
        "cells AS missing_cells",
    )


def crosstab(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows with label 0 (``n_0``) and label 1 (``n_1``) per feature and level. Levels are cast to string."""
    levels_expr = array(f"string({quoted(name)})" for name in features)
    counts_df = (
        df.selectExpr("label", f"posexplode({levels_expr}) AS (feature_no, level)")
        .groupBy("feature_no", "level")
        .agg(F.expr("count_if(label = 0) AS n_0"), F.expr("count_if(label = 1) AS n_1"))
    )
    return with_feature_names(counts_df, features)


def level_frequencies(crosstab_df: DataFrame) -> DataFrame:
    """Compute each level's count, share and rank from a ``crosstab``. The most frequent level ranks first."""
    return crosstab_df.selectExpr("feature", "level", "n_0 + n_1 AS n").selectExpr(
        "*",
        f"n / sum(n) {_FEATURE_WINDOW} AS share",
        f"row_number() {over(['feature'], 'n DESC, level')} AS rank_no",
    )


def lump_rare_levels(
    crosstab_df: DataFrame, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Compute level frequencies from a ``crosstab``, merging levels below ``rare_share`` into 'others'."""
    return (
        crosstab_df.selectExpr(
            "feature",
            "level",
            "n_0 + n_1 AS n",
            f"sum(n_0 + n_1) {_FEATURE_WINDOW} AS total",
        )
        .withColumn(
            "level",
            F.expr(f"IF(n / total < {literal(rare_share)}, '{RARE_LEVEL}', level)"),
        )
        .groupBy("feature", "level")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n) / first(total) AS share"),
            F.expr("int(count(*)) AS n_levels"),
        )
    )


def label_shares(crosstab_df: DataFrame) -> DataFrame:
    """Compute the count and share of both labels within each level of a ``crosstab``, including zero counts."""
    return crosstab_df.selectExpr(
        "*", "posexplode(array(n_0, n_1)) AS (label, n)"
    ).selectExpr("feature", "level", "label", "n", "try_divide(n, n_0 + n_1) AS share")


def chi_square_tests(crosstab_df: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square test against the label, and Cramér's V, for each feature in a ``crosstab``.

    Yates' continuity correction is applied to contingency tables with one degree of freedom.
    """
    label_totals_expr = f"array(sum(n_0) {_FEATURE_WINDOW}, sum(n_1) {_FEATURE_WINDOW})"
    cells_df = (
        crosstab_df.selectExpr(
            "*",
            f"count(*) {_FEATURE_WINDOW} AS levels",
            f"{label_totals_expr} AS totals",
        )
        .selectExpr(
            "*",
            "totals[0] + totals[1] AS n",
            "size(array_remove(totals, 0L)) AS labels",
            "posexplode(array(n_0, n_1)) AS (label, observed)",
        )
        .selectExpr(
            "feature",
            "n",
            "observed",
            "double(n_0 + n_1) * totals[label] / n AS expected",
            "int((levels - 1) * (labels - 1)) AS dof",
        )
        .filter("expected > 0")
    )
    residual_expr = "greatest(abs(observed - expected) - IF(dof = 1, 0.5D, 0D), 0D)"
    stats_df = cells_df.groupBy("feature", "n", "dof").agg(
        F.expr(f"sum(IF(dof = 0, 0D, pow({residual_expr}, 2) / expected)) AS chi2"),
        F.expr("min(expected) AS min_expected"),
    )
    return stats_df.withColumn(
        "tail", F.expr(f"IF(dof = 0, 1D, {chi_square_p_value('chi2', 'dof')})")
    ).selectExpr(
        "feature",
        "n",
        "dof",
        "chi2",
        f"{zero_below('tail', 1e-300)} AS p_value",
        "min_expected",
        "IF(dof = 0, NULL, sqrt(chi2 / n)) AS cramers_v",
    )
