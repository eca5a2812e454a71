"""Exact running totals and ranks within groups of any size.

A window partitioned by group sorts each group in a single task. To avoid that, the sort key is first split into
ranges. Each range is aggregated, a window over those few subtotals gives each range its starting offset, and the rows
themselves are only sorted within their own range.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.draws import random_bits
from arrears.functions.sql import literal, quoted
from arrears.session import get_shuffle_partitions

RANGES_PER_PARTITION = 4


def over(partition_cols: Sequence[str], order_by: str = "") -> str:
    """Build a SQL OVER clause. ``partition_cols`` may be empty."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_cols))}"
        if partition_cols
        else ""
    )
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''})"


def range_count(spark: SparkSession) -> int:
    """Return the number of ranges to use so that each is a fraction of one shuffle partition."""
    return RANGES_PER_PARTITION * get_shuffle_partitions(spark)


def compute_range_bounds(
    df: DataFrame, column: str, num_ranges: int | None = None
) -> list[float]:
    """Return ascending bounds that split a numeric column into similar-sized ranges, using one approxQuantile pass."""
    num_ranges = num_ranges or range_count(df.sparkSession)
    quantiles = df.approxQuantile(
        column, [i / num_ranges for i in range(1, num_ranges + 1)], 0.25 / num_ranges
    )
    return sorted(
        {quantile + 0.0 for quantile in quantiles if math.isfinite(quantile)}
    ) or [0.0]


def with_ranges(
    df: DataFrame, column: str, bounds: Sequence[float] | None = None
) -> DataFrame:
    """Add ``range_no``, the number of bounds less than or equal to the column's value.

    Equal values fall in the same range, so aggregate duplicates beforehand to avoid skew.
    """
    splits = [-math.inf, *(bounds or compute_range_bounds(df, column)), math.inf]
    keyed_df = df.selectExpr("*", f"double({quoted(column)}) AS _key")
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_bucket"
    ).transform(keyed_df)
    return bucketed_df.selectExpr(*map(quoted, df.columns), "int(_bucket) AS range_no")


def with_random_ranges(df: DataFrame, column: str, seed: int) -> DataFrame:
    """Add ``draw``, a seeded hash of the column, and a uniformly distributed ``range_no`` from its leading bits."""
    num_bits = (range_count(df.sparkSession) - 1).bit_length()
    hashed_df = df.selectExpr("*", f"{random_bits(seed, quoted(column))} AS draw")
    return hashed_df.selectExpr(
        "*", f"int(shiftright(draw, {64 - num_bits})) AS range_no"
    )


def running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """For each value column ``x``, add ``x_running`` (inclusive), ``x_total`` and ``x_next`` within the group.

    ``bucketed_df`` must have a ``range_no`` consistent with ``order_cols``, which must be non-null and jointly unique
    within a group. ``x_next`` is the value in the following row, or null for the last row.
    """
    direction = "DESC" if descending else "ASC"
    first_by = "max_by" if descending else "min_by"
    sort_key = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    cross_range_window = over(group_cols, f"range_no {direction}")
    # One sentinel row per range sorts first and carries its starting offset, the group total and the next range's
    # first value.
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "range_no")
        .agg(
            *(F.expr(f"sum({x}) AS {x}_sum") for x in value_cols),
            *(F.expr(f"{first_by}({x}, {sort_key}) AS {x}_first") for x in value_cols),
        )
        .selectExpr(
            *group_cols,
            "range_no",
            "true AS _carried",
            *(
                f"sum({x}_sum) {cross_range_window} - {x}_sum AS {x}"
                for x in value_cols
            ),
            *(f"sum({x}_sum) {over(group_cols)} AS {x}_total" for x in value_cols),
            *(f"lead({x}_first) {cross_range_window} AS {x}_next" for x in value_cols),
        )
    )
    row_order = ", ".join(f"{name} {direction} NULLS FIRST" for name in order_cols)
    range_window = over([*group_cols, "range_no"], row_order)
    running_window = over(
        [*group_cols, "range_no"], f"{row_order} ROWS UNBOUNDED PRECEDING"
    )
    totals_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).selectExpr(
        "_carried",
        *(quoted(name) for name in bucketed_df.columns if name != "range_no"),
        *(f"sum({x}) {running_window} AS {x}_running" for x in value_cols),
        *(f"first({x}_total) {running_window} AS {x}_total" for x in value_cols),
        *(
            f"coalesce(lead({x}) {range_window}, first({x}_next) {running_window}) AS {x}_next"
            for x in value_cols
        ),
    )
    return totals_df.filter("_carried IS NULL").drop("_carried")


def sorted_positions(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Add ``group_size`` and a 0-based ``position``, ascending by a numeric column that is unique within its group."""
    return _with_positions(with_ranges(df, column), group_cols, [column])


def shuffled_positions(
    df: DataFrame, group_cols: Sequence[str], column: str, seed: int
) -> DataFrame:
    """Add ``group_size`` and a 0-based ``position`` in seeded random order. ``column`` must be unique per group."""
    return _with_positions(
        with_random_ranges(df, column, seed), group_cols, ["draw", column]
    ).drop("draw")


def rank_features(
    report_df: DataFrame, group_cols: Sequence[str], score_expr: str, tolerance: float
) -> DataFrame:
    """Add ``rank_no`` by descending score to a report with one row per group and feature.

    Scores within ``tolerance`` of each other are tied and ordered by ``feature_no``, so that floating-point
    rounding error never decides a ranking.
    """
    window = over(group_cols, f"{score_expr} DESC, feature_no")
    return (
        report_df.selectExpr(
            "*",
            f"(lag({score_expr}) {window} - ({score_expr}) > {literal(tolerance)}) AS _drops",
        )
        .selectExpr("*", f"count_if(_drops) {window} AS _tier")
        .selectExpr(
            *report_df.columns,
            f"row_number() {over(group_cols, '_tier, feature_no')} AS rank_no",
        )
    )


def _with_positions(
    bucketed_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    counts_df = running_totals(
        bucketed_df.selectExpr("*", "1L AS _row"), group_cols, order_cols, ["_row"]
    )
    columns = (quoted(name) for name in bucketed_df.columns if name != "range_no")
    return counts_df.selectExpr(
        *columns, "_row_running - 1 AS position", "_row_total AS group_size"
    )
