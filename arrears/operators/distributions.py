"""Quantiles, histograms and kernel density estimates of numeric values in groups of any size.

The input is a table of value counts: non-null key columns, ``value``, and its frequency ``n``. Pre-aggregating
reduces skew, since even a value shared by a third of all rows becomes a single row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import any_of, array, literal, literal_array, zero_below
from arrears.operators.ordering import over, with_ranges
from arrears.operators.rows import Lookup, full_outer_join
from arrears.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5
DENSITY_POINTS = 200
# Truncate the Gaussian kernel at this many bandwidths, where it is 1e-37 of its peak and too small to affect a sum.
_KERNEL_CUTOFF = 13


def count_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct value per group, materializing the result because quantiles need several passes."""
    return materialize(values_df.groupBy(*keys, "value").agg(F.count("*").alias("n")))


def values_at(
    counts: DataFrame, keys: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """Return each group's ``size`` and an array ``found`` of its values at the given positions in sorted order.

    Positions are zero-based SQL expressions over ``size``. Row counts per value range identify the ranges that
    contain the positions, so only those few ranges are shuffled and sorted. Groups are features or (feature, label)
    pairs, and at most one row per group and position is broadcast.
    """
    ranged_df = with_ranges(counts, "value")
    range_keys = [*keys, "range_no"]
    target_ranges_df = (
        ranged_df.groupBy(*range_keys)
        .agg(F.sum("n").alias("held"))
        .selectExpr(
            "*",
            f"sum(held) {over(keys, 'range_no')} - held AS start",
            f"sum(held) {over(keys)} AS size",
        )
        .filter(
            any_of(
                f"({position} >= start AND {position} < start + held)"
                for position in positions
            )
        )
    )
    candidates_df = ranged_df.join(F.broadcast(target_ranges_df), range_keys)
    candidates_df = candidates_df.selectExpr(
        "*", f"start + sum(n) {over(range_keys, 'value')} AS passed"
    )
    values_expr = array(
        f"min(IF(passed > {position}, value, NULL))" for position in positions
    )
    return candidates_df.groupBy(*keys, "size").agg(F.expr(values_expr).alias("found"))


def quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and exact q1, median and q3, linearly interpolated between adjacent values."""
    positions = [f"{literal(q)} * (size - 1)" for q in QUARTILES.values()]
    bounds_df = values_at(
        counts,
        keys,
        [f"{round_fn}({pos})" for pos in positions for round_fn in ("floor", "ceil")],
    )
    quartile_exprs = (
        f"found[{2 * i}] + ({pos} - floor({pos})) * (found[{2 * i + 1}] - found[{2 * i}]) AS {name}"
        for i, (name, pos) in enumerate(zip(QUARTILES, positions))
    )
    return bounds_df.selectExpr(*keys, "size", *quartile_exprs)


def describe(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each group."""
    summary_df = _aggregate_with_quartiles(
        counts,
        keys,
        "median + sum(n * (value - median)) / sum(n) AS mean",
        f"{_stddev_expr('median')} AS std",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    return summary_df.selectExpr(
        *keys, "size AS n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def box_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return box plot statistics per group: exact quartiles, and whiskers at the furthest values within 1.5 IQR."""
    max_whisker_length = f"{literal(WHISKER_IQR_FACTOR)} * (q3 - q1)"
    stats_df = _aggregate_with_quartiles(
        counts,
        keys,
        f"least(q1, min(IF(value >= q1 - {max_whisker_length}, value, NULL))) AS whisker_low",
        f"greatest(q3, max(IF(value <= q3 + {max_whisker_length}, value, NULL))) AS whisker_high",
    )
    return stats_df.selectExpr(
        *keys, "size AS n", "whisker_low", *QUARTILES, "whisker_high"
    )


def approx_quartiles(
    values_df: DataFrame, keys: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate the quartiles of unaggregated values in one pass with mergeable sketches; n, min and max are exact."""
    percentile_expr = f"percentile_approx(value, {literal_array(QUARTILES.values())}, {math.ceil(4 / rank_error)})"
    return (
        values_df.groupBy(*keys)
        .agg(
            F.expr("count(value) AS n"),
            F.expr("min(value) AS min_value"),
            F.expr(f"{percentile_expr} AS found"),
            F.expr("max(value) AS max_value"),
        )
        .selectExpr(
            *keys,
            "n",
            "min_value",
            *(f"found[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
            "max_value",
        )
    )


def value_axes(counts: DataFrame, keys: Sequence[str], bins_expr: str) -> Lookup:
    """Return each group's chart axis: its bounds ``lo`` and ``hi`` and its number of ``bins``.

    ``bins_expr`` is a SQL expression over the keys. A group with one distinct value is padded by 0.5 on each side.
    """
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    axes_df = counts.groupBy(*keys).agg(
        F.expr(f"min(value) - {padding} AS lo"), F.expr(f"max(value) + {padding} AS hi")
    )
    return Lookup.of(axes_df.selectExpr("*", f"{bins_expr} AS bins"), keys)


def histogram(counts: DataFrame, axes: Lookup, by_label: bool = False) -> DataFrame:
    """Count values in the equal-width bins from ``value_axes``, including empty bins. The last bin is right-inclusive.

    With ``by_label``, labels 0 and 1 are counted separately using the same bins.
    """
    series_keys = [*axes.keys, "label"] if by_label else axes.keys
    bin_counts_df = (
        axes.attach_to(counts, spread_by="value")
        .withColumn(
            "bin_no",
            F.expr(
                "int(least(1 + floor(try_divide((value - lo) * bins, hi - lo)), bins))"
            ),
        )
        .groupBy(*series_keys, "bin_no")
        .agg(F.sum("n").alias("n"))
    )
    series_df = (
        axes.rows.selectExpr("*", "explode(array(0, 1)) AS label")
        if by_label
        else axes.rows
    )
    all_bins_df = series_df.selectExpr(
        "*", "explode(sequence(1, bins)) AS bin_no"
    ).selectExpr(
        *series_keys,
        "bin_no",
        "lo + (bin_no - 1) * (hi - lo) / bins AS bin_left",
        "lo + bin_no * (hi - lo) / bins AS bin_right",
        "0L AS n",
    )
    return full_outer_join([all_bins_df, bin_counts_df], [*series_keys, "bin_no"])


def density(
    counts: DataFrame,
    axes: Lookup,
    by_label: bool = False,
    n_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute Gaussian KDE curves along ``value_axes`` with Scott's bandwidth, scaled to overlay the histogram.

    Series with fewer than two distinct values are omitted. Each value is exploded only to the grid points
    within the kernel cutoff, and the sums are aggregated map-side before the shuffle.
    """
    series_keys = [*axes.keys, "label"] if by_label else axes.keys
    kde_params = Lookup.of(
        _compute_bandwidths(counts, series_keys).join(axes.rows, axes.keys), series_keys
    )
    x = f"lo + point * (hi - lo) / {n_points - 1}"

    def grid_index_expr(n_bandwidths: int) -> str:
        position = (
            f"(value + {n_bandwidths} * bandwidth - lo) / (hi - lo) * {n_points - 1}"
        )
        return f"int(greatest(0, least(rint({position}), {n_points - 1})))"

    kernel_sums_df = (
        kde_params.attach_to(counts, spread_by="value")
        .selectExpr(
            "*",
            f"explode(sequence({grid_index_expr(-_KERNEL_CUTOFF)}, {grid_index_expr(_KERNEL_CUTOFF)})) AS point",
        )
        .selectExpr(*series_keys, "point", "n", f"({x} - value) / bandwidth AS z")
        .groupBy(*series_keys, "point")
        .agg(F.expr("sum(n * exp(-0.5D * z * z)) AS mass"))
    )
    height = "coalesce(mass, 0D) * (hi - lo) / bins / (bandwidth * sqrt(2 * pi()))"
    grid_df = kde_params.rows.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point"
    )
    return full_outer_join(
        [grid_df, kernel_sums_df], [*series_keys, "point"]
    ).selectExpr(
        *series_keys,
        "point + 1 AS point_no",
        f"{x} AS x",
        f"{zero_below(height, 1e-9)} AS height",
    )


def _stddev_expr(center: str) -> str:
    """Build the sample standard deviation aggregate. A ``center`` near the mean keeps it numerically stable."""
    sum_of_squares = f"sum(n * pow(value - {center}, 2)) - pow(sum(n * (value - {center})), 2) / sum(n)"
    return f"sqrt(try_divide(greatest({sum_of_squares}, 0), sum(n) - 1))"


def _compute_bandwidths(counts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    means_df = counts.groupBy(*series_keys).agg(
        F.expr("sum(n * value) / sum(n) AS mean")
    )
    return (
        Lookup.of(means_df, series_keys)
        .attach_to(counts, spread_by="value")
        .groupBy(*series_keys)
        .agg(
            F.expr(f"{_stddev_expr('mean')} * pow(sum(n), -0.2D) AS bandwidth"),
            F.expr("min(value) < max(value) AS varies"),
        )
        .filter("varies AND bandwidth > 0")
        .drop("varies")
    )


def _aggregate_with_quartiles(
    counts: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Broadcast join each group's quartiles onto its value counts, then aggregate with ``agg_exprs``."""
    quartiles_df = F.broadcast(quartiles(counts, keys))
    return (
        counts.join(quartiles_df, list(keys))
        .groupBy(*quartiles_df.columns)
        .agg(*map(F.expr, agg_exprs))
    )
