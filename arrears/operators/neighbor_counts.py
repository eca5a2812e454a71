"""Exact k-th neighbour radii over a whole table, and the number of rows within each radius along each feature.

Each feature is range-partitioned, and the plane of each feature pair is partitioned into tiles. If all of a row's
neighbours lie in its own range or tile, its radius is computed locally; only rows near a boundary need other
partitions. Each radius is then sent as a probe (a range-count query) to the one or two ranges that contain its
endpoints. The ranges in between are counted from their known sizes.

Processing all feature pairs at once would take hundreds of times the table's storage, so they are processed in
batches and each batch's intermediate data is released afterwards.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix
from arrears.functions.draws import normal_noise, uniform
from arrears.functions.estimators import (
    Boxes,
    kth_neighbor_distance,
    knn_distances,
    find_radius_bounds,
)
from arrears.functions.special import digamma
from arrears.functions.sql import literal
from arrears.operators.parcels import (
    ROUTING_KEYS,
    PACKET_SCHEMA,
    RoutedRecords,
    address,
    apply_per_key,
    cogroup_packets,
    pack,
    unpack,
)
from arrears.session import default_settings, share
from arrears.sources.workspace import cached, materialize

# Number of sampled rows per range or tile. Results do not depend on where the boundaries fall.
_SAMPLE_ROWS_PER_PIECE = 16
# Boundaries are broadcast, so cap the partitions per feature. Beyond the cap, each partition holds more rows.
_MAX_PIECES = 2**16
# Each row takes about 200 bytes of disk for every feature pair in the current batch.
_POINTS_AT_ONCE = 10_000_000
_FEWEST_PLANES_AT_ONCE = 5
_FREE_SHUFFLES_AT_ONCE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_POINT = np.dtype((complex, 2))
_PROBE = np.dtype([("other", np.int32), ("x", complex), ("radius", complex)])
_SUM = np.dtype([("feature", np.int32), ("other", np.int32), ("total", float)])
_RIM = np.dtype(
    [("other", np.int32), ("level", float), ("x", complex), ("is_open", bool)]
)


@dataclass(frozen=True)
class FeatureRanges:
    """Per-feature scale factors and range boundaries for the scaled, jittered values.

    Probe packets use the feature index as their topic. Packets bound for another stage use the bitwise complement of
    their topic, which is negative, so that one task can emit both kinds.
    """

    scales: np.ndarray
    cuts: Broadcast[np.ndarray]

    def probes(
        self, feature: int, other: int, x: np.ndarray, radius: np.ndarray
    ) -> RoutedRecords:
        """Build and route probes along ``feature`` for radii computed jointly with the ``other`` column."""
        probes = np.rec.fromarrays([np.full(len(x), other), x, radius], dtype=_PROBE)[
            radius != 0
        ]
        first, last = find_radius_bounds(
            self.cuts.value[feature], probes.x, probes.radius
        )
        return (
            feature,
            np.append(first, last[last > first]),
            np.append(probes, probes[last > first]),
        )


class NeighborCounts:
    """Computes neighbour counts for a DataFrame of (key, vector, levels).

    ``key`` holds random bits, ``vector`` the continuous features and ``levels`` the discrete ones. Features are
    indexed consecutively, with the continuous ones first.
    """

    def __init__(
        self,
        keyed_df: DataFrame,
        rows: int,
        scales: np.ndarray,
        k: int,
        rows_per_range: int,
    ):
        num_ranges = min(math.ceil(rows / rows_per_range), _MAX_PIECES)
        sample_df = keyed_df.filter(
            f"{uniform(0, 'key')} < {literal(_SAMPLE_ROWS_PER_PIECE * (num_ranges + 2) / rows)}"
        )
        self._keyed = keyed_df
        self._k = k
        self._sample = _scale_and_jitter(sample_df.drop("levels").toArrow(), scales)
        bounds = np.sort(self._sample)[
            :, _SAMPLE_ROWS_PER_PIECE::_SAMPLE_ROWS_PER_PIECE
        ]
        self._rows = rows
        self._lines = FeatureRanges(scales, share(keyed_df.sparkSession, bounds))

    def digamma_sums(
        self, discrete: int, pairs: Sequence[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the sum of digamma(n) over all rows, keyed by (feature, other).

        Here n is the number of rows strictly within the row's radius along ``feature``. ``other`` is either one of the
        ``discrete`` columns, with radii computed among rows of the same level, or the second feature of one of the
        ``pairs``, with radii computed in the pair's plane.
        """
        feature_ranges = self._lines
        record_dtype = np.dtype([("x", complex), ("levels", float, (discrete,))])

        def route_by_range(
            values: np.ndarray, levels: np.ndarray
        ) -> Iterator[RoutedRecords]:
            for feature, x in enumerate(values):
                records = np.empty(len(x), record_dtype)
                records["x"], records["levels"] = x, levels
                yield feature, feature_ranges.cuts.value[feature].searchsorted(
                    x
                ), records

        with default_settings(self._keyed.sparkSession, _FREE_SHUFFLES_AT_ONCE):
            local_sums_df, probes_df, ranges_df = _level_radii(
                self._parcels(route_by_range), record_dtype, feature_ranges, self._k
            )
            partial_sums = (
                local_sums_df.collect()
                + _digamma_sums(probes_df, ranges_df, feature_ranges).collect()
            )
            for pair_batch in batched(
                pairs, max(_POINTS_AT_ONCE // self._rows, _FEWEST_PLANES_AT_ONCE)
            ):
                partial_sums += self._plane_sums(pair_batch, ranges_df)
        sums = defaultdict(float)
        for feature, other, total in partial_sums:
            sums[feature, other] += total
        return dict(sums)

    def _plane_sums(
        self, pairs: Sequence[tuple[int, int]], ranges_df: DataFrame
    ) -> list[Row]:
        tilings = [
            Boxes.fit(self._sample[list(pair)].T, _SAMPLE_ROWS_PER_PIECE)
            for pair in pairs
        ]
        tiles = share(self._keyed.sparkSession, tilings)

        def route_by_tile(
            values: np.ndarray, levels: np.ndarray
        ) -> Iterator[RoutedRecords]:
            for pair_idx, pair in enumerate(pairs):
                yield pair_idx, tiles.value[pair_idx].locate(
                    values[list(pair)].T
                ), values[list(pair)].T

        with _plane_radii(
            self._parcels(route_by_tile), pairs, tiles, self._lines, self._k
        ) as probes_df:
            return _digamma_sums(probes_df, ranges_df, self._lines).collect()

    def _parcels(
        self, route_fn: Callable[[np.ndarray, np.ndarray], Iterable[RoutedRecords]]
    ) -> DataFrame:
        scales = self._lines.scales

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from pack(
                    route_fn(
                        _scale_and_jitter(batch, scales), to_matrix(batch["levels"])
                    )
                ).to_batches()

        return self._keyed.mapInArrow(pack_batches, PACKET_SCHEMA)


def _scale_and_jitter(
    rows: pa.RecordBatch | pa.Table, scales: np.ndarray
) -> np.ndarray:
    """Return a (features, rows) complex array with scaled values as the real part and jitter as the imaginary part."""
    noise = normal_noise(rows["key"].to_numpy().view(np.uint64), len(scales))
    return (to_matrix(rows["vector"]) * scales).T + 1j * noise


def _level_radii(
    values: DataFrame, record_dtype: np.dtype, lines: FeatureRanges, k: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute k-th neighbour radii within each level of every discrete column.

    Returns the digamma sums for radii contained in their own range, probes for the other radii, and the sorted ranges.

    A row with k same-level rows on each side within its range gets its radius locally. The outermost 2k values at
    each end of a level are the range's boundary records: the outer k are unresolved (``is_open``) and the rest are
    their candidate neighbours. All boundary records of a level are shuffled to one task.
    """
    num_features = len(lines.scales)

    def process_range(packets: pa.Table) -> Iterator[RoutedRecords]:
        (feature, range_no), records = address(packets), unpack(packets, record_dtype)
        order = records["x"].argsort()
        sorted_x = records["x"][order]
        yield num_features + feature, np.full(len(sorted_x), range_no), sorted_x
        for other, column in enumerate(records["levels"].T, start=num_features):
            level_order = column[order].argsort(kind="stable")
            x = sorted_x[level_order]
            levels = column[order][level_order]
            idx = np.arange(len(sorted_x))
            edge_offset = np.minimum(
                idx - levels.searchsorted(levels),
                levels.searchsorted(levels, "right") - 1 - idx,
            )
            interior = x[edge_offset >= k]
            radius = kth_neighbor_distance(x, levels, k)[edge_offset >= k]
            is_local = (
                (interior - sorted_x[0] >= radius)
                & (sorted_x[-1] - interior >= radius)
                & (radius != 0)
            )
            start, stop = find_radius_bounds(
                sorted_x, interior[is_local], radius[is_local]
            )
            yield 2 * num_features, np.array([range_no]), np.array(
                [(feature, other, digamma(stop - start).sum())], _SUM
            )
            yield lines.probes(feature, other, interior[~is_local], radius[~is_local])
            boundary = np.rec.fromarrays(
                [np.full(len(x), other), levels, x, edge_offset < k], dtype=_RIM
            )[edge_offset < 2 * k]
            yield ~feature, (other + boundary.level) % (
                lines.cuts.value.shape[1] + 1
            ), boundary

    def resolve_boundaries(packets: pa.Table) -> Iterator[RoutedRecords]:
        records = unpack(packets, _RIM)
        records = records[np.lexsort((records["x"], records["level"]))]
        for other in np.unique(records["other"]):
            group = records[records["other"] == other]
            radius = kth_neighbor_distance(group["x"], group["level"], k)
            yield lines.probes(
                ~address(packets)[0],
                other,
                group["x"][group["is_open"]],
                radius[group["is_open"]],
            )

    def unpack_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in (unpack(batch, _SUM) for batch in batches):
            yield pa.record_batch({name: sums[name].copy() for name in _SUM.names})

    packets_df = materialize(
        apply_per_key(values, lambda packets: pack(process_range(packets)))
    )
    boundary_probes_df = apply_per_key(
        packets_df.filter("topic < 0"),
        lambda packets: pack(resolve_boundaries(packets)),
    )
    ranges_df = packets_df.withColumn("topic", F.col("topic") - num_features).filter(
        f"topic BETWEEN 0 AND {num_features - 1}"
    )
    local_sums_df = packets_df.filter(f"topic = {2 * num_features}").mapInArrow(
        unpack_sums, "feature int, other int, total double"
    )
    probes_df = packets_df.filter(f"topic BETWEEN 0 AND {num_features - 1}").union(
        boundary_probes_df
    )
    return local_sums_df.groupBy("feature", "other").sum("total"), probes_df, ranges_df


@contextmanager
def _plane_radii(
    points_df: DataFrame,
    pairs: Sequence[tuple[int, int]],
    tiles: Broadcast[list[Boxes]],
    lines: FeatureRanges,
    k: int,
) -> Iterator[DataFrame]:
    """Yield the probes for both features of each pair, keeping intermediate data cached until the context exits.

    Each row's distance to itself is included, so its radius is the (k + 1)-th smallest distance.
    """
    result_dtype = np.dtype([("point", complex, 2), ("distances", complex, k + 1)])

    def build_probes(
        pair_idx: int, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[RoutedRecords]:
        for feature, other, x in zip(pairs[pair_idx], pairs[pair_idx][::-1], points.T):
            yield lines.probes(feature, other, x, radius)

    def search_local_tile(packets: pa.Table) -> Iterator[RoutedRecords]:
        pair_idx = address(packets)[0]
        points = unpack(packets, _POINT)
        radius = knn_distances(points, np.full(len(points), np.inf), points, k + 1)[
            :, k
        ]
        row_idx, tile_ids = tiles.value[pair_idx].within(points, radius)
        is_pending = np.bincount(row_idx) > 1
        yield from build_probes(pair_idx, points[~is_pending], radius[~is_pending])
        yield ~pair_idx, tile_ids[is_pending[row_idx]], np.column_stack(
            [points, radius]
        )[row_idx[is_pending[row_idx]]]

    def search_nearby_tile(
        query_packets: pa.Table, point_packets: pa.Table
    ) -> Iterator[RoutedRecords]:
        if len(query_packets) and len(point_packets):
            pair_idx = address(query_packets)[0]
            queries = unpack(query_packets, np.dtype((complex, 3)))
            results = np.empty(len(queries), result_dtype)
            results["point"] = queries[:, :2]
            results["distances"] = knn_distances(
                queries[:, :2], queries[:, 2], unpack(point_packets, _POINT), k + 1
            )
            yield pair_idx, tiles.value[pair_idx].locate(queries[:, :2]), results

    def merge_results(packets: pa.Table) -> Iterator[RoutedRecords]:
        results = unpack(packets, result_dtype)
        _, first_idx, row_idx = np.unique(
            results["point"][:, 0], return_index=True, return_inverse=True
        )
        row_idx = row_idx.repeat(k + 1)
        distances = results["distances"].ravel()
        order = np.lexsort((distances, row_idx))
        radius = distances[order][
            row_idx[order].searchsorted(np.arange(len(first_idx))) + k
        ]
        return build_probes(address(packets)[0], results["point"][first_idx], radius)

    with cached(
        apply_per_key(points_df, lambda packets: pack(search_local_tile(packets)))
    ) as packets_df:
        # Populate the cache first: two branches read the packets concurrently and would each compute them.
        packets_df.count()
        queries_df = packets_df.filter("topic < 0").withColumn(
            "topic", F.bitwise_not("topic")
        )
        results_df = cogroup_packets(
            queries_df,
            points_df,
            lambda queries, points: pack(search_nearby_tile(queries, points)),
        )
        yield packets_df.filter("topic >= 0").union(
            apply_per_key(results_df, lambda packets: pack(merge_results(packets)))
        )


def _digamma_sums(
    probes_df: DataFrame, ranges_df: DataFrame, lines: FeatureRanges
) -> DataFrame:
    """Count the rows within each probe's radius and sum the digammas of the counts by (feature, other).

    A probe contained in one range is counted there. Otherwise, the two ranges that contain its endpoints each report
    one global rank, and the count is their difference.
    """
    sizes = np.zeros((len(lines.scales), lines.cuts.value.shape[1] + 1), np.int64)
    feature, range_no, size = (
        ranges_df.selectExpr(*ROUTING_KEYS, "length(records) DIV 16").toArrow().columns
    )
    sizes[feature, range_no] = size
    offsets = share(probes_df.sparkSession, sizes.cumsum(axis=1) - sizes)

    def count_in_range(probe_packets: pa.Table, range_packets: pa.Table) -> pa.Table:
        (feature, range_no), probes = address(
            probe_packets if len(probe_packets) else range_packets
        ), unpack(probe_packets, _PROBE)
        first, last = find_radius_bounds(
            lines.cuts.value[feature], probes["x"], probes["radius"]
        )
        start, stop = find_radius_bounds(
            unpack(range_packets, np.dtype(complex)), probes["x"], probes["radius"]
        )
        offset = offsets.value[feature, range_no]
        is_local = first == last
        signed_ranks = np.where(last == range_no, offset + stop, -offset - start)[
            ~is_local
        ]
        others = np.unique(probes["other"][is_local])
        spanning = probes[~is_local]
        sums = np.bincount(
            probes["other"][is_local], digamma((stop - start)[is_local])
        )[others]
        return pa.table(
            {
                "feature": np.full(len(others) + len(spanning), feature, np.int32),
                "other": np.append(others, spanning["other"]),
                "value": np.pad(spanning["x"].real, (len(others), 0)),
                "noise": np.pad(spanning["x"].imag, (len(others), 0)),
                "n": np.pad(signed_ranks, (len(others), 0)),
                "settled": np.append(sums, np.zeros(len(spanning))),
            }
        )

    @F.arrow_udf("double")
    def digamma_udf(counts: pa.Array) -> pa.Array:
        return pa.array(
            digamma(counts.to_numpy().clip(min=1)) * (counts.to_numpy() > 0)
        )

    return (
        cogroup_packets(
            probes_df,
            ranges_df,
            count_in_range,
            "feature int, other int, value double, noise double, n bigint, settled double",
        )
        .groupBy("feature", "other", "value", "noise")
        .agg(F.sum("n").alias("n"), F.sum("settled").alias("settled"))
        .groupBy("feature", "other")
        .agg(F.sum(F.col("settled") + digamma_udf("n")).alias("digamma_sum"))
    )
