"""Tests for shuffle record serialization and batching in the nearest-neighbor estimators."""

import numpy as np
from pytest import approx

from arrears.operators import neighbor_counts
from arrears.operators.neighbor_information import neighbor_redundancy
from arrears.operators.parcels import pack, unpack
from tests.support import collect_sorted_rows


def test_pack_and_unpack_preserve_record_order_within_each_key():
    records = np.arange(3_000)
    unpacked = unpack(pack([(0, records % 3, records)]), records.dtype)
    assert unpacked.tolist() == [*records[::3], *records[1::3], *records[2::3]]


def test_batching_feature_pairs_does_not_change_redundancy(spark, monkeypatch):
    columns = (
        "sin(id) AS a",
        "round(sin(id) + cos(id * id), 1) AS b",
        "sin(2 * id) AS c",
        "int(2 * sin(id)) AS d",
    )
    df = spark.range(500).selectExpr("id", *columns)
    batch_sizes = []
    original_plane_radii = neighbor_counts._plane_radii

    def spy_plane_radii(points, pairs, *args):
        batch_sizes.append(len(pairs))
        return original_plane_radii(points, pairs, *args)

    expected = [
        value
        for *_, value in collect_sorted_rows(neighbor_redundancy(df, list("abcd"), 3))
    ]
    monkeypatch.setattr(neighbor_counts, "_plane_radii", spy_plane_radii)
    monkeypatch.setattr(neighbor_counts, "_POINTS_AT_ONCE", 1_000)
    monkeypatch.setattr(neighbor_counts, "_FEWEST_PLANES_AT_ONCE", 1)
    assert [
        value
        for *_, value in collect_sorted_rows(neighbor_redundancy(df, list("abcd"), 3))
    ] == approx(expected, abs=1e-12)
    assert batch_sizes == [2, 1]
