"""Brute-force DuckDB reference SQL for the exact nearest-neighbor queries."""

from arrears.plans.preparation_sql import TEST, TRAIN
from arrears.schema import FEATURES

_FEATURE_DIFFS = [f"(q.{name}::DOUBLE - p.{name}::DOUBLE)" for name in FEATURES]
_SQUARED_DISTANCE = " + ".join(f"{diff} * {diff}" for diff in _FEATURE_DIFFS)


def nearest(
    queries: str,
    candidates: str,
    keys: tuple[str, ...],
    k: int,
    join_condition: str = "true",
) -> str:
    """Build SQL for the ``k`` nearest candidates of each query row, identified by ``keys``.

    ``join_condition`` filters the pairs and can refer to the query row as ``q`` and the candidate as ``p``.
    """
    return f"""
SELECT *, (row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY distance, neighbor_id))::INT AS rank_no
FROM (
    SELECT {", ".join(f"q.{key}" for key in keys)}, p.id AS neighbor_id, p.label AS neighbor_label,
           sqrt({_SQUARED_DISTANCE}) AS distance
    FROM {queries} q JOIN {candidates} p ON {join_condition}
) QUALIFY rank_no <= {k}"""


_MINORITY = f"""(
SELECT * FROM {TRAIN} WHERE label = (SELECT label FROM {TRAIN} GROUP BY label ORDER BY count(*), label DESC LIMIT 1))"""

NEAREST_NEIGHBORS = f"""
SELECT id, rank_no, neighbor_id, neighbor_label, distance FROM ({nearest(TEST, TRAIN, ("id",), 5)})"""

MINORITY_NEIGHBORS = f"""
SELECT id, rank_no, neighbor_id, distance FROM ({nearest(_MINORITY, _MINORITY, ("id",), 5, "q.id != p.id")})"""
