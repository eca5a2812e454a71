"""K-nearest neighbors classification by unweighted majority vote."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.sql import array
from arrears.models.tuning import Candidate, Folds, Search
from arrears.operators.metrics import confusion_counts
from arrears.operators.neighbors import nearest_neighbors

VOTERS = 10

# Tiles are shared across folds. With fewer features, more rows fit in a tile, so fewer other tiles must be searched.
_TILE_VALUES = 6_000_000
_FEWEST_VALUES_PER_ROW = 12


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier that keeps its (id, label, vector) training rows as a distributed DataFrame.

    Distances within the relative ``tolerance`` are treated as ties and resolved in favor of the smaller id.
    """

    kind: ClassVar[str] = "knn"
    voters: DataFrame
    k: int = VOTERS
    tolerance: float = 0.0

    def score(self, rows: DataFrame) -> DataFrame:
        keep_cols = [name for name in rows.columns if name != "vector"]
        votes = nearest_neighbors(
            rows, self.voters, self.k, tolerance=self.tolerance
        ).groupBy("query_no", *keep_cols)
        return votes.agg(F.avg("neighbor_label").alias("score")).drop("query_no")

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.voters


def search_neighbors(
    folds: Folds, candidates: Sequence[Candidate], metric: str = "f1"
) -> Search:
    """Cross-validate every ``k``. A single join at the largest k covers all folds and all smaller values of k."""
    k_values = [candidate["k"] for candidate in candidates]
    queries = folds.held_out().selectExpr("array(set_no) AS subsets", "label", "vector")
    tile_rows = _TILE_VALUES // max(len(folds.features), _FEWEST_VALUES_PER_ROW)
    train_df = folds.members(range(folds.count))
    neighbors = nearest_neighbors(
        queries, train_df, max(k_values), tile_rows=tile_rows, tolerance=folds.tolerance
    )
    # Each query's rows are co-located, so partial aggregation combines them before the shuffle.
    majority_votes = neighbors.groupBy(
        "query_no", F.col("subset_no").alias("set_no"), "label"
    ).agg(
        F.expr(
            array(
                f"int(sum(IF(rank_no <= {k}, 2 * neighbor_label - 1, 0)) > 0)"
                for k in k_values
            )
        ).alias("by_k")
    )
    predictions = majority_votes.selectExpr(
        "set_no", "label", "posexplode(by_k) AS (candidate_no, prediction)"
    )
    counts = confusion_counts(predictions, ["candidate_no", "set_no"])
    return Search.from_counts(counts, candidates, folds.count, metric)


def tune_neighbors(
    folds: Folds, candidates: Sequence[Candidate], metric: str = "f1"
) -> tuple[KnnClassifier, Search]:
    """Return a classifier over the full training set with the best ``k``, along with the search results."""
    search = search_neighbors(folds, candidates, metric)
    return (
        KnnClassifier(
            folds.fitting([folds.full_set]).drop("set_no"),
            search.best["k"],
            folds.tolerance,
        ),
        search,
    )
