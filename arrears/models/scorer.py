"""Scoring and persistence for a classifier and its feature preprocessing.

A saved model is a directory of plain Parquet tables, readable by any tool, and a small ``model.json`` metadata file.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.models.bayes import GaussianBayes
from arrears.models.ensemble import Trees
from arrears.models.knn import VOTERS, KnnClassifier
from arrears.operators.components import Projection
from arrears.operators.metrics import DECISION_THRESHOLD
from arrears.operators.rows import with_vector
from arrears.schema import FEATURES
from arrears.sources.files import read_json, write_json
from arrears.sources.tables import read_table, require_columns, table_path, write_table

Classifier = GaussianBayes | KnnClassifier | Trees

PROJECTION_TABLE = "saved_projection"
CLASSIFIER_TABLES = {
    "bayes": "saved_bayes",
    "knn": "saved_neighbors",
    "tree": "saved_trees",
    "forest": "saved_trees",
    "boosting": "saved_trees",
}
# Floating-point error from a projection perturbs equal distances by far less than this relative tolerance.
PROJECTED_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Preparation:
    """A model's input columns and the optional projection applied to them."""

    inputs: tuple[str, ...] = FEATURES
    projection: Projection | None = None

    @classmethod
    def projecting(cls, projection: Projection) -> "Preparation":
        return cls(projection.features, projection)

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the features passed to the classifier."""
        return self.projection.components if self.projection else self.inputs

    @property
    def tolerance(self) -> float:
        """The relative tolerance for comparing distances between preprocessed vectors."""
        return PROJECTED_TOLERANCE if self.projection else 0.0

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write ``preparation.json`` and the projection, if any, to a dataset or model directory."""
        if self.projection:
            write_table(
                self.projection.to_table(spark), table_path(directory, PROJECTION_TABLE)
            )
        metadata = {
            "inputs": self.inputs,
            "projected_to": self.features if self.projection else None,
        }
        write_json(spark, f"{directory}/preparation.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preparation | None":
        """Load the preparation saved in a directory, or return None if there is none."""
        metadata = read_json(spark, f"{directory}/preparation.json")
        if metadata is None:
            return None
        if metadata["projected_to"] is None:
            return cls(tuple(metadata["inputs"]))
        projection = Projection.from_table(
            read_table(spark, directory, PROJECTION_TABLE)
        )
        return cls.projecting(
            replace(projection, names=tuple(metadata["projected_to"]))
        )

    def feature_types(self, df: DataFrame) -> dict[str, str]:
        """Return the data type of each classifier feature, based on the input schema."""
        dtypes = dict(df.dtypes)
        if self.projection:
            return {
                name: "boolean" if dtypes.get(name) == "boolean" else "double"
                for name in self.features
            }
        return {name: dtypes[name] for name in self.features}

    def vectors(
        self, df: DataFrame, keep: Sequence[str] = ("id", "label")
    ) -> DataFrame:
        """Return the ``keep`` columns and the classifier's features assembled into a ``vector`` column."""
        require_columns(df, self.inputs)
        vector_df = with_vector(df, self.inputs, keep)
        return (
            vector_df.withColumn("vector", self.projection.project(F.col("vector")))
            if self.projection
            else vector_df
        )


@dataclass(frozen=True)
class Scorer:
    classifier: Classifier
    preparation: Preparation = Preparation()

    def score(self, df: DataFrame, keep: Sequence[str] = ("id", "label")) -> DataFrame:
        """Return the ``keep`` columns, ``score`` (the probability of default) and ``prediction`` for each row."""
        scored_df = self.classifier.score(self.preparation.vectors(df, keep))
        return scored_df.withColumn(
            "prediction", F.expr(f"int(score > {DECISION_THRESHOLD}D)")
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model. The final metadata is written last so that an interrupted save cannot be loaded."""
        metadata = {"kind": self.classifier.kind}
        if isinstance(self.classifier, KnnClassifier):
            metadata |= {"k": self.classifier.k, "tolerance": self.classifier.tolerance}
        write_json(spark, f"{directory}/model.json", {"kind": None})
        write_table(
            self.classifier.to_table(spark),
            table_path(directory, CLASSIFIER_TABLES[self.classifier.kind]),
        )
        self.preparation.save(spark, directory)
        write_json(spark, f"{directory}/model.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, kind: str | None = None
    ) -> "Scorer":
        """Load a saved model without refitting.

        A directory without ``model.json`` may hold several models, so ``kind`` is required. In that case, naive
        Bayes uses the saved projection, as do trees that split on anything other than the 42 standard features.
        """
        metadata = read_json(spark, f"{directory}/model.json") or {"kind": kind}
        if metadata["kind"] not in CLASSIFIER_TABLES or kind not in (
            None,
            metadata["kind"],
        ):
            raise ValueError(
                f"{directory} holds no complete {kind or 'described'} model"
            )
        kind = metadata["kind"]
        model_df = read_table(spark, directory, CLASSIFIER_TABLES[kind])
        if kind == "bayes":
            classifier = GaussianBayes.from_table(model_df)
            is_projected = True
        elif kind == "knn":
            settings = metadata.get("k", VOTERS), metadata.get("tolerance", 0.0)
            classifier = KnnClassifier(model_df, *settings)
            is_projected = False
        else:
            classifier = Trees.from_table(model_df, kind)
            is_projected = not set(classifier.features) <= set(FEATURES)

        preparation = Preparation.load(spark, directory)
        if preparation is None and metadata.get("projected", is_projected):
            preparation = Preparation.projecting(
                Projection.from_table(read_table(spark, directory, PROJECTION_TABLE))
            )
        elif preparation is None:
            preparation = Preparation(tuple(metadata.get("inputs", FEATURES)))
        if isinstance(classifier, Trees):
            classifier = classifier.reading(preparation.features)
        return cls(classifier, preparation)
