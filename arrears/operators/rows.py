"""General row operations: filtering on parsed values, unpivoting, previews, deduplication and lookup joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import literal, literal_array, quoted, vector
from arrears.session import get_shuffle_partitions
from arrears.sources.workspace import MAX_BROADCAST_BYTES, materialize_with_size

HOT_KEY_SHARE = 0.01
_SALTS_PER_PARTITION = 4


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on columns that are expensive to compute, without triggering predicate pushdown.

    Spark pushes a plain ``where`` below the projection by inlining the column expressions, which parses every
    cell twice and can't reach the file scan anyway. A generator expression is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(1), NULL)) AS _kept"
    ).drop("_kept")


def with_vector(
    df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and assemble the features into an array of doubles named ``vector``."""
    return df.selectExpr(*map(quoted, keep), f"{vector(features)} AS vector")


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features to long format: the ``keep`` columns, ``feature_no`` and ``value`` as a double.

    Features are identified by index, which is cheaper to hash, sort and shuffle than a name.
    """
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({vector(features)}) AS (feature_no, value)"
    )


def unpivot_vectors(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot an existing ``vector`` column to the same format as ``unpivot_features``."""
    # With a plain posexplode, Spark would evaluate every vector a second time just to check that it isn't empty.
    return rows.selectExpr(*keep, "posexplode_outer(vector) AS (feature_no, value)")


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` column with ``feature``, the feature name at that index."""
    name_expr = f"{literal_array(features)}[feature_no] AS feature"
    return df.selectExpr(
        *(
            name_expr if column == "feature_no" else quoted(column)
            for column in df.columns
        )
    )


def preview(df: DataFrame, count: int = 10, key: str = "id") -> DataFrame:
    """Return the first ``count`` rows ordered by ``key``, with their values unchanged."""
    return df.orderBy(key).limit(count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_cols``. Rows are partially aggregated map-side."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def full_outer_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have at most one row per key, using a union and a single aggregation.

    If a column appears in several DataFrames, the maximum value is kept.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in union_df.columns if name not in keys)
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Find up to 100 candidate hot keys in one pass, including every value that occurs in over 1% of the rows."""
    return df.filter(F.col(key).isNotNull()).freqItems([key], HOT_KEY_SHARE).first()[0]


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: str | Column,
    how: str = "inner",
    further_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join two large tables, salting the hot keys. ``lookup_df`` must have one row per key.

    Fact rows with one of the ``hot_keys`` are distributed across all tasks by a hash of ``spread_by``. Only the
    lookup rows for those keys are replicated for each salt.
    """
    is_hot = (
        f"{quoted(key)} IN ({', '.join(map(literal, hot_keys))})"
        if hot_keys
        else "false"
    )
    num_salts = F.expr(
        f"IF({is_hot}, {_SALTS_PER_PARTITION * get_shuffle_partitions(fact_df.sparkSession)}L, 1L)"
    )
    salted_df = fact_df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, *further_keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, unique on ``keys``, for joining to fact tables that may be heavily skewed."""

    rows: DataFrame
    keys: list[str]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        rows, size_bytes = materialize_with_size(df)
        return cls(rows, list(keys), size_bytes)

    def attach_to(self, fact_df: DataFrame, spread_by: str | Column) -> DataFrame:
        """Inner join to ``fact_df``. Broadcast a small lookup; otherwise salt the hot values of the first join key."""
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            return fact_df.join(F.broadcast(self.rows), self.keys)
        key, *further_keys = self.keys
        return skew_join(
            fact_df,
            self.rows,
            key,
            find_hot_keys(fact_df, key),
            spread_by,
            further_keys=further_keys,
        )
