"""Salted joins and group aggregations for skewed keys.

Each row gets a salt derived from ``spread_by`` and is joined on key and salt. Rows on the other side are replicated
only for the salts that their key uses, so rare keys add no overhead. The input is read twice and should be persisted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.draws import choice
from arrears.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 4


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.withColumn("salt", F.expr(choice(str(num_salts), 0, spread_by)))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[str], spread_by: str
) -> DataFrame:
    """Compute ``aggregates`` per group and join them back to every row."""
    salted_df = with_salt(df, spread_by)
    agg_df = salted_df.groupBy(*keys).agg(
        *map(F.expr, aggregates), F.collect_set("salt").alias("salt")
    )
    return salted_df.join(
        agg_df.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``df`` to a lookup table that has at most one row per join key."""
    salted_df = with_salt(df, spread_by)
    key_salts_df = salted_df.groupBy(*keys).agg(F.collect_set("salt").alias("salt"))
    replicated_df = lookup_df.join(key_salts_df, list(keys)).withColumn(
        "salt", F.explode("salt")
    )
    return salted_df.join(replicated_df, [*keys, "salt"], "left").drop("salt")
