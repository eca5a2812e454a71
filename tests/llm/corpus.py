"""Small synthetic text corpora and test helpers."""

import random
from collections import Counter

from pyspark.sql import functions as F

from arrears.session import default_settings
from arrears.sources.tables import create_small_df

SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi ne su ta ré vo ñu zi ber dan gel hor".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "İ ΣΑΣ ſ K 😀\u00a0x\u2003y \x00 z\x1c"),
    (6, generate_text(80, 1)),
    (6, generate_text(80, 1)),
    (6, generate_text(70, 2)),
    (None, generate_text(60, 3)),
    (None, generate_text(60, 4)),
    (None, None),
    (-7, generate_text(80, 1).upper()),
    (8, "\n".join(generate_text(50, seed) for seed in range(100, 700))),
    (9, "z" * 60_000 + " 1" * 5_000 + " @"),
    (10, "again and again " * 30),
]


def documents(spark, texts):
    return create_small_df(spark, enumerate(texts), SCHEMA)


def collect_by_doc_id(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def to_multiset(rows):
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def add_conflicting_columns(docs):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """row_key row document salt group copy_no tie_break fingerprint component_id words lines counts found mean
        kept n_words ids decoded secrets personal_data removed digest start first block learn score leaks item_id
        detections present plain matches reach no s d e w h capture at pattern blocked entry""".split()
    return docs.withColumns(
        {name: F.lit("extra") for name in [*column_names, "odd.name"]}
    )


def force_shuffle_joins(spark):
    """Return a context manager that disables automatic broadcast joins, AQE coalescing and local shuffle reads."""
    aqe_settings = (
        "spark.sql.adaptive.coalescePartitions.enabled",
        "spark.sql.adaptive.localShuffleReader.enabled",
    )
    return default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            **dict.fromkeys(aqe_settings, "false"),
        },
    )
