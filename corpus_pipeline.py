"""Convert raw documents to token ids: quality filtering, deduplication, decontamination, redaction and byte-level BPE.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. The first stage drops null and empty texts and the second drops duplicate rows, but
every stage accepts such rows, and empty input produces empty output.
"""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.decontamination import drop_contaminated
from arrears.llm.documents import TEXT_EXPR
from arrears.llm.quality import filter_by_quality
from arrears.llm.secret_scan import redact_secrets
from arrears.llm.simhash import drop_near_duplicates
from arrears.llm.tokenization import Tokenizer
from arrears.session import build_session
from arrears.sources.files import write_json
from arrears.sources.stages import StageTracker
from arrears.sources.tables import read_table, write_table
from arrears.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ``ids``, token count, and a flag for whether the ids decode to the original text."""
    derived_columns = {
        "n_tokens": F.expr("bigint(size(ids))"),
        "round_trips": F.expr(f"decoded = binary({TEXT_EXPR})"),
    }
    return (
        Tokenizer.load(spark)
        .round_trip(docs)
        .withColumns(derived_columns)
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the final stage's output.

    Each stage writes Parquet under ``output`` (by default, a new path in the checkpoint directory) for the next to read.
    ``documents_kept.json`` records the row count after each stage. A restart with the same ``output`` skips completed
    stages, unless their input documents, the benchmark or the tokenizer directory path have changed.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    row_counts = {"input": docs.count()}
    for name, stage_fn in STAGES:
        stage_dir, tracker = f"{output}/{name}", StageTracker(
            docs.select("text").union(benchmark.select("text")), output
        )
        tracker.run(
            name,
            lambda: write_table(stage_fn(spark, docs, sf_dir), stage_dir),
            os.environ.get("TOKENIZER_DIR"),
        )
        docs = spark.read.parquet(stage_dir)
        row_counts[name] = docs.count()
    write_json(spark, f"{output}/documents_kept.json", row_counts)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder to write to, or that of a run to resume",
    )
    args = parser.parse_args(argv)
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
