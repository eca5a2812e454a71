"""Queries that apply each corpus operator to a data directory's ``documents`` table, returning one row per document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.sql import literal_array
from arrears.llm import personal_data, secret_scan
from arrears.llm.decontamination import flag_contaminated
from arrears.llm.language_model import score_documents
from arrears.llm.licenses import scan_licenses
from arrears.llm.line_dedup import deduplicate_text_segments
from arrears.llm.quality import assess_quality
from arrears.llm.simhash import near_duplicate_groups
from arrears.llm.tokenization import Tokenizer
from arrears.sources.tables import read_table


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's email addresses, IP addresses, card numbers and phone numbers, and list all PII spans."""
    pii_df = personal_data.find_pii(_read_documents(spark, data_dir))
    return pii_df.selectExpr(
        "doc_id", *_summarize_spans("personal_data", personal_data.PATTERN_KINDS)
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pattern-matched and structurally confirmed secrets, and list their spans."""
    n_confirmed_expr = (
        "bigint(size(filter(secrets, span -> span.confirmed))) AS n_confirmed"
    )
    secrets_df = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return secrets_df.selectExpr(
        "doc_id",
        *_summarize_spans("secrets", secret_scan.PATTERN_KINDS),
        n_confirmed_expr,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out 10% of the documents."""
    scores_df = score_documents(
        _read_documents(spark, data_dir),
        learn=F.expr("crc32(string(doc_id)) % 10 != 0"),
    )
    return scores_df.withColumn("learn", ~F.col("learn")).withColumnRenamed(
        "learn", "held_out"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    round_trip_df = Tokenizer.load(spark).round_trip(_read_documents(spark, data_dir))
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return assess_quality(_read_documents(spark, data_dir)).drop("text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document and the positions of the base phrases, which are always reported."""
    base_detections = "filter(detections, found -> found.binding)"
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        f"bigint(size({base_detections})) AS n_base",
        f"array_min({base_detections}.start) AS first_word",
        f"array_max({base_detections}.start) AS last_word",
        f"array_join(sort_array(array_distinct({base_detections}.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "license_score AS score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, where and how closely each document matches items in the ``benchmark`` table."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus from each document, and report their original offsets."""
    return deduplicate_text_segments(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(removed)) AS n_removed",
        "aggregate(removed, 0L, (chars, span) -> chars + span.end - span.start) AS removed_chars",
        "removed",
        "text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _summarize_spans(spans_col: str, pattern_kinds: Sequence[str]) -> list[str]:
    """Build expressions for the span count per pattern kind, a digest of those spans, and all spans as kind:start:end."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans = f"filter({spans_col}, span -> array_contains({literal_array(pattern_kinds)}, span.kind))"
    counts = [
        f"bigint(size(filter({spans_col}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in pattern_kinds
    ]
    return [
        *counts,
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans(spans_col)} AS spans",
    ]
