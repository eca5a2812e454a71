"""CLI for Parquet-to-Parquet corpus jobs: ``python -m arrears.llm JOB --input PATH --output PATH [options]``."""

import argparse
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm import line_dedup, simhash
from arrears.llm.decontamination import drop_contaminated, flag_contaminated
from arrears.llm.language_model import ORDER, score_documents
from arrears.llm.licenses import scan_licenses
from arrears.llm.personal_data import find_pii, mask_pii
from arrears.llm.qgram_filter import MatchRule
from arrears.llm.quality import assess_quality, filter_by_quality
from arrears.llm.secret_scan import find_secrets, redact_secrets
from arrears.llm.tokenization import Tokenizer
from arrears.llm.url_lists import apply_url_lists
from arrears.session import build_session

Options = argparse.Namespace
Job = Callable[[DataFrame, Options], DataFrame]

_OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"required": True, "help": "the Parquet table to read"},
    "output": {
        "required": True,
        "help": "the Parquet table to write; it must not exist yet",
    },
    "report": {
        "action": "store_true",
        "help": "write what was found in each row instead of acting on it",
    },
    "shingle-words": {"type": int, "default": simhash.SHINGLE_WORDS},
    "radius": {
        "type": int,
        "default": simhash.HAMMING_RADIUS,
        "help": "the most bits in which linked fingerprints differ",
    },
    "paragraphs": {
        "action": "store_true",
        "help": "compare paragraphs instead of lines",
    },
    "min-chars": {
        "type": int,
        "default": line_dedup.MIN_CHARS,
        "help": "shorter units always stay",
    },
    "benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "error-rate": {
        "type": float,
        "default": MatchRule.error_rate,
        "help": "the edits allowed per character",
    },
    "lists": {
        "required": True,
        "help": "a Parquet table of dated changes to block and allow lists",
    },
    "learn-from": {
        "default": "true",
        "metavar": "CONDITION",
        "help": "in SQL, the rows that the model learns from",
    },
    "order": {"type": int, "default": ORDER, "help": "the length of the n-grams"},
    "ranks": {
        "help": "the tokenizer's rank file; by default the one in $TOKENIZER_DIR"
    },
}


def _filter_quality(docs: DataFrame, options: Options) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return assess_quality(docs) if options.report else filter_by_quality(docs)


def _drop_near_duplicates(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    operator = (
        simhash.near_duplicate_groups
        if options.report
        else simhash.drop_near_duplicates
    )
    return operator(docs, options.shingle_words, options.radius)


def _deduplicate_lines(docs: DataFrame, options: Options) -> DataFrame:
    """Cut out the lines and passages that occur earlier in the corpus."""
    separator = line_dedup.PARAGRAPHS if options.paragraphs else line_dedup.LINES
    return line_dedup.deduplicate_text_segments(
        docs, separator, min_chars=options.min_chars
    )


def _decontaminate(docs: DataFrame, options: Options) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    operator = flag_contaminated if options.report else drop_contaminated
    return operator(
        docs,
        docs.sparkSession.read.parquet(options.benchmark),
        MatchRule(error_rate=options.error_rate),
    )


def _redact_secrets(docs: DataFrame, options: Options) -> DataFrame:
    """Replace credentials by a placeholder."""
    return find_secrets(docs) if options.report else redact_secrets(docs)


def _mask_pii(docs: DataFrame, options: Options) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return find_pii(docs) if options.report else mask_pii(docs)


def _detect_licenses(docs: DataFrame, options: Options) -> DataFrame:
    """Add the licenses that each document names."""
    return scan_licenses(docs)


def _filter_blocked_urls(captures: DataFrame, options: Options) -> DataFrame:
    """Drop the captures (url, fetched_at) that were blocked when they were fetched."""
    flagged = apply_url_lists(
        captures, captures.sparkSession.read.parquet(options.lists)
    )
    return flagged if options.report else flagged.filter("NOT blocked")


def _score(docs: DataFrame, options: Options) -> DataFrame:
    """Score each document with an n-gram model of the corpus."""
    return score_documents(docs, F.expr(options.learn_from), options.order)


def _tokenize(docs: DataFrame, options: Options) -> DataFrame:
    """Add each document's byte-level BPE ids."""
    return Tokenizer.load(docs.sparkSession, options.ranks).encode(docs)


_JOBS: dict[str, tuple[Job, list[str]]] = {
    "quality": (_filter_quality, ["report"]),
    "near-duplicates": (_drop_near_duplicates, ["report", "shingle-words", "radius"]),
    "repeated-lines": (_deduplicate_lines, ["paragraphs", "min-chars"]),
    "decontaminate": (_decontaminate, ["report", "benchmark", "error-rate"]),
    "secrets": (_redact_secrets, ["report"]),
    "personal-data": (_mask_pii, ["report"]),
    "licenses": (_detect_licenses, []),
    "urls": (_filter_blocked_urls, ["report", "lists"]),
    "score": (_score, ["learn-from", "order"]),
    "tokenize": (_tokenize, ["ranks"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="arrears.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, option_names) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for option in ("input", "output", *option_names):
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    options = parser.parse_args(argv)
    options.job(build_session().read.parquet(options.input), options).write.parquet(
        options.output
    )
