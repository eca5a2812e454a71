"""License detection with prioritized signatures, using only built-in SQL functions.

Each text is tokenized into lowercase words. A signature is evaluated only if all of its keywords are present, so most
documents skip signature regex matching entirely. Each match is an interval of word positions. When intervals overlap,
the higher priority wins; at equal priority, an interval suppresses those it contains. No shuffle is required.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrears.functions.sql import literal, literal_array
from arrears.llm.documents import TEXT_EXPR, ascii_lower, let
from arrears.llm.license_signatures import SIGNATURES, Signature

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# This character never appears in a word, so it can safely mark the start of a match.
_MATCH_MARKER = "^"
_SIGNATURES_SCHEMA = "array<struct<no int, label string, priority int, binding boolean, keywords array<string>, regex string>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add the ``n_words``, ``detections``, ``licenses`` and ``license_score`` columns.

    Each detection has zero-based ``start`` and exclusive ``end`` word offsets, its signature's index, label, priority
    and ``binding`` flag, and a ``suppressed`` flag. For identical intervals of equal priority, the earlier signature
    wins. ``licenses`` holds the sorted labels of all detections that are binding or not suppressed, and
    ``license_score`` is their highest priority divided by 100. A null or empty text has no words, detections or
    licenses, and scores 0.
    """
    reported = (
        "filter(found, d -> d.label IS NOT NULL AND (d.binding OR NOT d.suppressed))"
    )
    result = f"""named_struct(
        'n_words', bigint(size(words)),
        'detections', found,
        'licenses', sort_array(array_distinct(({reported}).label)),
        'license_score', coalesce(array_max(({reported}).priority), 0) / 100D)"""
    words = f"regexp_extract_all({ascii_lower(TEXT_EXPR)}, {literal(_WORD_PATTERN)}, 0)"
    scan = let(
        "words",
        words,
        let(
            "found",
            let(
                "matches",
                _find_signature_matches(signatures),
                _resolve_overlaps("matches"),
            ),
            result,
        ),
    )
    return docs.drop("n_words", "detections", "licenses", "license_score").selectExpr(
        "*", f"inline(array({scan}))"
    )


def _find_signature_matches(signatures: Sequence[Signature]) -> str:
    """Build SQL that matches ``words`` against the signatures passing the keyword prefilter, sorted by start."""
    rules = [
        {**sig._asdict(), "no": i, "regex": f"(?<![^ ])(?:{sig.regex})(?![^ ])"}
        for i, sig in enumerate(signatures)
    ]
    keywords = literal_array(
        sorted({keyword for sig in signatures for keyword in sig.keywords})
    )
    rules_expr = f"from_json({literal(json.dumps(rules))}, '{_SIGNATURES_SCHEMA}')"
    candidate_rules = f"filter({rules_expr}, s -> forall(s.keywords, keyword -> array_contains(present, keyword)))"
    matched_rules = f"filter({candidate_rules}, s -> regexp_like(plain, s.regex))"
    matches = let(
        "plain",
        "array_join(words, ' ')",
        f"sort_array(flatten(transform({matched_rules}, s -> {_find_match_intervals()})))",
    )
    return let(
        "present",
        f"array_intersect(words, {keywords})",
        f"IF(size(present) = 0, array(), {matches})",
    )


def _find_match_intervals() -> str:
    """Build SQL for the matches of signature ``s`` in ``plain``. Marking first words finds all offsets in one pass."""
    marked = (
        f"split(regexp_replace(plain, s.regex, {literal(_MATCH_MARKER + '$0')}), ' ')"
    )
    starts = f"array_compact(transform({marked}, (word, no) -> IF(startswith(word, '{_MATCH_MARKER}'), bigint(no), NULL)))"
    detection = """named_struct(
        'start', first, 'end', first + size(split(phrases[no], ' ')),
        'signature', s.no, 'label', s.label, 'priority', s.priority, 'binding', s.binding)"""
    return let(
        "phrases",
        "regexp_extract_all(plain, s.regex, 0)",
        f"transform({starts}, (first, no) -> {detection})",
    )


def _resolve_overlaps(matches: str) -> str:
    """Build SQL that adds a ``suppressed`` flag to each of the sorted matches.

    Each signature starts at most one match per word, so a match can only overlap those within ``reach`` positions
    of it in the array. This keeps the cost linear in the number of matches.
    """
    max_length = f"array_max(transform({matches}, d -> d.end - d.start))"
    window_radius = f"int(least({max_length} * size(array_distinct({matches}.signature)), size({matches})))"
    is_larger = "(e.end - e.start, d.signature) > (d.end - d.start, e.signature)"
    contains = f"e.priority = d.priority AND e.start <= d.start AND d.end <= e.end AND {is_larger}"
    overrides = f"e.start < d.end AND d.start < e.end AND (e.priority > d.priority OR {contains})"
    suppressed = f"exists(slice({matches}, greatest(no - reach, 0) + 1, 2 * reach + 1), e -> {overrides})"
    fields = ", ".join(
        f"'{name}', d.{name}"
        for name in ("start", "end", "signature", "label", "priority", "binding")
    )
    return let(
        "reach",
        window_radius,
        f"transform({matches}, (d, no) -> named_struct({fields}, 'suppressed', {suppressed}))",
    )
