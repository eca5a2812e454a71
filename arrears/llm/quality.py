"""Document quality filtering with a short-circuit cascade of rules, using only built-in SQL functions.

Each rule is profiled on a sample to measure its cost and which documents it rejects. The rules are then combined
into one CASE expression, ordered by rejections per unit cost, so evaluation stops at the first rule that rejects a
document. The order affects performance but never which documents are kept. No shuffle is required.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import array, literal
from arrears.llm.documents import TEXT_EXPR, count_matches, let, sample_texts

MIN_WORDS = 50
SAMPLE_ROWS = 500

_NANO_TIME_EXPR = "bigint(reflect('java.lang.System', 'nanoTime'))"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# Splitting on a single literal character is several times faster than splitting on a regex.
_NORMALIZED_TEXT_EXPR = reduce(
    lambda expr, code: f"replace({expr}, char({code}), ' ')", range(0x09, 0x0E), "text"
)
_WORDS_EXPR = f"array_remove(split({_NORMALIZED_TEXT_EXPR}, ' '), '')"
_LINES_EXPR = (
    f"filter(split(text, '\\n'), line -> line RLIKE {literal(_NON_WHITESPACE_PATTERN)})"
)
_SYMBOL_COUNT_EXPR = count_matches("text", "[#*$%&|<>]")


def _total_length(array_expr: str) -> str:
    return f"bigint(length(array_join({array_expr}, '')))"


def _mean_length(array_expr: str) -> str:
    return let(
        "strings", array_expr, f"try_divide({_total_length('strings')}, size(strings))"
    )


def _count_occurrences(character: str) -> str:
    return f"bigint(length(text) - length(replace(text, {literal(character)})))"


def _count_repeated_words(words: str) -> str:
    """Build an expression that counts the words covered by a repeated word trigram.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the low bits, so
    sorting makes equal hashes adjacent. The few trigrams that share a hash are then sorted and compared by value.
    """
    packed_hashes = f"""transform(slice({words}, 3, greatest(size({words}) - 2, 0)),
        (third, no) -> shiftleft(xxhash64({words}[no], {words}[no + 1], third), 31) + no)"""
    has_duplicate_hash = " OR ".join(
        f"shiftright(h ^ get(hs, no {offset}), 31) = 0" for offset in ("- 1", "+ 1")
    )
    candidates = f"filter(hs, (h, no) -> {has_duplicate_hash})"
    starts = let(
        "hs",
        f"sort_array({packed_hashes})",
        f"transform({candidates}, h -> int(h & {2**31 - 1}))",
    )
    trigrams = f"transform({starts}, no -> named_struct('phrase', slice({words}, no + 1, 3), 'first', no))"
    repeated = "filter(ws, (w, no) -> w.phrase = get(ws, no - 1).phrase OR w.phrase = get(ws, no + 1).phrase)"
    covered_positions = (
        f"flatten(transform({repeated}, w -> array(w.first, w.first + 1, w.first + 2)))"
    )
    return let(
        "ws",
        f"sort_array({trigrams})",
        f"bigint(size(array_distinct({covered_positions})))",
    )


def _per_word_rate_exceeds(count_expr: str, threshold: float) -> str:
    return let(
        "found", count_expr, f"found > 0 AND found > {threshold} * size({_WORDS_EXPR})"
    )


def _line_fraction_exceeds(condition: str, threshold: float) -> str:
    match_count = f"size(filter(lines, line -> {condition}))"
    return let(
        "lines",
        _LINES_EXPR,
        f"size(lines) >= 5 AND {match_count} > {threshold} * size(lines)",
    )


# Each rule is a SQL predicate on ``text`` that is true when the document should be rejected.
BASE_RULES = {
    "too_short": f"size({_WORDS_EXPR}) < {MIN_WORDS}",
    "repeated_phrases": let(
        "words", _WORDS_EXPR, f"2 * {_count_repeated_words('words')} > size(words)"
    ),
}
# These rules need no word lists, so they apply to any language with space-delimited words.
STYLE_RULES = {
    "symbols": _per_word_rate_exceeds(_SYMBOL_COUNT_EXPR, 0.1),
    "shouting": _per_word_rate_exceeds(count_matches("text", r"\p{Lu}\p{Lu}+"), 0.5),
    "exclamations": _per_word_rate_exceeds(_count_occurrences("!"), 0.25),
    "word_length": let("mean", _mean_length(_WORDS_EXPR), "mean < 2 OR mean > 20"),
    "numbers": f"2 * {count_matches('text', '[0-9]')} > length(text)",
    "repeated_lines": let(
        "lines",
        _LINES_EXPR,
        f"{_total_length('array_distinct(lines)')} < 0.7 * {_total_length('lines')}",
    ),
    "bullets": _line_fraction_exceeds(
        "left(ltrim(line), 1) IN ('-', '*', '•', '◦', '▪')", 0.9
    ),
    "cut_off_lines": _line_fraction_exceeds(
        "endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')", 0.3
    ),
    "broken_encoding": _per_word_rate_exceeds(
        _count_occurrences("\N{REPLACEMENT CHARACTER}"), 0.05
    ),
    "placeholder": "contains(text, 'orem ipsum dolor')",
}


@dataclass(frozen=True)
class RuleProfile:
    """Each rule's runtime on a sample in nanoseconds, and the document count for each set of rejecting rules."""

    costs: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self) -> list[str]:
        """Order the rules greedily by rejections per unit cost, counting only documents that pass earlier rules.

        Ties are broken by lower cost, then by declaration order.
        """
        ordered: list[str] = []

        def score_rule(rule: str) -> tuple[float, float]:
            n_rejected = sum(
                n
                for rules, n in self.outcomes.items()
                if rule in rules and rules.isdisjoint(ordered)
            )
            return n_rejected / max(self.costs[rule], 1), -self.costs[rule]

        while len(ordered) < len(self.costs):
            ordered.append(
                max(
                    (rule for rule in self.costs if rule not in ordered), key=score_rule
                )
            )
        return ordered


def profile_rules(
    docs: DataFrame, rules: Mapping[str, str], sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Run all rules on at most ``sample_rows`` documents, timing each one with the executor's clock."""
    steps = (
        f"named_struct('rejects', {rule}, 'clock', {_NANO_TIME_EXPR})"
        for rule in ("false", *rules.values())
    )
    elapsed_cols = (
        F.expr(f"sum(steps[{i + 1}].clock - steps[{i}].clock)")
        for i in range(len(rules))
    )
    timed_df = sample_texts(docs, sample_rows).selectExpr(
        f"{let('text', 'text', array(steps))} AS steps"
    )
    costs, outcomes = dict.fromkeys(rules, 0), {}
    for reject_flags, count, *elapsed_ns in (
        timed_df.groupBy("steps.rejects").agg(F.count("*"), *elapsed_cols).collect()
    ):
        rejected_by = frozenset(
            name for name, rejects in zip(rules, reject_flags[1:]) if rejects
        )
        outcomes[rejected_by] = outcomes.get(rejected_by, 0) + count
        costs = {
            name: costs[name] + elapsed for name, elapsed in zip(rules, elapsed_ns)
        }
    return RuleProfile(costs, outcomes)


def build_rejection_expr(
    docs: DataFrame, rules: Mapping[str, str], sample_rows: int = SAMPLE_ROWS
) -> str:
    """Build an expression for the name of the first rule to reject a row, or null, ordered by profiling ``docs``."""
    if not rules:
        return "string(NULL)"
    cases = (
        f"WHEN {rules[name]} THEN {literal(name)}"
        for name in profile_rules(docs, rules, sample_rows).order()
    )
    return let("text", TEXT_EXPR, f"CASE {' '.join(cases)} END")


def filter_by_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass the base rules and ``rules``. Null and empty texts are rejected as too short."""
    return docs.filter(
        f"{build_rejection_expr(docs, {**rules, **BASE_RULES}, sample_rows)} IS NULL"
    )


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add quality metrics, ``base_failed`` and ``kept`` (whether ``filter_by_quality`` would keep the row).

    The metrics are n_words, word_chars, n_symbols, n_dup_lines (non-blank lines that duplicate an earlier line) and
    n_repeat_words. A null or empty text has 0 for every metric and fails the base rules.
    """
    metrics = {
        "n_words": "bigint(size(words))",
        "word_chars": _total_length("words"),
        "n_symbols": _SYMBOL_COUNT_EXPR,
        "n_dup_lines": let(
            "lines", _LINES_EXPR, "bigint(size(lines) - size(array_distinct(lines)))"
        ),
        "n_repeat_words": _count_repeated_words("words"),
    }
    failed_expr = (
        f"(counts.n_words < {MIN_WORDS} OR 2 * counts.n_repeat_words > counts.n_words)"
    )
    kept_expr = f"NOT {failed_expr} AND {build_rejection_expr(docs, rules, sample_rows)} IS NULL"
    results = {
        **{name: f"counts.{name}" for name in metrics},
        "base_failed": failed_expr,
        "kept": kept_expr,
    }
    assessment = let(
        "text",
        TEXT_EXPR,
        let(
            "counts",
            let("words", _WORDS_EXPR, _named_struct(metrics)),
            _named_struct(results),
        ),
    )
    return docs.drop(*results).selectExpr("*", f"inline(array({assessment}))")


def _named_struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"
