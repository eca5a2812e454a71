import re
from collections import Counter

from arrears.llm import queries, queries_sql
from arrears.llm.quality import (
    BASE_RULES,
    STYLE_RULES,
    RuleProfile,
    assess_quality,
    build_rejection_expr,
    filter_by_quality,
    profile_rules,
)
from arrears.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, run_sql

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "symbols": generate_text(80, 1).replace(" ", "$$ "),
    "shouting": generate_text(80, 2).upper(),
    "exclamations": generate_text(80, 3).replace(" ", "! "),
    "word_length": " ".join(
        generate_text(9, seed).replace(" ", "") for seed in range(60)
    ),
    "numbers": " ".join(str(7919 * i) for i in range(80)),
    "repeated_lines": generate_text(50, 4) + f"\n{'x' * 90}" * 5,
    "bullets": "\n".join(f" - {generate_text(9, seed)}" for seed in range(9)),
    "cut_off_lines": "\n".join(f"{generate_text(9, seed)}... " for seed in range(9)),
    "broken_encoding": generate_text(80, 5).replace("é", "\ufffd"),
    "placeholder": "Lorem ipsum dolor " + generate_text(80, 6),
}


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(words) < 50 or 2 * num_repeated_words > len(words)


def test_counts_match_python_reference(spark, awkward_docs):
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b c\na b c\n \n \na b c\r\n",
        half_repeated,
    ]
    report_df = assess_quality(awkward_docs.union(documents(spark, texts))).drop(
        "text", "kept"
    )
    assert to_multiset(report_df) == to_multiset(
        [
            (doc_id, *reference_counts(text or ""))
            for doc_id, text in [*EDGE_CASE_ROWS, *enumerate(texts)]
        ]
    )


def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark):
    docs = documents(spark, [*LOW_QUALITY_TEXTS.values(), generate_text(80, 7)])
    *low_quality_flags, prose_flags = collect_by_doc_id(
        docs.selectExpr(
            "doc_id", f"array({', '.join(STYLE_RULES.values())}) AS rejects"
        ),
        "rejects",
    )
    assert [
        flags[list(STYLE_RULES).index(name)]
        for name, flags in zip(LOW_QUALITY_TEXTS, low_quality_flags)
    ] == [True] * len(STYLE_RULES)
    assert not any(prose_flags)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = {
        frozenset("ab"): 50,
        frozenset("c"): 10,
        frozenset("d"): 30,
        frozenset(): 10,
    }
    assert RuleProfile(
        {"e": 5, "d": 100, "c": 10, "b": 2, "a": 1}, outcomes
    ).order() == list("acdbe")


def test_profile_measures_cost_and_selectivity(spark):
    docs = documents(
        spark, [generate_text(3_000, seed) + "!" * (seed % 2) for seed in range(20)]
    )
    rules = {
        "slow": f"{BASE_RULES['repeated_phrases']} OR endswith(text, '!')",
        "fast": "endswith(text, '!')",
    }
    profile = profile_rules(docs, rules)
    assert profile.outcomes == {frozenset(rules): 10, frozenset(): 10}
    assert profile.order() == ["fast", "slow"]
    assert sum(profile_rules(docs, rules, sample_rows=5).outcomes.values()) <= 5


def test_rule_evaluation_short_circuits_after_first_rejection(spark):
    rules = {
        "trap": "text = 'x' AND boolean(raise_error('evaluated'))",
        "short": "length(text) < 3",
    }
    rejection_expr = build_rejection_expr(documents(spark, ["ab", "abcd"]), rules)
    assert collect_by_doc_id(
        documents(spark, ["x", "long"]).selectExpr(
            "doc_id", f"{rejection_expr} AS rule"
        ),
        "rule",
    ) == ["short", None]


def test_filter_matches_report_and_plan_has_no_udf_or_shuffle(awkward_docs):
    docs = add_conflicting_columns(awkward_docs)
    filtered_df = filter_by_quality(docs)
    report_df = assess_quality(docs)
    assert filtered_df.columns == docs.columns
    assert (
        to_multiset(filtered_df.select("doc_id"))
        == to_multiset(report_df.filter("kept").select("doc_id"))
        == {(6,): 3, (None,): 2, (8,): 1}
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(filtered_df) + get_executed_plan(report_df),
    )
    assert assess_quality(docs.limit(0)).count() == 0


def test_query_matches_reference_sql_and_labels(spark, medium_dir):
    report_df = queries.quality_report(spark, medium_dir).checkpoint()
    assert_same_rows(
        report_df.drop("kept"), run_sql(queries_sql.QUALITY_COUNTS, medium_dir)
    )
    labelled_df = report_df.filter("NOT base_failed").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
