import random
import re

import numpy as np
import pyarrow as pa
import pytest

from arrears.llm import qgram_filter, queries
from arrears.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from arrears.llm.qgram_filter import MatchRule, QgramIndex
from arrears.sources.tables import read_table, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id bigint, text string")


def min_edit_distance(pattern, text):
    costs = np.zeros(len(text) + 1, int)
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    for char in pattern:
        costs = np.minimum(
            costs + 1, np.append(len(pattern), costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def reference_matches(texts, items, rule):
    def normalize(text):
        return re.sub(r"[\W_]+", " ", text.lower())

    for text_idx, text in enumerate(map(normalize, texts)):
        for item_idx, item in enumerate(normalize(item).strip() for item in items):
            window_size = min(len(item), rule.window)
            starts = {
                *range(0, len(item) - window_size, rule.stride),
                len(item) - window_size,
            }
            spans = {(start, start + window_size) for start in starts}
            words = list(re.finditer(r"\S+", item))
            for i, word in enumerate(words):
                end = min(
                    [
                        word.start() + rule.window,
                        *(last.end() for last in words[i + rule.quote_words - 1 :]),
                    ]
                )
                if word.start() + rule.shortest <= end <= len(item):
                    spans.add((word.start(), end))
            windows = [item[start:end] for start, end in spans]
            distances = [
                n
                for window in windows
                if (n := min_edit_distance(window, text)) <= rule.edits(len(window))
            ]
            if distances and window_size >= rule.shortest:
                yield text_idx, item_idx, len(windows), len(distances), min(distances)


def apply_random_edits(text, num_edits, rng):
    for pos in (rng.randrange(len(text)) for _ in range(num_edits)):
        text = (
            text[:pos] + rng.choice(["", "x", "Y!"]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "rule, most_hits", [(MatchRule(), 1 << 21), (MatchRule(40, 7, 20, 0.2, 3), 50)]
)
def test_qgram_filter_matches_brute_force_alignment(rule, most_hits, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_MOST_HITS", most_hits)
    rng = random.Random(0)
    items = [
        "",
        "?!",
        generate_text(2, 1),
        generate_text(7, 2),
        f" {generate_text(13, 3)}.",
        generate_text(24, 4),
        "ab" * 30,
    ]
    texts = ["", "ab" * 200]
    for i in range(90):
        item = rng.choice(items[2:])
        passage = apply_random_edits(
            item[rng.choice([0, 0, len(item) // 5]) :],
            rng.randint(0, len(item) // 6),
            rng,
        )
        texts.append(
            generate_text(rng.choice([0, 6]), i + 10)
            + passage
            + generate_text(rng.choice([0, 6]), i + 100)
        )
    matches = QgramIndex(pa.array(items), rule).search(pa.array(texts))
    expected = list(reference_matches(texts, items, rule))
    assert 20 < len(expected) < len(texts)
    assert (
        list(
            matches[["text", "item", "n_windows", "n_matched", "edits"]].itertuples(
                index=False
            )
        )
        == expected
    )


def test_detects_13_word_quote_at_any_item_offset():
    for words in (
        generate_text(60, 1).split(),
        [word[:2] for word in generate_text(60, 2).split()],
    ):
        index = QgramIndex(
            pa.array([generate_text(30, 3), " ".join(words)]), MatchRule()
        )
        for length, should_match in ((13, True), (4, False)):
            quotes = [
                " ".join(words[start : start + length])
                for start in range(len(words) - length + 1)
            ]
            matches = index.search(
                pa.array(
                    [
                        f"{generate_text(9, 4)} {quote} {generate_text(9, 5)}"
                        for quote in quotes
                    ]
                )
            )
            assert matches[["text", "item"]].to_numpy().tolist() == [
                [i, 1] for i in range(len(quotes)) if should_match
            ]


def test_does_not_match_across_document_boundaries():
    item = generate_text(12, 1)
    assert (
        QgramIndex(pa.array([item]), MatchRule())
        .search(pa.array([item[:35], item[35:]]))
        .empty
    )


def test_rejects_rule_that_allows_false_negatives():
    with pytest.raises(ValueError, match="share no q-gram"):
        MatchRule(error_rate=0.2)


def test_matches_use_original_offsets_regardless_of_benchmark_sharding(spark):
    items = [generate_text(30, seed) for seed in range(6)]
    noisy_item = items[4].upper().replace(" ", "!! ")
    docs = documents(
        spark,
        [
            f"😀... {noisy_item}; {generate_text(9, 9)}",
            generate_text(90, 10),
            f"{items[0]}\n{items[1]}",
        ],
    )
    second_start = len(items[0]) + 1
    expected = [
        (0, 4, 0, 5, 5 + len(noisy_item)),
        (2, 0, 0, 0, second_start - 1),
        (2, 1, 0, second_start, second_start + len(items[1])),
    ]
    for index_bytes in (400, 10**6):
        matches_df = find_contamination(
            docs, benchmark(spark, items), index_bytes=index_bytes
        )
        assert (
            collect_sorted_rows(
                matches_df.select("doc_id", "item_id", "edits", "start", "end")
            )
            == expected
        )


def test_edge_case_rows_are_flagged_independently(spark, awkward_docs):
    docs = add_conflicting_columns(awkward_docs)
    benchmark_df = benchmark(
        spark, [None, "", generate_text(20, 1), generate_text(20, 3)]
    )
    contaminated_texts = {
        generate_text(80, 1),
        generate_text(80, 1).upper(),
        generate_text(60, 3),
    }
    flagged_df = flag_contaminated(docs, benchmark_df.union(benchmark_df)).selectExpr(
        "doc_id", "contaminated", "size(leaks)"
    )
    assert to_multiset(flagged_df) == to_multiset(
        [
            (doc_id, text in contaminated_texts, int(text in contaminated_texts))
            for doc_id, text in EDGE_CASE_ROWS
        ]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts]
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(docs.limit(0), benchmark_df).collect() == []


def test_query_flags_all_verbatim_matches(spark, medium_dir):
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]
    doc_rows = read_table(spark, medium_dir, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in doc_rows if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.contamination_report(spark, medium_dir)
        .filter("contaminated")
        .collect()
    }
    assert verbatim_ids and flagged_ids == verbatim_ids
