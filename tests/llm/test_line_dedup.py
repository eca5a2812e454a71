import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from arrears.llm import line_dedup, queries
from arrears.llm.line_dedup import PARAGRAPHS, deduplicate_text_segments
from arrears.llm.passages import find_candidate_passages
from arrears.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(0)
    lines = [generate_text(rng.choice([2, 12]), seed) for seed in range(40)]
    variants = [
        *lines,
        *(f"  {line.upper()}!\r" for line in lines),
        *[generate_text(12, 99)] * 40,
        "",
        "😀",
    ]
    texts = ["\n".join(rng.choices(variants, k=rng.randint(0, 8))) for _ in range(60)]
    with default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "300"}):
        rows = deduplicate_text_segments(
            documents(spark, texts).repartition(4), sentences=None, min_chars=40
        ).collect()

    seen = set()
    for text, row in zip(texts, sorted(rows), strict=True):
        expected_text, removed_offsets = "", []
        for line in re.finditer(r"[^\n]*\n?", text):
            normalized_line = " ".join(re.findall(r"\w+", line[0].lower()))
            if len(normalized_line) >= 40 and normalized_line in seen:
                removed_offsets += range(*line.span())
            else:
                expected_text += line[0]
            seen.add(normalized_line)
        assert (
            row.text,
            [offset for span in row.removed for offset in range(*span)],
        ) == (expected_text, removed_offsets)


def test_query_removes_duplicate_passage_within_line(spark, tmp_path):
    passage = "".join(
        f"{generate_text(num_words, seed).capitalize()}. "
        for seed, num_words in enumerate([9, 2, 14, 1, 8, 22])
    )
    contexts = [
        (
            f"😀 {generate_text(30, seed)} ",
            f"{generate_text(30, seed + 9)}.\nSee also. Home.",
        )
        for seed in range(10, 13)
    ]
    texts = [passage.join(contexts[0]), passage.join(contexts[1]), "".join(contexts[2])]
    documents(spark, texts).repartition(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    passage_span = len(contexts[1][0]), len(contexts[1][0] + passage)
    footer_len = len("See also. Home.")
    footer_spans = [(len(text) - footer_len, len(text)) for text in texts]
    assert collect_sorted_rows(queries.deduplicated_lines(spark, str(tmp_path))) == [
        (0, 0, 0, [], texts[0]),
        (
            1,
            2,
            len(passage) + footer_len,
            [passage_span, footer_spans[1]],
            "".join(contexts[1])[:-footer_len],
        ),
        (2, 1, footer_len, [footer_spans[2]], texts[2][:-footer_len]),
    ]


def test_query_removes_short_duplicate_lines_but_keeps_short_inline_sentences(
    spark, tmp_path
):
    bodies = [
        f"{generate_text(20, seed)}. Thank you. {generate_text(20, seed + 9).capitalize()}\n***\n\n"
        for seed in range(3)
    ]
    texts = [f"Home\n{body}{generate_text(8, 99)}" for body in bodies]
    documents(spark, texts).repartition(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_doc_id(
        queries.deduplicated_lines(spark, str(tmp_path)), "text"
    ) == [texts[0], *bodies[1:]]


def test_query_matches_brute_force_51_gram_dedup(spark, tmp_path):
    rng = random.Random(0)
    source_words = generate_text(600, 0).split()
    texts = [
        " ".join(source_words),
        f"{generate_text(51, 1)} one {generate_text(51, 1)} two",
    ]
    for i, length in enumerate([50, 51, 52, 64, 76, 200] * 8):
        start = rng.randrange(len(source_words) - length)
        passage = rng.choice([" ", ", ", " 😀 "]).join(
            source_words[start : start + length]
        )
        passage = passage.replace("é", rng.choice(["é", "e\u0301"]))
        texts.append(
            f"{generate_text(i % 7, i + 10)} straße{i} {passage} after{i} {generate_text(i % 5, i + 100)}"
        )
    documents(spark, texts).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    seen = set()
    expected = []
    word_pattern = re.compile("[\\w\u0301]+")
    for words in map(word_pattern.findall, texts):
        normalized_words, duplicate_indices = [
            unicodedata.normalize("NFKC", word) for word in words
        ], set()
        for start in range(len(words) - 50):
            if (ngram := tuple(normalized_words[start : start + 51])) in seen:
                duplicate_indices.update(range(start, start + 51))
            seen.add(ngram)
        expected.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    assert (
        sum(
            expected_words != word_pattern.findall(text)
            for expected_words, text in zip(expected, texts)
        )
        == 41
    )
    assert (
        list(
            map(
                word_pattern.findall,
                collect_by_doc_id(
                    queries.deduplicated_lines(spark, str(tmp_path)), "text"
                ),
            )
        )
        == expected
    )


def test_paragraph_dedup_ignores_line_wrapping_and_supports_custom_rank(spark):
    docs = documents(
        spark, ["one two\nthree\n\nfour", "five\n \n\none\ntwo three", "four"]
    )
    result_df = deduplicate_text_segments(
        docs, PARAGRAPHS, sentences=None, min_chars=1, rank="nullif(-doc_id, -2)"
    )
    assert collect_by_doc_id(result_df, "text") == [
        "four",
        "five\n \n\none\ntwo three",
        "",
    ]


def test_preserves_edge_case_rows_and_gives_identical_rows_same_result(awkward_docs):
    docs = add_conflicting_columns(awkward_docs)
    result_df = deduplicate_text_segments(docs)
    assert sorted(result_df.columns) == sorted(docs.columns)
    expected = [
        (doc_id, "" if text == generate_text(80, 1) else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)
    for duplicates_df in (
        docs.filter("doc_id = 6").repartition(num_partitions)
        for num_partitions in (1, 3)
    ):
        assert to_multiset(
            deduplicate_text_segments(duplicates_df).select("text")
        ) == to_multiset(duplicates_df.select("text"))
    assert deduplicate_text_segments(docs.limit(0)).collect() == []


def reference_duplicate_spans(rows, min_chars=1):
    """Map each (doc_id, text) to the character offsets of its duplicate 51-grams, found by a sequential scan."""
    seen, removed_offsets = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, doc_ngrams, offsets = list(re.finditer(r"\w+", row[1] or "")), {}, set()
        for start in range(len(words) - 50):
            ngram = " ".join(word[0].lower() for word in words[start : start + 51])
            prev_start, is_duplicate = doc_ngrams.get(ngram, (start, ngram in seen))
            doc_ngrams[ngram] = start, is_duplicate or start - prev_start >= 51
            if doc_ngrams[ngram][1] and len(ngram) >= min_chars:
                offsets.update(range(words[start].start(), words[start + 50].end()))
        seen.update(doc_ngrams)
        removed_offsets[row] = sorted(offsets)
    return removed_offsets


@pytest.mark.parametrize(("min_chars", "partitions"), [(1, 1), (1, 5), (330, 3)])
def test_overlapping_passages_periodic_text_and_duplicate_rows_match_reference(
    spark, min_chars, partitions
):
    rng = random.Random(1)
    sources = [
        [f"{i}{'x' * rng.randrange(6)}" for i in range(400)],
        ["la"] * 400,
        ["do", "re", "mi"] * 133,
    ]
    rows = []
    for doc_id in range(60):
        source_starts = [
            (rng.choices(sources, [6, 1, 1])[0], rng.randrange(250))
            for _ in range(rng.randint(1, 3))
        ]
        passages = [
            " ".join(source[start : start + rng.choice([50, 51, 60, 150])])
            for source, start in source_starts
        ]
        rows.append(
            (
                doc_id,
                f"own{doc_id} "
                + f" and{doc_id} ".join(passages * rng.choice([1, 1, 2])),
            )
        )
    rows += [rows[0], rows[9], (None, f"unnamed {rows[3][1]}"), (60, None), (61, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn(
        "original", F.col("text")
    )
    actual = deduplicate_text_segments(
        docs.repartition(partitions), sentences=None, min_chars=min_chars
    ).collect()
    expected = reference_duplicate_spans(rows, min_chars)
    assert len(actual) == len(rows)
    for row in actual:
        assert [offset for span in row.removed for offset in range(*span)] == expected[
            row.doc_id, row.original
        ]


def test_candidate_passages_are_limited_to_boundaries_of_duplicated_text(spark):
    texts = [
        f"{generate_text(60, i + 1)} {generate_text(3_000, 0)} {generate_text(60, i + 50)}"
        for i in range(20)
    ]
    ranked_df = (
        documents(spark, texts)
        .repartition(4)
        .selectExpr("doc_id AS rank", "doc_id", "0L AS text_hash", "text")
    )
    assert find_candidate_passages(ranked_df, 1).count() < 3_000


@pytest.mark.parametrize(
    ("ids", "keys"),
    [
        (["a", "b"], ["doc_id"]),
        (["a", "a"], ["doc_id", "text_hash"]),
        (["", None], ["doc_id", "text_hash"]),
    ],
)
def test_segments_include_text_hash_only_for_duplicate_or_null_ids(
    spark, monkeypatch, ids, keys
):
    captured_columns = []
    original_repeats = line_dedup._repeats
    monkeypatch.setattr(
        line_dedup,
        "_repeats",
        lambda segments_df: captured_columns.append(segments_df.columns)
        or original_repeats(segments_df),
    )
    docs = spark.createDataFrame(
        list(zip(ids, ["Home\none", "Home\ntwo"])), "doc_id string, text string"
    )
    texts = sorted(row.text for row in deduplicate_text_segments(docs).collect())
    assert texts in (["Home\none", "two"], ["Home\ntwo", "one"])
    assert captured_columns == [[*keys, "digest", "start", "end"]] * 2
