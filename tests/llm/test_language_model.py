import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arrears.llm import queries
from arrears.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, add_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def reference_scores(rows, order, prior):
    """Score rows with the standard recursive n-gram model, trained on rows whose ID is not a multiple of 3."""
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and doc_id % 3 != 0,
            ["start", *(text or "").encode().lower().split(), "end"],
        )
        for doc_id, text in rows
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (tokens for _, is_train, tokens in tokenized_docs if is_train):
        for last in range(1, len(tokens)):
            for first in range(max(last - order + 1, 0), last + 1):
                ngram_counts[tuple(tokens[first : last + 1])] += 1
                context_counts[tuple(tokens[first:last])] += 1
    smoothed_total = context_counts[()] + 0.1 * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(*ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / smoothed_total
        return (ngram_counts[ngram] + prior * probability(*ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    def score(tokens, ngram_order):
        return sum(
            math.log10(probability(*tokens[max(i - ngram_order + 1, 0) : i + 1]))
            for i in range(1, len(tokens))
        )

    columns = (
        "doc_id",
        "learn",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    results = (
        (
            doc_id,
            is_train,
            len(tokens) - 1,
            sum(ngram_counts[token,] > 0 for token in tokens),
            context_counts[()],
            score(tokens, 1),
            score(tokens, order),
        )
        for doc_id, is_train, tokens in tokenized_docs
    )
    return pa.Table.from_pylist([dict(zip(columns, result)) for result in results])


@pytest.mark.parametrize("order, block_bytes", [(1, 10**6), (3, 700), (5, 5_000)])
def test_automaton_scores_match_recursive_reference(
    spark, awkward_docs, order, block_bytes
):
    rng = random.Random(order)
    texts = [
        " ".join(
            rng.choices(["a", "A", "b", "É", "é", f"rare{i}"], k=rng.randint(0, 90))
        )
        for i in range(40)
    ]
    docs = add_conflicting_columns(awkward_docs.union(documents(spark, texts)))
    scores_df = score_documents(
        docs, F.expr("doc_id % 3 != 0"), order, prior=2.5, block_bytes=block_bytes
    )
    assert_same_rows(
        scores_df, reference_scores([*EDGE_CASE_ROWS, *enumerate(texts)], order, 2.5)
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [None, ""])
    assert collect_sorted_rows(score_documents(docs, F.lit(False))) == [
        (doc_id, False, 1, 0, 0, 0.0, 0.0) for doc_id in (0, 1)
    ]
    assert score_documents(docs.limit(0), F.lit(True)).collect() == []
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
