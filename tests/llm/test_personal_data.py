"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.llm import queries
from arrears.llm.personal_data import (
    bootstrap_tagger,
    find_pii,
    mask_pii,
    find_pattern_spans,
)
from arrears.llm.planted_entities import inject_synthetic_entities
from arrears.llm.skip_chain import SkipChain, tokenize
from arrears.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return bootstrap_tagger(
        read_table(spark, medium_dir, "documents").where("doc_id % 4 != 0")
    )


@pytest.fixture(scope="module")
def unseen_texts(spark, medium_dir):
    return [
        row.text
        for row in read_table(spark, medium_dir, "documents")
        .where("doc_id % 4 = 0")
        .collect()
    ]


def found_in(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.spans(pa.array([text]))[0]
    ]


def is_luhn_valid(digits):
    return (
        sum(
            int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é1",
                "b.c",
                "x@y.z",
                "255.",
                "0256",
                "1.2.",
                "4111 1111",
                "1" * 8,
                "+49",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts)
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_precision_and_recall_on_held_out_entities(tagger, unseen_texts):
    examples = [
        inject_synthetic_entities(text[-400:], seed)
        for seed, text in enumerate(unseen_texts, start=10**6)
    ]
    spans = tagger.spans(pa.array([text for text, _ in examples]))
    predicted = {
        (i, *span)
        for i, doc_spans in enumerate(spans)
        for span in doc_spans
        if span[0] in tagger.kinds
    }
    expected = {
        (i, *span) for i, (_, doc_spans) in enumerate(examples) for span in doc_spans
    }
    assert (
        len(predicted & expected) / len(predicted) > 0.9
        and len(predicted & expected) / len(expected) > 0.9
    )


def test_low_false_positive_rate_on_plain_prose(tagger, unseen_texts):
    false_positives = [
        doc_spans
        for doc_spans in tagger.spans(pa.array(unseen_texts))
        if any(kind in tagger.kinds for kind, _, _ in doc_spans)
    ]
    assert len(false_positives) <= 0.02 * len(unseen_texts)


def test_repeated_word_is_not_tagged_as_name(tagger):
    assert (
        found_in(
            tagger,
            f"{generate_text(9, 1)}. {'Thedor ' * 40}{'St ' * 40}{generate_text(9, 2)}",
        )
        == []
    )


def test_distant_mention_is_labelled_only_via_skip_edge(tagger):
    suffix = f"{generate_text(500, 1)}. Okafor and the {generate_text(500, 2)}. Thedor and the {generate_text(9, 3)}"
    assert (
        found_in(tagger, f"the Dr. Okafor and {suffix}") == [("person", "Okafor")] * 2
    )
    assert found_in(
        tagger, f"the Dr. Okafor and {suffix.replace('Okafor', 'Okafors')}"
    )[1] == ("person", "Okafors")
    assert tagger.spans(pa.array(["the Dr. Okafor and", suffix]))[1] == []
    linear_chain_model = replace(
        tagger.model,
        couplings=tagger.model.couplings * np.float32([1, 0])[:, None, None],
    )
    assert found_in(
        replace(tagger, model=linear_chain_model), f"the Dr. Okafor and {suffix}"
    ) == [("person", "Okafor")]


@pytest.mark.parametrize("mentions", [30, 400])
def test_single_titled_mention_labels_all_mentions(tagger, mentions):
    untitled_mentions = [
        f"{generate_text(12, seed)}. Okafor and the {generate_text(12, -seed)}. Thedor and the"
        for seed in range(1, mentions + 1)
    ]
    for pos in (0, mentions // 2, mentions):
        text = " ".join(
            [*untitled_mentions[:pos], "the Dr. Okafor and", *untitled_mentions[pos:]]
        )
        assert found_in(tagger, text) == [("person", "Okafor")] * (mentions + 1)
    assert found_in(tagger, " ".join(untitled_mentions)) == []


def test_evidence_propagates_across_mention_chain_in_both_directions(tagger):
    tokens = tokenize(pa.array(["Anna and " * 200]), tagger.alphabet)
    model = SkipChain(
        pd.Index([]), np.zeros(0), np.float32([np.zeros((2, 2)), 12 * (np.eye(2) - 1)])
    )
    for evidence_idx in np.flatnonzero(tokens.is_mention)[[0, -1]]:
        scores = np.zeros((2, len(tokens.doc)))
        scores[1, evidence_idx] = 8
        assert model._propagate(scores, tokens)[0][1, tokens.is_mention].min() > 0.99


def test_loopy_belief_propagation_approximates_exact_marginals(tagger):
    rng = np.random.default_rng(0)
    tokens = tokenize(pa.array(["Anna met one more Anna today"]), tagger.alphabet)
    model = SkipChain(pd.Index([]), np.zeros(0), -rng.random((2, 3, 3), np.float32))
    scores = rng.normal(size=(3, len(tokens.doc)))
    positions = np.arange(len(tokens.doc))
    exact = np.zeros_like(scores)
    for labels in map(
        np.array,
        itertools.product(*([0] if start < 0 else range(3) for start in tokens.start)),
    ):
        edge_score = sum(
            coupling[labels[src], labels[dst]].sum()
            for coupling, (src, dst) in zip(model.couplings, tokens.edges())
        )
        exact[labels, positions] += np.exp(scores[labels, positions].sum() + edge_score)
    np.testing.assert_allclose(
        model._propagate(scores, tokens)[0], exact / exact.sum(axis=0), atol=1e-3
    )


def test_returns_one_result_per_edge_case_row(tagger, awkward_docs):
    pii_df = find_pii(add_conflicting_columns(awkward_docs), tagger)
    expected = [
        (doc_id, len(tagger.spans(pa.array([text or ""]))[0]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        pii_df.selectExpr("doc_id", "size(personal_data)")
    ) == to_multiset(expected)
    empty_df = awkward_docs.limit(0)
    assert find_pii(empty_df, bootstrap_tagger(empty_df, examples=20)).collect() == []


def test_masking_replaces_each_span_with_entity_type(spark, tagger):
    texts = [
        None,
        "",
        "nothing here",
        "😀 the Dr. Okafor and no@example.org",
        "from 10.0.0.1@example.org on",
    ]
    docs = add_conflicting_columns(documents(spark, texts))
    masked_df = mask_pii(docs, tagger)
    assert masked_df.dtypes == docs.dtypes
    assert collect_by_doc_id(masked_df, "text") == [
        *texts[:3],
        "😀 the Dr. [PERSON] and [EMAIL]",
        "from [EMAIL] on",
    ]
    assert mask_pii(docs.limit(0), tagger).collect() == []


def test_query_lists_pattern_spans_by_type_before_tagger_spans(spark, tmp_path):
    texts = [
        None,
        "😀 Mrs. Okafor uses 10.0.0.1 and no@example.org",
        *(generate_text(70, seed) for seed in range(50)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "email:32:46,ip:19:27"
    assert collect_sorted_rows(queries.personal_data_report(spark, str(tmp_path)))[
        :2
    ] == [
        (0, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},person:7:13",
        ),
    ]
