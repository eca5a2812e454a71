import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.llm import queries
from arrears.llm.byte_pairs import PrefixTable, Vocabulary
from arrears.llm.pieces import SPLIT_PATTERN, build_pretokenizer_classes, pretokenize
from arrears.llm.tokenization import RANK_FILE, Encoder, Tokenizer
from arrears.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    collect_by_doc_id,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"'' \n\t\u00a0\x1c\x85stremvld1²é😀.!中",
    "  ",
    "'ll",
    "'re",
    "aaa",
    " the",
    "ing",
    "<|endoftext|>",
    "==",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark, vocabulary):
    return Tokenizer(spark, vocabulary)


@pytest.fixture(scope="module")
def classes():
    return build_pretokenizer_classes()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_pretokenize_matches_split_regex(classes, texts):
    pieces, offsets = pretokenize(pa.array(texts), classes)
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_encoder_matches_tiktoken_on_random_texts(vocabulary, expected):
    rng = random.Random(0)
    alphabets = (
        FRAGMENTS,
        "ab",
        "etaoinshr",
        "0123",
        "-=*.",
        [chr(code_point) for code_point in range(0x530)],
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
        for alphabet in alphabets
        for _ in range(400)
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_character_classes_match_tiktoken(vocabulary, expected):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_incremental_append_and_rewrite_match_full_encoding(vocabulary, expected):
    rng = random.Random(1)
    prefix_table = PrefixTable(vocabulary)
    word = ""
    for _ in range(300):
        suffix = "".join(rng.choices("etaoinshr", k=rng.randint(0, 4)))
        prefix_table.append(suffix.encode())
        word += suffix
        assert prefix_table.ids() == expected(word)
    for position in rng.sample(range(len(word)), 20):
        word = word[:position] + "q" + word[position + 2 :]
        prefix_table.rewrite(word.encode())
        assert prefix_table.ids() == expected(word)


def test_token_unreachable_by_merges_only_matches_whole_piece():
    encoder = Encoder(
        Vocabulary({**{bytes([byte]): byte for byte in range(256)}, b"abc": 256})
    )
    assert encoder.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


def test_edit_matches_reencoding_edited_text(spark, tokenizer, expected):
    rows = [(0, None, None, None, None), (1, expected("it"), None, None, "'s")]
    edited_texts = ["", "it's"]
    rng = random.Random(2)
    for doc_id in range(2, 500):
        text, replacement = (
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
            for max_fragments in (25, 3)
        )
        start, end = sorted(rng.choices(range(len(text) + 2), k=2))
        rows.append((doc_id, expected(text), start, end, replacement))
        edited_texts.append(text[:start] + replacement + text[end:])
    edits_df = create_small_df(
        spark,
        rows,
        "doc_id int, ids array<int>, start int, end int, replacement string",
    )
    assert collect_by_doc_id(tokenizer.edit(edits_df), "ids") == list(
        map(expected, edited_texts)
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [64, 65], [64, 99_999], [-1], [None]]
    encoded_df = create_small_df(
        spark, enumerate(id_lists), "doc_id int, ids array<int>"
    )
    assert collect_by_doc_id(tokenizer.decode(encoded_df), "decoded") == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
    ]
    assert tokenizer.decode(encoded_df.limit(0)).collect() == []


def test_round_trip_matches_encode_then_decode(tokenizer, awkward_docs):
    assert (
        tokenizer.decode(tokenizer.encode(awkward_docs)).collect()
        == tokenizer.round_trip(awkward_docs).collect()
    )


def test_round_trip_query_handles_edge_case_rows(
    spark, awkward_docs, expected, tmp_path
):
    def compute_count_and_digests(text):
        ids = expected(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    add_conflicting_columns(awkward_docs).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = queries.token_round_trip(spark, str(tmp_path))
    assert to_multiset(actual_df) == to_multiset(
        [
            (doc_id, *compute_count_and_digests(text or ""))
            for doc_id, text in EDGE_CASE_ROWS
        ]
    )
