"""All keys, tokens and passwords in this module are synthetic test data and grant no access."""

import base64
import hashlib
import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.llm import queries
from arrears.llm.secret_scan import find_secrets, scan_text, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    collect_by_doc_id,
    documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

RANDOM_BYTES = random.Random(0).randbytes(300)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*numbers):
    return [
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    ]


def encode_ssh_strings(*strings):
    return b"".join(len(value).to_bytes(4) + value for value in strings)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY", header=""):
    return f"-----BEGIN {label}-----\n{header}{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header, *parts):
    parts = json.dumps(header).encode(), *parts
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**127 - 1, 2**521 - 1
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(0x30, *integers(0, P * Q, 65537, 5, P, Q, 1, 2, 3)),
    "dsa_key": encode_der(0x30, *integers(0, 2 * Q + 1, Q, 2, 3, 4)),
    "ec_key": encode_der(0x30, *integers(1), encode_der(4, RANDOM_BYTES[:32])),
    "pkcs8_key": encode_der(
        0x30,
        *integers(0),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "key_store": encode_der(
        0x30,
        *integers(3),
        encode_der(
            0x30,
            encode_der(6, bytes.fromhex("2a864886f70d010701")),
            encode_der(4, RANDOM_BYTES),
        ),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(b"public", b"same" * 4),
    "pgp_key": bytes([0x94, 60, 4]) + RANDOM_BYTES[:59] + bytes([0xCD, 3]) + b"uid",
    "json_web_key": b'{"kty": "oct", "k": "bWFkZSB1cCBmb3IgYSB0ZXN0"}',
}
SIGNED_JWT = make_jwt({"alg": "HS256"}, b'{"sub":"nobody"}', RANDOM_BYTES[:32])


def confirmed(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in scan_text(text)
        if finding.confirmed
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_key_is_confirmed_in_every_encoding_unless_truncated(kind):
    key = KEYS[kind]
    wrapped_base64 = base64.encodebytes(key).decode().strip()
    for encoded_key in (
        encode_base64(key),
        key.hex(),
        encode_pem(key),
        json.dumps(encode_pem(key))[1:-1],
        encode_base64(encode_pem(key).encode()),
        wrapped_base64,
    ):
        assert confirmed(f"é😀 {encoded_key}\nnext") == [(kind, encoded_key)]
    assert not confirmed(
        f"{encode_base64(key[:-1])} {encode_pem(key[:-1])} {key[:-1].hex()}"
    )


def test_well_formed_tokens_and_credentials_are_confirmed():
    encrypted_jwt = make_jwt(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        RANDOM_BYTES[:12],
        RANDOM_BYTES[:40],
        RANDOM_BYTES[:16],
    )
    basic_auth = f"Basic {encode_base64(b'nobody:nothing')}"
    legacy_pem = encode_pem(RANDOM_BYTES[:64], header="DEK-Info: AES-128-CBC,00\n\n")
    kinds = "signed_token", "encrypted_token", "basic_login", "encrypted_key"
    expected = list(zip(kinds, (SIGNED_JWT, encrypted_jwt, basic_auth, legacy_pem)))
    assert (
        confirmed(f"{SIGNED_JWT}. {encrypted_jwt} {basic_auth} {legacy_pem}")
        == expected
    )


def test_public_and_random_data_are_not_confirmed():
    non_secrets = [
        encode_pem(
            encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, RANDOM_BYTES[:33])),
            "PUBLIC KEY",
        ),
        encode_pem(encode_der(0x30, *integers(0, P * Q + 2, 65537, 5, P, Q, 1, 2, 3))),
        encode_pem(RANDOM_BYTES),
        make_jwt({"alg": "HS256"}, b"{}", RANDOM_BYTES[:20]),
        make_jwt({"typ": "nothing"}, b"{}", RANDOM_BYTES[:32]),
        encode_base64(b'{"a":' * 50_000),
        "Basic knowledge",
        *(encode_base64(random.Random(seed).randbytes(48)) for seed in range(3_000)),
    ]
    assert not confirmed(" ".join(non_secrets))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"' =:é", "ToKen", "api_key", "ſecret", "abcd", "AKIA", "ABC123", "0f" * 8]
        )
    )
)
def test_pattern_findings_match_reference_regexes(parts):
    text = "".join(parts)
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert [
        finding[:3] for finding in scan_text(text) if not finding.confirmed
    ] == sorted(expected, key=lambda span: span[1])


def test_redacts_secrets_and_preserves_other_text(spark, awkward_docs):
    redacted_df = redact_secrets(
        documents(
            spark, [f'é token = "{"ab" * 20}" and {SIGNED_JWT}!', "a token of thanks"]
        )
    )
    assert collect_by_doc_id(redacted_df, "text") == [
        'é [REDACTED]" and [REDACTED]!',
        "a token of thanks",
    ]
    docs = add_conflicting_columns(awkward_docs)
    assert to_multiset(redact_secrets(docs)) == to_multiset(docs)
    assert to_multiset(
        find_secrets(docs).selectExpr("doc_id", "size(secrets)")
    ) == to_multiset([(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS])
    assert find_secrets(docs.limit(0)).collect() == []


def test_query_hashes_only_pattern_spans(spark, tmp_path):
    documents(spark, [None, f"😀 secret={'ab' * 16} {SIGNED_JWT}"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:2:41,hex:9:41"
    assert collect_sorted_rows(queries.secrets_report(spark, str(tmp_path))) == [
        (0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},signed_token:42:{42 + len(SIGNED_JWT)}",
            1,
        ),
    ]
