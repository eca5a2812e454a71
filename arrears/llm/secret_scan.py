"""Credential detection and redaction.

Three regex patterns are always reported: assignments to names such as ``password``, access key ids and long
hexadecimal strings. Any other encoded-looking string is treated as a candidate. It is decoded and parsed, and is
reported only if it has the structure of a private key or a signed token, so images, certificates and public keys
are ignored. Documents are scanned independently, with no shuffle.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.documents import replace_spans, apply_text_udf, iter_matching_texts
from arrears.llm.key_formats import from_base64, detect_key_format, token_kind

PATTERN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "confirmed": pa.bool_(),
        }
    )
)

_SECRET_NAMES_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_RE = re.compile(
    rf"""(?:{_SECRET_NAMES_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_AWS_ACCESS_KEY_RE = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_RE = re.compile("[0-9a-f]{32,}")

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64URL_CHAR = "[A-Za-z0-9_-]"
_ARMORED_BLOCK_RE = re.compile(
    "-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]|-(?!----))*+)-----END \\1-----"
)
_JWT_RE = re.compile(
    rf"(?<!{_BASE64URL_CHAR})e[wy]{_BASE64URL_CHAR}{{14,}}+(?:\.{_BASE64URL_CHAR}*+\.{_BASE64URL_CHAR}++){{1,2}}"
)
_BASIC_AUTH_RE = re.compile(f"Basic ({_BASE64_CHAR}{{8,}}=*)")
_WRAPPED_BASE64_RE = re.compile(
    rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}{{60,}}+(?:\r?\n{_BASE64_CHAR}{{60,}}+)*+=*(\r?\n{_BASE64_CHAR}++=*)?"
)
_BASE64_RE = re.compile(f"{_BASE64_CHAR}{{32,}}=*")
_HEX_BYTES_RE = re.compile("(?:[0-9A-Fa-f]{2})++")
# Texts that don't match this prefilter cannot produce a finding from any of the patterns above.
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_NAMES_PATTERN})|AKIA|-----BEGIN|Basic |{_BASE64_CHAR}{{32}}"
)
# Maximum depth of nested encodings to decode, e.g. a key file that is re-encoded inside a deployment manifest.
_MAX_NESTED_ENCODINGS = 2


class Finding(NamedTuple):
    """A half-open span in code points. ``confirmed`` is true if its content was successfully decoded and parsed."""

    kind: str
    start: int
    end: int
    confirmed: bool


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array sorted by start, with pattern matches first on ties. It is empty for null or empty text."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = {
            i: scan_text(text)
            for i, text in iter_matching_texts(texts, _PREFILTER_PATTERN)
        }
        return pa.array(
            [findings.get(i, []) for i in range(len(texts))], _FINDINGS_TYPE
        )

    return docs.withColumn("secrets", apply_text_udf(scan_batch, _FINDINGS_TYPE))


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each run of overlapping findings with one placeholder. Nulls and texts without findings are unchanged."""

    def redact_text(text: str) -> str:
        return replace_spans(
            text,
            ((finding.start, finding.end, placeholder) for finding in scan_text(text)),
        )

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = {
            i: redact_text(text)
            for i, text in iter_matching_texts(texts, _PREFILTER_PATTERN)
        }
        return pa.array([redacted.get(i) for i in range(len(texts))], pa.string())

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(redact_batch, pa.string()), "text")
    )


def scan_text(text: str) -> list[Finding]:
    assignments = (
        match for match in _ASSIGNMENT_RE.finditer(text) if len(match[1]) >= 8
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _AWS_ACCESS_KEY_RE.finditer(text), _HEX_RE.finditer(text)),
    )
    pattern_findings = [
        Finding(kind, *match.span(), False)
        for kind, matches in matches_by_kind
        for match in matches
    ]
    return sorted(
        [*pattern_findings, *_find_confirmed_secrets(text, _MAX_NESTED_ENCODINGS)],
        key=lambda finding: finding.start,
    )


def _find_confirmed_secrets(text: str, max_depth: int) -> Iterator[Finding]:
    """Yield candidates that parse as secrets, skipping those inside a confirmed span, such as the lines of a key."""
    confirmed_end = 0
    for start, end, parse, encoded in sorted(
        _find_candidates(text, max_depth), key=lambda span: (span[0], -span[1])
    ):
        if end <= confirmed_end:
            continue
        try:
            kind = parse(encoded)
        except ValueError:
            continue
        if kind:
            confirmed_end = end
            yield Finding(kind, start, end, True)


def _find_candidates(
    text: str, max_depth: int
) -> Iterator[tuple[int, int, Callable[[str], str | None], str]]:
    """Yield (start, end, parser, payload) for each span that may be a secret."""

    def detect_encoded_kind(encoded: str) -> str | None:
        payload = "".join(encoded.split())
        data = (
            bytes.fromhex(payload)
            if _HEX_BYTES_RE.fullmatch(payload)
            else from_base64(payload)
        )
        nested = (
            next(_find_confirmed_secrets(data.decode(), max_depth - 1), None)
            if max_depth and data.isascii()
            else None
        )
        return nested.kind if nested else detect_key_format(data)

    parsers = [
        (_ARMORED_BLOCK_RE, _detect_armored_kind, 2),
        (_JWT_RE, token_kind, 0),
        (_BASIC_AUTH_RE, _detect_basic_auth, 1),
    ]
    for pattern, parse, group in [*parsers, (_BASE64_RE, detect_encoded_kind, 0)]:
        yield from (
            (*match.span(), parse, match[group]) for match in pattern.finditer(text)
        )
    for match in _WRAPPED_BASE64_RE.finditer(text):
        # A short last line may be the end of the payload or the first word after it, so try both.
        for end in {match.end(), match.start(1)} - {-1}:
            yield match.start(), end, detect_encoded_kind, text[match.start() : end]


def _detect_armored_kind(body: str) -> str | None:
    """Detect the key format of a BEGIN/END block body, which may be JSON-escaped and have headers or a checksum."""
    lines = [line.strip(" \t\"'") for line in re.split(r"[\r\n]|\\[rn]", body)]
    payload = "".join(
        "".join(line.split())
        for line in lines
        if ":" not in line and not line.startswith("=")
    )
    data = from_base64(payload)
    if any(line.startswith("DEK-Info:") for line in lines):
        return "encrypted_key" if len(data) >= 48 and len(data) % 8 == 0 else None
    return detect_key_format(data)


def _detect_basic_auth(encoded: str) -> str | None:
    user, _, password = from_base64(encoded).decode("ascii").partition(":")
    return (
        "basic_login" if user and password and (user + password).isprintable() else None
    )
