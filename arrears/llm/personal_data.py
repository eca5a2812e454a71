"""PII detection and masking: regexes for fixed formats, and a skip-chain tagger for names, addresses and similar.

The tagger is trained on a bounded number of examples and broadcast. Each document is then tagged whole and
independently, so no shuffle is needed.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.characters import CharacterTable, build_unicode_table
from arrears.llm.documents import (
    replace_spans,
    sample_texts,
    apply_text_udf,
    iter_matching_texts,
)
from arrears.llm.planted_entities import Span, is_entity_free, inject_synthetic_entities
from arrears.llm.skip_chain import SkipChain, fit_skip_chain, tokenize
from arrears.session import share

PATTERN_KINDS = ("email", "ip", "card", "phone")
NUM_EXAMPLES = 3_000
EXAMPLE_CHARS = 300

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_RE = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY_RE = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL_RE.pattern}")
_IPV4_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


@dataclass(frozen=True)
class EntityTagger:
    """A fitted model and its entity ``kinds``. Label 0 means no entity, and label ``i`` maps to ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    alphabet: CharacterTable
    model: SkipChain

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex matches, followed by the spans the model tags among the remaining tokens."""
        tokens = tokenize(texts, self.alphabet)
        labels = self.model.labels(tokens)
        doc_offsets = tokens.doc.searchsorted(np.arange(len(texts) + 1))
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for doc_idx, text in iter_matching_texts(texts, "[0-9@]"):
            spans[doc_idx] += find_pattern_spans(text)
            doc_slice = slice(doc_offsets[doc_idx], doc_offsets[doc_idx + 1])
            for _, start, end in spans[doc_idx]:
                labels[doc_slice][
                    tokens.end[doc_slice]
                    .searchsorted(start, "right") : tokens.start[doc_slice]
                    .searchsorted(end)
                ] = 0

        label_bounds = np.flatnonzero(np.diff(labels)) + 1
        for label, first, stop in sorted(
            zip(labels[label_bounds], label_bounds, label_bounds[1:])
        ):
            if label:
                spans[tokens.doc[first]].append(
                    (self.kinds[label - 1], tokens.start[first], tokens.end[stop - 1])
                )
        return spans


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> EntityTagger:
    """Fit a tagger on texts labelled with (kind, start, end) entity spans. The examples should be in random order."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    alphabet = build_unicode_table()
    tokens = tokenize(pa.array([text for text, _ in examples], pa.string()), alphabet)
    labels = np.zeros(len(tokens.doc), np.intp)
    doc_offsets = tokens.doc.searchsorted(np.arange(len(examples) + 1))
    for (_, spans), doc_slice in zip(
        examples, map(slice, doc_offsets, doc_offsets[1:])
    ):
        for kind, start, end in spans:
            labels[doc_slice][
                (tokens.end[doc_slice] > start) & (tokens.start[doc_slice] < end)
            ] = (kinds.index(kind) + 1)
    return EntityTagger(kinds, alphabet, fit_skip_chain(tokens, labels, kinds))


def bootstrap_tagger(
    docs: DataFrame, examples: int = NUM_EXAMPLES, example_chars: int = EXAMPLE_CHARS
) -> EntityTagger:
    """Fit a tagger for an unlabelled corpus by injecting synthetic entities into excerpts of its documents.

    The excerpts are the first ``example_chars`` characters of at most ``examples`` sampled documents.
    """
    excerpts = sample_texts(
        docs.selectExpr("doc_id", f"left(string(text), {example_chars}) AS text"),
        examples,
    )
    base_texts = [
        row.text for row in excerpts.collect() if is_entity_free(row.text)
    ] or [""]
    return fit_tagger(
        [
            inject_synthetic_entities(base_texts[i % len(base_texts)], seed=i)
            for i in range(examples)
        ]
    )


def find_pii(docs: DataFrame, tagger: EntityTagger | None = None) -> DataFrame:
    """Add a ``personal_data`` column of (kind, start, end) spans, in code points with an exclusive end.

    Spans are ordered by kind, with regex-based kinds first, and then by start. Null and empty texts have no spans.
    """
    broadcast_tagger = share(docs.sparkSession, tagger or bootstrap_tagger(docs))
    spans = apply_text_udf(
        lambda texts: pa.array(broadcast_tagger.value.spans(texts), _SPANS_TYPE),
        _SPANS_TYPE,
    )
    return docs.withColumn("personal_data", spans)


def mask_pii(docs: DataFrame, tagger: EntityTagger | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. [EMAIL]. Nulls and texts without PII are unchanged."""
    broadcast_tagger = share(docs.sparkSession, tagger or bootstrap_tagger(docs))

    def mask_text(text: pa.Scalar, spans: list[Span]) -> str | None:
        masks = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
        return replace_spans(text.as_py(), masks) if masks else None

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts, broadcast_tagger.value.spans(texts)), pa.string()
        )

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(mask_batch, pa.string()), "text")
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers."""
    ips = (
        match
        for match in _IPV4_RE.finditer(text)
        if all(map(_is_valid_octet, match[0].split(".")))
    )
    cards = (
        match
        for match in _CARD_RE.finditer(text)
        if _is_card_number(_extract_digits(match[0]))
    )
    phones = (
        match
        for match in _PHONE_RE.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )
    matches_by_kind = zip(PATTERN_KINDS, (_find_emails(text), ips, cards, phones))
    return [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches in linear time by trying only the end of the last match and the start of each local part."""
    position = 0
    while match := _EMAIL_RE.match(text, position) or _EMAIL_AT_BOUNDARY_RE.search(
        text, position
    ):
        position = match.end()
        yield match


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _is_valid_octet(number: str) -> bool:
    return len(number.lstrip("0")) <= 3 and int(number[-3:]) <= 255


def _is_card_number(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
