"""Candidate generation for duplicate passages: windows of ``PASSAGE_WORDS`` words at any position in a text.

A passage's anchor is the minimum hash of its word shingles (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Consecutive passages with the same anchor form a run, so anchors are cheap to compare across the corpus. Identical
passages have identical anchors, so hashing only the passages with a repeated anchor misses no duplicates.

Copied text splits into the same runs as its source, except at its two ends. A run that appears verbatim in an earlier
row is a duplicate as a whole and is represented by that row, so only the remaining runs are compared per passage.
"""

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.functions.arrow import to_binary_array
from arrears.functions.draws import derive_random_bits
from arrears.llm.characters import to_code_points
from arrears.llm.documents import (
    SLICE_BYTES,
    TEXT_EXPR,
    concat_ranges,
    slice_bounds,
    apply_text_udf,
)
from arrears.llm.groups import with_salt
from arrears.llm.task_repeats import with_task_repeats
from arrears.session import share
from arrears.sources.workspace import broadcast_if_small

PASSAGE_WORDS = 51
# Sentinel digest for a span that is already known to occur earlier.
KNOWN_DUPLICATE_DIGEST = b""

# The sliding minimum over 32 hashes is computed by doubling the window size at each step.
_ANCHOR_OFFSETS = (1, 2, 4, 8, 16)
_ANCHOR_WORDS = PASSAGE_WORDS - sum(_ANCHOR_OFFSETS)
_POSITION_MULTIPLIERS = np.full(_ANCHOR_WORDS, 0x9E3779B97F4A7C15, np.uint64).cumprod()
_PASSAGE_RUNS_TYPE = pa.list_(
    pa.struct(
        {
            "anchor": pa.int64(),
            "digest": pa.binary(),
            "first": pa.int64(),
            "length": pa.int64(),
        }
    )
)
_OTHER, _LETTER, _MARK = range(3)


class _TokenizedTexts(NamedTuple):
    """The words of a batch of texts: newline-terminated ``folded`` bytes, and each word's ``text`` index and span."""

    folded: bytes
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_candidate_passages(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per candidate duplicate passage, with ``digest``, ``start`` and ``end`` replacing ``text``.

    The other columns of ``docs`` define the row order, and all except ``rank`` form the row key. Runs that appear in an
    earlier row are returned whole, with ``KNOWN_DUPLICATE_DIGEST`` as their digest. Passages shorter than
    ``min_chars`` characters are skipped.
    """
    key_schema = docs.drop("text").schema
    char_classes = share(docs.sparkSession, _classes())
    schema = StructType(
        [*key_schema, *StructType.fromDDL("digest binary, start int, `end` int")]
    ).toNullable()

    def expand_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                rows = batch[start:end]
                words = _tokenize_words(rows["text"], char_classes.value)
                for text_ids, *span_cols in (
                    _expand_passage_runs(words, rows["undecided"]),
                    _merge_duplicate_runs(words, rows["copied"]),
                ):
                    yield pa.record_batch(
                        [
                            *rows.select(key_schema.names).take(text_ids).columns,
                            *span_cols,
                        ],
                        schema.names,
                    )

    row_keys = docs.drop("rank", "text").columns
    join_key = F.struct(*row_keys).alias("owner")
    runs_col = apply_text_udf(
        lambda texts: _extract_passage_runs(texts, char_classes.value, min_chars),
        _PASSAGE_RUNS_TYPE,
    )
    runs = docs.select(*key_schema.names, F.inline_outer(runs_col)).filter(
        "anchor IS NOT NULL"
    )
    candidate_runs = _find_duplicate_runs(runs, key_schema.names, row_keys).withColumn(
        "stretch", F.expr("first << 32 | length")
    )
    runs_by_doc = candidate_runs.groupBy(join_key).agg(
        F.expr("sort_array(collect_set(stretch) FILTER (WHERE is_repeat)) AS copied"),
        F.expr(
            "sort_array(collect_set(stretch) FILTER (WHERE NOT is_repeat)) AS undecided"
        ),
    )
    candidate_docs = docs.select("*", join_key).join(
        broadcast_if_small(runs_by_doc), "owner"
    )
    return candidate_docs.selectExpr(
        *key_schema.names, f"{TEXT_EXPR} AS text", "copied", "undecided"
    ).mapInArrow(expand_runs, schema)


def _find_duplicate_runs(
    runs: DataFrame, order_cols: list[str], row_keys: list[str]
) -> DataFrame:
    """Return runs that appear in an earlier row, flagged ``is_repeat``, and other runs that may contain duplicates.

    An unflagged run is a candidate if it shares its anchor with another unflagged run, or is long enough to contain
    the same passage twice. To avoid skew on frequent anchors, runs are counted per anchor and salt, and only one run
    per salt is compared across salts.
    """
    # Identical runs get the same salt, except for duplicates already flagged within their own task.
    salt_expr = f"digest, IF(is_repeat, xxhash64({', '.join(row_keys)}), 0)"
    salted = with_salt(
        with_task_repeats(runs, order_cols, row_keys), salt_expr
    ).repartition("anchor", "salt")
    digest_window = Window.partitionBy("anchor", "salt", "digest").orderBy(
        *map(F.asc_nulls_last, order_cols)
    )
    flagged = salted.withColumn(
        "is_repeat", F.col("is_repeat") | (F.rank().over(digest_window) > 1)
    )

    salt_window = Window.partitionBy("anchor", "salt")
    unflagged_count = F.count_if(~F.col("is_repeat"))
    shares_anchor = unflagged_count.over(salt_window) > 1
    running_window = salt_window.orderBy("digest").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = flagged.withColumns(
        {"shared": shares_anchor, "no": unflagged_count.over(running_window)}
    )
    regrouped = counted.withColumn(
        "salt", F.expr("IF(no = 1 AND NOT is_repeat, -1, salt)")
    ).withColumn("met", shares_anchor)
    return regrouped.filter(f"is_repeat OR shared OR met OR length > {PASSAGE_WORDS}")


def _classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter or number, a combining mark, or other."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in ((_LETTER, r"[\p{L}\p{N}]+"), (_MARK, r"\p{M}+")):
        for match in regex.finditer(pattern, characters):
            char_classes[slice(*match.span())] = char_class
    return char_classes


def _tokenize_words(texts: pa.Array, char_classes: np.ndarray) -> _TokenizedTexts:
    """Split texts into normalized words: sequences of letters and numbers, including their combining marks."""
    codes, separator_positions = to_code_points(texts, " ")
    classes = char_classes.take(codes)
    if (is_mark := classes == _MARK).any():
        classes = classes[np.maximum.accumulate(np.arange(len(classes)) * ~is_mark)]
    keep_mask = classes == _LETTER
    codes = codes.copy()
    start, end = (np.flatnonzero(np.diff(keep_mask)) + 1).reshape(-1, 2).T
    keep_mask[end], codes[end] = True, ord("\n")
    folded = (
        unicodedata.normalize("NFKC", codes[keep_mask].tobytes().decode("utf-32-le"))
        .casefold()
        .encode()
    )
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(folded, np.uint8) == ord("\n")) + 1
    )
    text_ids = np.arange(len(texts)).repeat(
        np.diff(start.searchsorted(separator_positions))
    )
    return _TokenizedTexts(
        folded,
        offsets,
        text_ids,
        *(
            (bound - separator_positions[text_ids] - 1).astype(np.int32)
            for bound in (start, end)
        ),
    )


def _extract_passage_runs(
    texts: pa.Array, char_classes: np.ndarray, min_chars: int
) -> pa.Array:
    """Return each text's runs as (anchor, digest, first word index, passage count)."""
    words = _tokenize_words(texts, char_classes)
    if len(words.text) < PASSAGE_WORDS:
        return pa.array([[]] * len(texts), _PASSAGE_RUNS_TYPE)
    # Anchors only select candidates, so hashing the first eight bytes of each word is enough.
    prefixes = np.ndarray(len(words.folded), "<u8", words.folded + bytes(7), strides=1)[
        words.offsets[:-1]
    ]
    prefixes <<= (64 - 8 * np.diff(words.offsets).clip(max=8)).astype(np.uint64)
    anchors = np.correlate(derive_random_bits(prefixes, 0), _POSITION_MULTIPLIERS).view(
        np.int64
    )
    for offset in _ANCHOR_OFFSETS:
        anchors = np.minimum(anchors[:-offset], anchors[offset:])

    passages = np.flatnonzero(
        words.text[: 1 - PASSAGE_WORDS] == words.text[PASSAGE_WORDS - 1 :]
    )
    if min_chars > PASSAGE_WORDS:
        char_offsets = np.append(
            0, (np.frombuffer(words.folded, np.uint8) & 0xC0 != 0x80).cumsum()
        )[words.offsets]
        passages = passages[
            char_offsets[passages + PASSAGE_WORDS] - char_offsets[passages] > min_chars
        ]
    run_starts = np.flatnonzero(
        (np.diff(passages, prepend=-2) > 1)
        | (anchors[passages] != anchors[passages - 1])
    )
    first = passages[run_starts]
    bounds = words.text.searchsorted(np.arange(len(texts) + 1))
    length = np.diff(run_starts, append=len(passages))
    digests = pa.array(
        _hash_word_windows(words, first, length + PASSAGE_WORDS - 1),
        pa.binary(),
        size=len(first),
    )
    columns = anchors[first], digests, first - bounds[words.text[first]], length
    runs = pa.StructArray.from_arrays(
        columns, fields=list(_PASSAGE_RUNS_TYPE.value_type)
    )
    return pa.ListArray.from_arrays(first.searchsorted(bounds).astype(np.int32), runs)


def _hash_word_windows(
    words: _TokenizedTexts, first: np.ndarray, num_words: np.ndarray | int
) -> Iterator[bytes]:
    """Compute a 128-bit digest for each window of ``num_words`` words starting at ``first``."""
    spans = map(
        slice,
        words.offsets[first].tolist(),
        (words.offsets[first + num_words] - 1).tolist(),
    )
    return map(xxhash.xxh3_128_digest, map(words.folded.__getitem__, spans))


def _located(words: _TokenizedTexts, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each text's runs into batch-wide first word indices and passage counts."""
    first, length = np.divmod(runs.flatten().to_numpy(), 1 << 32)
    text_ids = np.arange(len(runs)).repeat(runs.value_lengths().to_numpy())
    return words.text.searchsorted(text_ids) + first, length


def _merge_duplicate_runs(words: _TokenizedTexts, runs: pa.Array) -> tuple:
    """Merge contiguous runs and return the text index, ``KNOWN_DUPLICATE_DIGEST``, start and end of each span."""
    first, length = _located(words, runs)
    is_span_start = first != np.roll(first + length, 1)
    first, last = (
        first[is_span_start],
        (first + length)[np.roll(is_span_start, -1)] + PASSAGE_WORDS - 2,
    )
    return (
        words.text[first],
        pa.repeat(KNOWN_DUPLICATE_DIGEST, len(first)),
        words.start[first],
        words.end[last],
    )


def _expand_passage_runs(words: _TokenizedTexts, runs: pa.Array) -> tuple:
    """Return the text index, digest, start and end of each passage in the runs, merging identical ones that overlap."""
    first = concat_ranges(*_located(words, runs))
    digest_halves = np.frombuffer(
        b"".join(_hash_word_windows(words, first, PASSAGE_WORDS)), np.uint64
    ).reshape(-1, 2)

    order = digest_halves[:, 0].argsort(kind="stable")
    first = first[order]
    digest_halves = digest_halves[order]
    is_span_start = np.ones(len(order), bool)
    is_span_start[1:] = (digest_halves[1:] != digest_halves[:-1]).any(axis=1) | (
        np.diff(first) >= PASSAGE_WORDS
    )
    first, last = (
        first[is_span_start],
        first[np.roll(is_span_start, -1)] + PASSAGE_WORDS - 1,
    )
    digests = to_binary_array(
        digest_halves[is_span_start].ravel().view(np.uint8),
        16 * np.arange(len(first) + 1),
    )
    return words.text[first], digests, words.start[first], words.end[last]
