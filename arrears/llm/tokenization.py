"""Byte-level BPE for DataFrames: encoding, decoding, and incrementally updating stored token ids after an edit.

The vocabulary is broadcast and rows are processed independently, without a shuffle. There are no special tokens.
"""

import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.arrow import to_list_array
from arrears.llm.byte_pairs import PrefixTable, Vocabulary
from arrears.llm.documents import SLICE_BYTES, slice_bounds, apply_text_udf
from arrears.llm.pieces import build_pretokenizer_classes, pretokenize
from arrears.session import share

RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_TOKENS = 1_000_000
# Safe split point: no piece spans the start of a whitespace run, and text before it doesn't affect tokens after it.
_BOUNDARY_PATTERN = r"(?<=\S)\s"
_MAX_CACHE_BYTES = 4 << 20
_ROUND_TRIP_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.binary()})


class Encoder(dict[bytes, bytes]):
    """BPE encoder with a size-bounded cache that maps recent pieces to their packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._table = PrefixTable(vocabulary)
        self._classes = build_pretokenizer_classes()
        self._remembered = 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._remembered > _MAX_CACHE_BYTES:
            self.clear()
            self._remembered = 0
        self._remembered += len(piece)
        self._table.rewrite(piece)
        packed_ids = self[piece] = array("i", self._table.ids()).tobytes()
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Distinct pieces are sorted so that each reuses prefixes from the previous one."""
        pieces, text_offsets = pretokenize(texts, self._classes)
        pieces = pieces.dictionary_encode()
        order = pc.sort_indices(pieces.dictionary).to_numpy()
        packed_ids = list(
            map(self.__getitem__, pieces.dictionary.take(order).to_numpy(False))
        )
        ids = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32),
            np.fromiter(map(len, packed_ids), np.int32) // 4,
        )
        ids = ids.take(order.argsort()[pieces.indices])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


class Tokenizer:
    """DataFrame tokenizer backed by a vocabulary that is broadcast to the executors."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._encoder = share(spark, Encoder(vocabulary))
        self._spellings = share(spark, pa.array(vocabulary.spellings(), pa.binary()))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a rank file from the machine that submits the job. Defaults to the file in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        ) as lines:
            vocabulary = Vocabulary.from_lines(lines)
        if max(vocabulary.ids.values()) >= MAX_TOKENS:
            raise ValueError(
                f"A vocabulary is broadcast, so it may have at most {MAX_TOKENS} tokens"
            )
        return cls(spark, vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with each row's token ids. Null or empty text yields no tokens."""
        encoder = self._encoder
        return docs.withColumn(
            "ids",
            apply_text_udf(
                lambda texts: encoder.value.encode(texts), pa.list_(pa.int32())
            ),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, which is null if ``ids`` is null or has an unknown id."""
        token_bytes = self._spellings

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for start, end in slice_bounds(
                    id_lists.value_lengths().to_numpy(), SLICE_BYTES
                ):
                    yield _decode_tokens(token_bytes.value, id_lists[start:end])

        return encoded_df.withColumn(
            "decoded", decode_ids(F.expr("coalesce(ids, array(-1))"))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
        encoder = self._encoder
        token_bytes = self._spellings

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode_tokens(token_bytes.value, ids)],
                fields=list(_ROUND_TRIP_TYPE),
            )

        result_col = apply_text_udf(encode_and_decode, _ROUND_TRIP_TYPE)
        return docs.drop("ids", "decoded").select(
            "*", F.inline_outer(F.array(result_col))
        )

    def edit(self, edits: DataFrame) -> DataFrame:
        """Apply the edit in each (ids, start, end, replacement) row and update ``ids`` to match the edited text.

        ``start`` and ``end`` are code point offsets, clamped to the text. Null means the end of the text, so two nulls
        append. Null ids and a null replacement are treated as empty. Only words adjacent to the edit are re-encoded.
        """
        encoder = self._encoder
        token_bytes = self._spellings

        @F.arrow_udf("array<int>")
        def apply_edits(
            ids: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
        ) -> pa.Array:
            rows = zip(
                ids, starts.to_pylist(), ends.to_pylist(), replacements.to_pylist()
            )
            results = [
                _retokenize_edit(
                    encoder.value, token_bytes.value, old_ids.values, *edit
                )
                for old_ids, *edit in rows
            ]
            return pa.array(results, pa.list_(pa.int32()))

        input_exprs = (
            "coalesce(ids, array())",
            "bigint(start)",
            "bigint(`end`)",
            "coalesce(replacement, '')",
        )
        return edits.withColumn("ids", apply_edits(*map(F.expr, input_exprs)))


def _decode_tokens(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    return pc.binary_join(
        to_list_array(
            token_bytes.take(pc.if_else(in_range, ids, None)),
            id_lists.value_lengths().to_numpy(),
        ),
        b"",
    )


def _retokenize_edit(
    encoder: Encoder,
    token_bytes: pa.Array,
    ids: pa.Array,
    start: int | None,
    end: int | None,
    replacement: str,
) -> np.ndarray:
    tokens = token_bytes.take(ids).to_pylist()
    text = b"".join(tokens).decode()
    start = len(text) if start is None else min(max(start, 0), len(text))
    end = len(text) if end is None else min(max(end, start), len(text))
    prev_boundary = regex.search(f"(?r){_BOUNDARY_PATTERN}", text, endpos=start)
    next_boundary = regex.search(_BOUNDARY_PATTERN, text, pos=end + 1)
    span_start = prev_boundary.start() if prev_boundary else 0
    span_end = next_boundary.start() if next_boundary else len(text)
    byte_offsets = list(accumulate(map(len, tokens), initial=0))
    token_start, token_end = (
        byte_offsets.index(len(text[:position].encode()))
        for position in (span_start, span_end)
    )
    span_ids = encoder.encode(
        pa.array([text[span_start:start] + replacement + text[end:span_end]])
    ).flatten()
    return np.concatenate(
        [ids[:token_start], span_ids, ids[token_end:]], dtype=np.int32
    )
