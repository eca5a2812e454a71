"""Shared helpers for the corpus operators: text and row key expressions, and Arrow-based text processing."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from arrears.functions.draws import uniform
from arrears.functions.sql import literal

TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"
# Only duplicate rows share a key, and it is never null, even when doc_id is missing or not unique.
ROW_KEY_EXPR = "concat_ws(':', doc_id, xxhash64(string(text)))"

SLICE_BYTES = 1 << 20


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` once per row regardless of optimizer rewrites."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases A to Z and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def count_matches(text_expr: str, pattern: str) -> str:
    return f"bigint(regexp_count({text_expr}, {literal(pattern)}))"


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items by size into (start, end) slices. A slice exceeds ``limit`` by at most its last item."""
    slice_ids = (sizes.cumsum(dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to whole texts as an Arrow UDF, in slices of about 1 MB to bound memory usage."""

    @F.arrow_udf(from_arrow_type(return_type))
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in slice_bounds(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield func(texts[start:end])

    return text_udf(F.expr(TEXT_EXPR))


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (index, text) for each text that matches ``pattern``, using Arrow's linear-time regex engine."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) spans. Overlaps are merged and use the earliest, then longest, span's value."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda span: (span[0], -span[1])
    ):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def sample_texts(docs: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample the ``text`` of at most ``max_rows`` documents by ID, so the result is independent of partitioning."""
    randomized_df = docs.selectExpr(f"{uniform(seed, 'doc_id')} AS draw", "text")
    candidates_df = randomized_df.where(
        F.col("draw") < 2 * max_rows / max(docs.count(), 1)
    )
    return (
        candidates_df.orderBy("draw", "text")
        .limit(max_rows)
        .selectExpr(f"{TEXT_EXPR} AS text")
    )
