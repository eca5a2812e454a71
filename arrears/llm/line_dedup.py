"""Corpus-wide exact deduplication of lines, paragraphs and passages embedded in them.

Each segment is normalized and hashed to 128 bits. Each task deduplicates its own segments first, and only its earliest
segment per digest is compared across tasks. This limits skew: a line that makes up a third of the corpus contributes
one row per task to its group. That step shuffles only digests and offsets; the texts are joined back to remove spans.
"""

import re
import unicodedata
from bisect import bisect_left
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from arrears.functions.sql import quoted
from arrears.llm.documents import apply_text_udf
from arrears.llm.groups import with_salt
from arrears.llm.passages import KNOWN_DUPLICATE_DIGEST, find_candidate_passages
from arrears.llm.task_repeats import with_task_repeats
from arrears.session import default_settings
from arrears.sources.workspace import materialize

# Line and paragraph separators. A separator belongs to the segment it ends and is removed with it.
LINES = r"\n"
PARAGRAPHS = r"\n(?:[^\S\n]*+\n)++"
# Where a copied passage may start: after the end of a sentence or line, or before a capitalized word.
SENTENCES = r"\s(?:(?<=[.!?…]\s)|(?<=\n)|(?=[A-ZÀ-Þ][^A-ZÀ-Þ]))|[。！？]"
MIN_CHARS = 1
RUN_CHARS = 100

_FREE_SHUFFLES_AT_ONCE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_UNITS = pa.list_(
    pa.struct({"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()})
)
_CUT = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_WORD = re.compile(r"[^\W_]+")


def deduplicate_text_segments(
    docs: DataFrame,
    separator: str = LINES,
    sentences: str | None = SENTENCES,
    min_chars: int = MIN_CHARS,
    rank: str = "doc_id",
) -> DataFrame:
    """Remove segments that occur earlier in the corpus from each row's ``text``, and list their spans in ``removed``.

    Segments are lines or paragraphs. Unless ``sentences`` is None, each sentence also starts a segment: the shortest
    sequence of sentences with at least ``RUN_CHARS`` characters. This detects a copied passage within an otherwise
    unique line; shorter sequences would match by chance. Every 51-word window is a segment too, so a duplicate of at
    least that length is removed from its first word to its last, regardless of position. Identical windows that
    overlap, as in highly repetitive text, count as one occurrence.

    Segments match if their words are equal after Unicode normalization and case folding. Segments shorter than
    ``min_chars`` characters are ignored, so by default every line with a word is checked, including menus and footers.

    Occurrences are ordered by the ``rank`` expression (ascending, nulls last) and then by offset, so duplicates within
    a text are also removed. Ties between distinct rows are broken by id and hash; identical rows are treated as one
    document and get the same result. Null and empty texts are unchanged. Each span has a ``start`` and an exclusive
    ``end`` in code points of the original text, and adjacent or overlapping spans are merged.
    """
    patterns = re.compile(separator), sentences and re.compile(sentences)
    split_segments = partial(_split_segments, *patterns, max(min_chars, 1))
    row_keys = _row_key_exprs(docs)
    order_exprs = row_keys if rank == "doc_id" else {"rank": rank, **row_keys}
    keyed_docs = docs.selectExpr(
        *(f"{expr} AS {name}" for name, expr in order_exprs.items()), "text"
    )
    segments_col = apply_text_udf(
        lambda texts: pa.array(map(split_segments, texts.to_pylist()), _UNITS), _UNITS
    )
    segments = keyed_docs.select(*order_exprs, F.inline_outer(segments_col)).where(
        "digest IS NOT NULL"
    )
    with default_settings(docs.sparkSession, _FREE_SHUFFLES_AT_ONCE):
        spans = _find_duplicate_spans(
            find_candidate_passages(keyed_docs, min_chars)
        ).union(_find_duplicate_spans(segments))
    removals = spans.groupBy("row_key").agg(
        F.expr("sort_array(flatten(collect_list(spans))) AS spans")
    )

    @F.arrow_udf(from_arrow_type(_CUT))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_remove_spans, texts.to_pylist(), spans), _CUT)

    row_key = f"concat_ws(':', {', '.join(row_keys.values())}) AS row_key"
    joined = docs.selectExpr(row_key, "struct(*) AS row").join(
        removals, "row_key", "left"
    )
    result = joined.withColumn(
        "cut",
        remove_spans_udf(
            F.expr("nvl2(spans, make_valid_utf8(string(row.text)), NULL)"), "spans"
        ),
    )
    columns = {name: f"row.{quoted(name)}" for name in docs.drop("removed").columns}
    return result.selectExpr(
        *(columns | {"text": "coalesce(cut.text, row.text) AS text"}).values(),
        "cut.removed",
    )


def _row_key_exprs(docs: DataFrame) -> dict[str, str]:
    """Return the row key expressions by name.

    Every segment carries the key, so the text hash is added only if ``doc_id`` has duplicates or nulls.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return {"doc_id": "doc_id"}
    return {"doc_id": "doc_id", "text_hash": "xxhash64(string(text))"}


def _find_duplicate_spans(units: DataFrame) -> DataFrame:
    """Materialize the duplicate ``spans`` per ``row_key``, each packed with its start in the upper 32 bits."""
    row_keys = units.drop("rank", "digest", "start", "end").columns
    spans = (
        _repeats(units)
        .groupBy(*row_keys)
        .agg(F.expr("collect_set(bigint(start) << 32 | `end`) AS spans"))
    )
    return materialize(
        spans.select(F.concat_ws(":", *row_keys).alias("row_key"), "spans")
    )


def _repeats(units: DataFrame) -> DataFrame:
    """Return the segments that are not the first occurrence of their digest."""
    order_cols = units.drop("digest", "end").columns
    position_cols = units.drop("rank", "digest", "end").columns
    is_known_duplicate = F.col("is_repeat") | (
        F.col("digest") == KNOWN_DUPLICATE_DIGEST
    )
    flagged = with_task_repeats(units, order_cols, position_cols).withColumn(
        "is_repeat", is_known_duplicate
    )
    # Known duplicates need no ranking, so salt them across partitions to avoid skew.
    salted = with_salt(flagged, ", ".join(position_cols)).withColumn(
        "salt", F.expr("IF(is_repeat, salt, -1)")
    )
    occurrence_rank = F.rank().over(
        Window.partitionBy("digest", "salt").orderBy(*map(F.asc_nulls_last, order_cols))
    )
    return salted.withColumn("standing", occurrence_rank).where(
        "is_repeat OR standing > 1"
    )


def _split_segments(
    separator: re.Pattern, sentences: re.Pattern | None, min_chars: int, text: str
) -> list[tuple]:
    """Split a text into segments and return the (digest, start, end) of each."""
    line_bounds = sorted(
        {0, *(match.end() for match in separator.finditer(text)), len(text)}
    )
    bounds = (
        sorted({*line_bounds, *(match.end() for match in sentences.finditer(text))})
        if sentences
        else line_bounds
    )
    folded = (
        unicodedata.normalize("NFKC", text[start:end]).casefold()
        for start, end in pairwise(bounds)
    )
    parts = [" ".join([*_WORD.findall(part), ""]) for part in folded]
    normalized = "".join(parts)
    offsets = list(accumulate(map(len, parts), initial=0))

    spans = set(pairwise(bisect_left(bounds, bound) for bound in line_bounds))
    if sentences:
        run_chars = max(min_chars, RUN_CHARS)
        spans |= {
            (i, bisect_left(offsets, offsets[i] + run_chars + 1))
            for i, part in enumerate(parts)
            if part
        }
    return [
        (
            xxhash.xxh3_128_digest(normalized[offsets[first] : offsets[last]]),
            bounds[first],
            bounds[last],
        )
        for first, last in spans
        if last < len(bounds) and offsets[last] - offsets[first] > min_chars
    ]


def _remove_spans(
    text: str | None, spans: pa.ListScalar
) -> tuple[str | None, list[tuple[int, int]]]:
    bounds: list[int] = []
    for span in spans.values.to_numpy().tolist() if spans.is_valid else ():
        start, end = divmod(span, 1 << 32)
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    remaining = text and "".join(
        text[lo:hi] for lo, hi in zip([0, *bounds[1::2]], [*bounds[::2], None])
    )
    return remaining, list(zip(bounds[::2], bounds[1::2]))
