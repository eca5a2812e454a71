"""Find and remove documents that contain exact or near-exact copies of benchmark passages.

The benchmark's q-gram index is broadcast, so documents are searched without a shuffle. A benchmark too large for one
index is hash-partitioned into shards of bounded size, and the corpus is scanned once per shard.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arrears.llm.documents import ROW_KEY_EXPR, SLICE_BYTES, TEXT_EXPR, slice_bounds
from arrears.llm.qgram_filter import MatchRule, QgramIndex
from arrears.session import share
from arrears.sources.workspace import broadcast_if_small, materialize

MAX_INDEX_BYTES = 2 << 20

_MATCH_COLUMNS = ("n_windows", "n_matched", "edits", "start", "end")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per matching pair of a document and a ``benchmark`` item (item_id, text).

    Each row has the document's ``row_key`` and ``doc_id``, the ``item_id``, the item's ``n_windows`` and
    ``n_matched``, the minimum ``edits`` of any matched window, and the ``start`` and ``end`` of the matches in code
    points. Null and empty texts on either side never match, and benchmark items are deduplicated. Each index shard
    holds about ``index_bytes`` of benchmark text.
    """
    items = materialize(
        benchmark.selectExpr("item_id", f"{TEXT_EXPR} AS text").distinct()
    )
    num_shards = math.ceil(
        items.selectExpr("coalesce(sum(octet_length(text) + 1), 1)").first()[0]
        / index_bytes
    )
    keyed_docs = docs.selectExpr(
        f"{ROW_KEY_EXPR} AS row_key", "doc_id", f"{TEXT_EXPR} AS text"
    )
    shard_matches = (
        _find_benchmark_matches(
            keyed_docs, items.filter(f"pmod(xxhash64(*), {num_shards}) = {shard}"), rule
        )
        for shard in range(num_shards)
    )
    return reduce(DataFrame.union, shard_matches)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``leaks`` (``find_contamination`` matches, by item)."""
    match_struct = F.struct("item_id", *_MATCH_COLUMNS)
    matches = (
        find_contamination(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set(match_struct)).alias("leaks"))
    )
    flagged = docs.selectExpr("doc_id", f"{ROW_KEY_EXPR} AS row_key").join(
        broadcast_if_small(matches), "row_key", "left"
    )
    return flagged.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the documents that match no benchmark item."""
    contaminated_keys = broadcast_if_small(
        find_contamination(docs, benchmark, rule).select("row_key").distinct()
    )
    keyed_docs = docs.selectExpr(f"{ROW_KEY_EXPR} AS row_key", "struct(*) AS document")
    return keyed_docs.join(contaminated_keys, "row_key", "anti").select("document.*")


def _find_benchmark_matches(
    keyed_docs: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    items_table = items.toArrow()
    broadcast_index = share(
        keyed_docs.sparkSession,
        (
            QgramIndex(items_table["text"], rule),
            items_table["item_id"].combine_chunks(),
        ),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast_index.value
        for batch in batches:
            for start, end in slice_bounds(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                matches = index.search(batch["text"][start:end])
                keys = batch.select(["row_key", "doc_id"]).take(
                    matches["text"].to_numpy() + start
                )
                match_arrays = [
                    pa.array(matches[name], pa.int64()) for name in _MATCH_COLUMNS
                ]
                yield pa.record_batch(
                    [
                        *keys.columns,
                        item_ids.take(matches["item"].to_numpy()),
                        *match_arrays,
                    ],
                    schema.names,
                )

    match_fields = (StructField(name, LongType()) for name in _MATCH_COLUMNS)
    schema = StructType(
        [
            keyed_docs.schema["row_key"],
            keyed_docs.schema["doc_id"],
            items.schema["item_id"],
            *match_fields,
        ]
    )
    try:
        return materialize(keyed_docs.mapInArrow(search_partition, schema))
    finally:
        broadcast_index.destroy()
