"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so exact copies cost one row. The bits are partitioned into radius + 2 blocks; two
fingerprints within the Hamming radius match on at least two blocks, so they share the bucket for that pair of blocks.
Oversized buckets are split by applying the same pigeonhole argument to the remaining bits, which loses no edges.
Fingerprints in a bucket are compared by bit slicing, each bucket emits only a spanning forest of its edges, and the
forests are merged by distributed connected components.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.sql import array, quoted
from arrears.llm.bit_slices import FINGERPRINT_BITS, find_hamming_pairs
from arrears.llm.components import connected_components, merge_roots
from arrears.llm.documents import ROW_KEY_EXPR, apply_text_udf
from arrears.llm.groups import salted_left_join, with_group_aggregates
from arrears.sources.tables import create_small_df
from arrears.sources.workspace import broadcast_if_small, materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
BUCKET_ROWS = 4_096


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Fingerprints are connected if they differ in at most ``radius`` bits. A bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, so a tie gives 0. Words are split on ASCII whitespace, and only A to Z
    are lowercased. A text with too few words forms a single shingle; a null text or one with no words has fingerprint
    0. Rows with a null id are connected like any other, and ``component_id`` is null only if every id in the group is.
    """
    grouped_df = _assign_duplicate_groups(docs, shingle_words, radius, bucket_rows)
    labelled_df = with_group_aggregates(
        materialize(grouped_df), ["group"], ["min(doc_id) AS component_id"], "row_key"
    )
    return labelled_df.select("row_key", "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the smallest id, nulls last."""
    first_row_key = F.expr(
        "min(struct(doc_id IS NULL, doc_id, row_key)).row_key AS row_key"
    )
    keep_df = (
        _assign_duplicate_groups(docs, shingle_words, radius, BUCKET_ROWS)
        .groupBy("group")
        .agg(first_row_key)
    )
    # The input may contain duplicate rows. Spark prunes them map-side, before the only shuffle of the texts.
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie_break"))
    metadata_json = F.to_json(
        F.struct(
            F.lit(0), *(docs[name] for name in map(quoted, docs.drop("text").columns))
        )
    )
    keyed_df = docs.select(
        F.expr(f"{ROW_KEY_EXPR} AS row_key"),
        F.struct("*").alias("row"),
        F.hash(metadata_json).alias("tie_break"),
    )
    return (
        keyed_df.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .join(keep_df, "row_key", "semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.int64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def build_hamming_edges(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges (a, b) between ``fingerprint`` values that give the same components as all pairs within the radius."""
    if not 0 <= radius <= FINGERPRINT_BITS - 2 or bucket_rows < 2**radius:
        raise ValueError(
            "The radius must be from 0 to 62, and a bucket must hold 2^radius rows"
        )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_rows = np.zeros((3, 0), np.int64)
        for batch in filter(len, batches):
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            last_bucket_start = np.flatnonzero((rows[:2] == rows[:2, -1:]).all(axis=0))[
                0
            ]
            yield _link_to_roots(rows[:, :last_bucket_start], radius)
            pending_rows = rows[:, last_bucket_start:]
        yield _link_to_roots(pending_rows, radius)

    buckets_df = _build_buckets(
        materialize(fingerprints_df.select("fingerprint").distinct()),
        radius,
        bucket_rows,
    )
    sorted_df = buckets_df.repartition("mask", "key").sortWithinPartitions(
        "mask", "key", "fingerprint"
    )
    return sorted_df.select("mask", "key", "fingerprint").mapInArrow(
        emit_edges, "a bigint, b bigint"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with a ``group`` column that identifies its connected component."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    fingerprint_col = apply_text_udf(compute_fingerprints, pa.int64()).alias(
        "fingerprint"
    )
    hashed_df = materialize(
        docs.select(F.expr(ROW_KEY_EXPR).alias("row_key"), "doc_id", fingerprint_col)
    )
    components_df = connected_components(
        build_hamming_edges(hashed_df, radius, bucket_rows)
    ).withColumnRenamed("node", "fingerprint")
    group_expr = "named_struct('linked', component IS NOT NULL, 'name', coalesce(component, fingerprint)) AS `group`"
    return salted_left_join(
        hashed_df, components_df, ["fingerprint"], "row_key"
    ).selectExpr(*hashed_df.columns, group_expr)


def _build_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded buckets, identified by a bit ``mask`` and the masked value ``key``.

    Splitting terminates because a bucket with n free bits can't hold more than 2^n distinct fingerprints.
    """
    initial_masks = array(f"bigint({mask})" for mask in _expand_mask(0, radius, 2))
    pending_df = fingerprints_df.selectExpr(
        f"explode({initial_masks}) AS wider", "fingerprint"
    )
    bucket_dfs = []
    while True:
        pending_df = pending_df.selectExpr(
            "wider AS mask", "fingerprint & wider AS key", "fingerprint"
        )
        oversized_df = broadcast_if_small(
            pending_df.groupBy("mask", "key").count().filter(f"count > {bucket_rows}")
        )
        bucket_dfs.append(pending_df.join(oversized_df, ["mask", "key"], "anti"))
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, bucket_dfs)
        splits = [
            (mask, wider_mask)
            for mask in masks
            for wider_mask in _expand_mask(mask, radius, 1)
        ]
        splits = F.broadcast(
            create_small_df(
                pending_df.sparkSession, splits, "mask bigint, wider bigint"
            )
        )
        pending_df = materialize(
            pending_df.join(oversized_df, ["mask", "key"], "semi")
        ).join(splits, "mask")


def _expand_mask(mask: int, radius: int, n_matching_blocks: int) -> list[int]:
    """Return wider masks such that two fingerprints within the radius that match on ``mask`` match on at least one."""
    free_bits = [
        int(bit) for bit in np.int64(1) << np.arange(FINGERPRINT_BITS) if not mask & bit
    ]
    blocks = [
        sum(free_bits[i :: radius + n_matching_blocks])
        for i in range(radius + n_matching_blocks)
    ]
    return [
        mask + sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_matching_blocks)
    ]


def _link_to_roots(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to its root, given complete, sorted (mask, key, fingerprint) buckets."""
    values = np.ascontiguousarray(rows[2])
    indices = np.arange(rows.shape[1])
    bucket_ends = np.append(
        np.flatnonzero(np.diff(rows[:2]).any(axis=0)) + 1, len(values)
    )
    roots = indices.copy()
    for left, right in find_hamming_pairs(
        values.view(np.uint64),
        bucket_ends.repeat(np.diff(bucket_ends, prepend=0)),
        radius,
    ):
        roots = merge_roots(roots, left, right)
    return pa.record_batch(
        {"a": values[roots != indices], "b": values[roots[roots != indices]]}
    )
