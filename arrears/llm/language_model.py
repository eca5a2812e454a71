"""Document scoring with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it is neither collected nor broadcast. Documents are stored in blocks of bounded
size. Each block fetches corpus-wide counts for only the n-grams it contains, builds that part of the backoff
automaton, and uses it to score its texts. The blocks are bucketed, so only the counts are shuffled, never the text.
Counts are exchanged in two phases, lower-order n-grams first and then the highest order, and the first phase's
shuffle files are cleaned up before the second starts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.llm.backoff_automaton import Automaton, unigram_probability
from arrears.llm.documents import TEXT_EXPR
from arrears.llm.ngram_counts import (
    extract_block_ngrams,
    decode_response_counts,
    aggregate_ngram_counts,
)
from arrears.session import default_settings, task_slots
from arrears.sources.workspace import bucketed, materialize

ORDER = 3
PRIOR_WEIGHT = 300.0
BLOCK_BYTES = 5 << 20

_SCORES_SCHEMA = "learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def score_documents(
    docs: DataFrame,
    learn: Column,
    order: int = ORDER,
    prior: float = PRIOR_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``learn`` is true, and return the ``doc_id`` and scores of every row.

    A text is tokenized into ASCII-lowercased words plus one end token; a null or empty text has only the end token.
    ``n_known`` counts the text's in-vocabulary tokens and ``train_tokens`` counts all training tokens. ``score`` is
    the log10 probability of the text, and ``base_score`` is the same under the unigram model. Duplicate rows each
    count towards training. If there is no training data, both scores are 0.
    """
    if order < 1 or prior <= 0:
        raise ValueError(
            "A language model needs an order of at least 1 and a positive prior"
        )
    spark = docs.sparkSession
    observation = Observation()
    lengths = range(1, order + 1)
    df = docs.select(
        "doc_id",
        F.expr(TEXT_EXPR).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    df = _assign_blocks(df, block_bytes).observe(
        observation, F.expr("sum(octet_length(text) + 1) AS bytes")
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tables, doc_lengths = extract_block_ngrams(block["text"], lengths)
        counts = list(decode_response_counts(responses, order))
        tokens = tables[0].ending_at

        def sum_per_doc(token_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(token_values, doc_lengths.cumsum() - doc_lengths + 1)

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "learn": block["learn"],
                "n_tokens": doc_lengths,
                "n_known": sum_per_doc(np.sign(counts[0])[tokens]),
                "train_tokens": np.full(len(doc_lengths), totals[0]),
                "base_score": sum_per_doc(
                    np.log10(unigram_probability(counts[0], *totals))[tokens]
                ),
                "score": sum_per_doc(
                    Automaton.from_counts(tables, counts, totals, prior).traverse(
                        tokens
                    )
                ),
            }
        )

    with bucketed(df, "block") as blocks, default_settings(
        spark, _EAGER_SHUFFLE_CLEANUP_CONF
    ):
        num_shards = max(
            math.ceil((observation.get["bytes"] or 0) / block_bytes), task_slots(spark)
        )
        lower_order = materialize(
            aggregate_ngram_counts(blocks, lengths[:-1] or lengths, num_shards)
        )
        unigrams = lower_order.filter("length = 1")
        totals = tuple(
            unigrams.selectExpr(
                "coalesce(sum(counted), 0)", "coalesce(sum(distinct_counted), 0)"
            ).first()
        )
        ngrams = (
            lower_order.union(aggregate_ngram_counts(blocks, lengths[-1:], num_shards))
            if order > 1
            else lower_order
        )
        schema = StructType([df.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)])
        return materialize(
            blocks.groupBy("block")
            .cogroup(ngrams.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


def _assign_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Add a ``block`` ID that groups each partition's consecutive rows into about ``block_bytes`` of text."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        offset = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
            yield batch.append_column(
                "block",
                pa.array(
                    first_block + (offset + sizes.cumsum() - sizes) // block_bytes
                ),
            )
            offset += sizes.sum()

    return df.mapInArrow(add_block_ids, StructType([*df.schema]).add("block", "long"))
