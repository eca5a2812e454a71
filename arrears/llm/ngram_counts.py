"""Distributed corpus-wide n-gram counts for blocks of text. No single task or machine holds the full count table.

Each block pre-aggregates its n-grams and sends each distinct one to a shard chosen by its fingerprint. The shard sums
the counts and returns the totals to each block in request order (Brants et al., 2007). This limits skew: a phrase
that makes up a third of the corpus costs its shard one entry per block, like any other phrase.

Words are identified by 64-bit fingerprints and longer n-grams by 56-bit fingerprints. Among n distinct n-grams of the
same length, a fraction of about n / 2^56 therefore collide and have their counts merged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from arrears.functions.arrow import to_binary_array
from arrears.functions.draws import derive_random_bits

# End-of-text token, also used as the context of the first word. It cannot clash with a word, as words are never empty.
END = ""

_REQUEST_SCHEMA = (
    "length int, shard int, block bigint, gaps binary, tails binary, counts binary"
)
_RESPONSE_SCHEMA = "length int, shard int, block bigint, counts binary, counted bigint, distinct_counted bigint"
# The leading bits of sorted fingerprints are delta-encoded; most deltas fit in one byte.
_PREFIX_BITS = 24


class Ngrams(NamedTuple):
    """The distinct n-grams of one length in a block, sorted by ``fingerprints``.

    ``ending_at`` maps each token to the index of the n-gram ending there, or -1 if it would cross a text boundary.
    """

    fingerprints: np.ndarray
    ending_at: np.ndarray


def extract_block_ngrams(
    texts: pa.ChunkedArray, lengths: range
) -> tuple[list[Ngrams], np.ndarray]:
    """Return the n-grams for each of the ``lengths``, and the token count of each text.

    The token sequence is an initial END followed by each text's words (ASCII-lowercased) and a closing END.
    """
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = pa.concat_arrays(
        [pa.array([END]), split_texts.flatten()]
    ).dictionary_encode()
    is_word = encoded.indices.to_numpy()[1:] > 0
    word_counts = np.bincount(
        split_texts.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )
    tokens = np.insert(
        encoded.indices.to_numpy()[1:][is_word], np.append(0, word_counts.cumsum()), 0
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )

    fingerprints, ngram_ids = np.unique(hashes, return_inverse=True)
    tables = (
        [Ngrams(fingerprints, ngram_ids.astype(np.int32)[tokens])]
        if 1 in lengths
        else []
    )
    ngram_hashes = hashes[tokens]
    is_within_text = np.arange(len(tokens)) > 0
    for length in range(2, lengths.stop):
        ngram_hashes = (
            derive_random_bits(np.roll(ngram_hashes, 1), length) ^ hashes[tokens]
        )
        if length in lengths:
            fingerprints, ngram_ids = np.unique(
                ngram_hashes[is_within_text] >> 8, return_inverse=True
            )
            ending_at = np.full(len(tokens), -1, np.int32)
            ending_at[is_within_text] = ngram_ids
            tables.append(Ngrams(fingerprints, ending_at))
        is_within_text = np.roll(is_within_text & (tokens > 0), 1)
    return tables, word_counts + 1


def aggregate_ngram_counts(blocks: DataFrame, lengths: range, shards: int) -> DataFrame:
    """Aggregate (block, text, learn) rows into responses with the training counts of each block's n-grams.

    Summed over all responses, ``counted`` and ``distinct_counted`` give the total and distinct training n-gram counts.
    """

    def build_block_requests(block: pa.Table) -> pa.Table:
        tables, token_counts = extract_block_ngrams(block["text"], lengths)
        is_training = np.append(False, block["learn"].to_numpy().repeat(token_counts))
        requests = [
            _build_requests(*ngrams_and_length, is_training, shards, block["block"][0])
            for ngrams_and_length in zip(tables, lengths)
        ]
        return pa.concat_tables(requests)

    requests = blocks.groupBy("block").applyInArrow(
        build_block_requests, _REQUEST_SCHEMA
    )
    return requests.groupBy("length", "shard").applyInArrow(
        _build_responses, _RESPONSE_SCHEMA
    )


def decode_response_counts(responses: pa.Table, order: int) -> Iterator[np.ndarray]:
    """Decode all responses for one block, yielding the n-gram counts for each length in fingerprint order."""
    for length in range(1, order + 1):
        yield _decode_varints(
            responses.filter(pc.field("length") == length).sort_by("shard")["counts"]
        )


def _suffix_byte_count(length: int) -> int:
    return 5 if length == 1 else 4


def _build_requests(
    ngrams: Ngrams, length: int, is_training: np.ndarray, shards: int, block: pa.Scalar
) -> pa.Table:
    suffix_bytes = _suffix_byte_count(length)
    num_ngrams = len(ngrams.fingerprints)
    prefixes = (ngrams.fingerprints >> 8 * suffix_bytes).astype(np.int64)
    shard_ids = prefixes * min(shards, 1 << _PREFIX_BITS) >> _PREFIX_BITS
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    deltas = np.diff(prefixes, prepend=0)
    bounds = np.append(shard_starts, num_ngrams)
    deltas[shard_starts] = prefixes[shard_starts]
    return pa.table(
        {
            "length": np.full(len(shard_starts), length, np.int32),
            "shard": shard_ids[shard_starts].astype(np.int32),
            "block": pa.repeat(block, len(shard_starts)),
            "gaps": _encode_varints(deltas, bounds),
            "tails": to_binary_array(
                ngrams.fingerprints.view(np.uint8)
                .reshape(-1, 8)[:, :suffix_bytes]
                .ravel(),
                bounds * suffix_bytes,
            ),
            "counts": _encode_varints(
                np.bincount(
                    ngrams.ending_at[is_training] + 1, minlength=num_ngrams + 1
                )[1:],
                bounds,
            ),
        }
    )


def _build_responses(requests: pa.Table) -> pa.Table:
    suffix_bytes = _suffix_byte_count(requests["length"][0].as_py())
    sizes = pc.binary_length(requests["tails"]).to_numpy() // suffix_bytes
    bounds = np.append(0, sizes.cumsum())
    delta_sums = np.append(0, _decode_varints(requests["gaps"]).cumsum())
    fingerprints = (
        delta_sums[1:] - delta_sums[bounds[:-1]].repeat(sizes)
    ) << 8 * suffix_bytes
    fingerprints.view(np.uint8).reshape(-1, 8)[:, :suffix_bytes] = _concat_bytes(
        requests["tails"]
    ).reshape(-1, suffix_bytes)
    ngram_ids, _ = pd.factorize(fingerprints)
    totals = np.bincount(ngram_ids, _decode_varints(requests["counts"])).astype(
        np.int64
    )
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            **{name: requests[name] for name in ("length", "shard", "block")},
            "counts": _encode_varints(totals[ngram_ids], bounds),
            "counted": is_first * totals.sum(),
            "distinct_counted": is_first * np.count_nonzero(totals),
        }
    )


def _concat_bytes(binaries: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(binaries.to_numpy()), np.uint8)


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode the values between consecutive bounds: seven bits per byte, with the top bit as continuation."""
    widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >> shift > 0
    offsets = np.append(0, widths.cumsum())
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more * 128
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, offsets[bounds])


def _decode_varints(binaries: pa.ChunkedArray) -> np.ndarray:
    data = _concat_bytes(binaries)
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.int64)
    widths = np.diff(last_positions, prepend=-1)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = (
            values[pending] << 7 | data[last_positions[pending] - offset] & 127
        )
    return values
