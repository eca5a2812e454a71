"""Approximate matching of benchmark windows using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A window of w characters that occurs with at most k edits preserves at least w + 1 - q(k + 1) of its q-grams, and they
lie on k + 1 adjacent diagonals. Diagonals are grouped into bands that overlap by k, so one band contains them all.
Only (window, band) pairs that reach this hit threshold are verified with a banded alignment. The filter is lossless.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from arrears.llm.characters import (
    ALPHANUMERIC,
    SPACE,
    to_code_points,
    build_unicode_table,
)
from arrears.llm.documents import concat_ranges

_MOST_HITS = 1 << 21
_ALIGNMENTS_AT_ONCE = 1 << 12
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Sentinel that separates texts and never matches a character in any of them.
_NOTHING = 0


@dataclass(frozen=True)
class MatchRule:
    """Matching parameters. An item has leaked if a window occurs with at most ``error_rate`` edits per character.

    Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to one space.
    Windows are ``window`` characters long and start every ``stride`` characters; the last one is aligned with the end
    of the item. A shorter item forms a single window. Items with fewer than ``shortest`` characters are never
    reported, since they could match by chance. ``q`` affects only performance.

    To detect short quotes from anywhere in an item, a window also starts at each word. It ends after ``quote_words``
    words or ``window`` characters, whichever comes first, and must also have at least ``shortest`` characters.
    """

    window: int = 100
    stride: int = 20
    shortest: int = 30
    error_rate: float = 0.1
    q: int = 7
    quote_words: int = 13

    def __post_init__(self) -> None:
        if (
            not 0 < self.shortest <= self.window
            or min(self.stride, self.quote_words) < 1
            or self.error_rate < 0
        ):
            raise ValueError(
                "Windows need positive lengths and strides, and the error rate can't be negative"
            )
        if self.least_hits(np.arange(self.shortest, self.window + 1)).min() < 1:
            raise ValueError(
                "With so many edits a match might share no q-gram; lower q or the error rate"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.int64(lengths * self.error_rate + 1e-9)

    def least_hits(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)

    @property
    def band_step(self) -> int:
        """Number of diagonals between band starts, a power of two. Adjacent bands overlap by the edit budget."""
        return 2 << int(self.edits(self.window)).bit_length()

    @property
    def band_width(self) -> int:
        return self.band_step + int(self.edits(self.window))


class _NormalizedTexts(NamedTuple):
    """Normalized code points, the source position of each one, and the start offset of each source text."""

    codes: np.ndarray
    sources: np.ndarray
    origins: np.ndarray


class QgramIndex:
    """Index of the windows and q-grams of a set of benchmark items."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        alphabet = build_unicode_table()
        self._rule = rule
        self._folding = np.where(
            alphabet.classes & ALPHANUMERIC > SPACE, alphabet.lower, ord(" ")
        )
        self._codes, source_pos, text_offsets = self._fold(items)

        alnum_pos = np.flatnonzero(self._codes > ord(" "))
        bounds = source_pos[alnum_pos].searchsorted(text_offsets)
        item = np.flatnonzero(np.diff(bounds))
        start, length = (
            alnum_pos[bounds[item]],
            alnum_pos[bounds[item + 1] - 1] + 1 - alnum_pos[bounds[item]],
        )
        item, start, length = (
            column[length >= rule.shortest] for column in (item, start, length)
        )
        size = length.clip(max=rule.window)
        n_windows = -((size - length) // rule.stride) + 1
        offset = concat_ranges(np.zeros_like(n_windows), n_windows) * rule.stride
        strided = start.repeat(n_windows) + np.minimum(
            offset, (length - size).repeat(n_windows)
        ), size.repeat(n_windows)
        self._first, self._size = np.unique(
            np.hstack([strided, self._quotes(start, length)]), axis=1
        ).copy()
        item_idx = start.searchsorted(self._first, "right") - 1
        self._item = item[item_idx]
        self._windows = np.bincount(item_idx)[item_idx]

        positions = concat_ranges(start, length - rule.q + 1)
        # For each position, the lowest hit threshold of any window that covers it.
        self._least_hits = np.full(len(self._codes), rule.window, np.int32)
        thresholds = rule.least_hits(self._size).astype(np.int32)
        for shift in range(rule.window - rule.q + 1):
            in_window = shift <= self._size - rule.q
            np.minimum.at(
                self._least_hits, self._first[in_window] + shift, thresholds[in_window]
            )
        hashes = self._hashes(self._codes)[positions]
        self._places = positions[hashes.argsort()].astype(np.int32)
        unique_hashes, self._counts = np.unique(hashes, return_counts=True)
        self._qgrams, self._starts = (
            pd.Index(unique_hashes),
            self._counts.cumsum() - self._counts,
        )
        # A sparse bitmap of hash prefixes filters out most of a document's q-grams before the exact lookup.
        self._shift = max(28 - len(unique_hashes).bit_length(), 6)
        self._maybe = np.zeros(1 << 32 - self._shift, bool)
        self._maybe[unique_hashes >> self._shift] = True

    def search(self, texts: pa.Array) -> pd.DataFrame:
        """Return one row per (``text``, ``item``) index pair that has a matching window.

        Each row gives the number of matching windows, their minimum edit distance, and the span they cover in the
        text. The start offset is derived from the end offset, so it may be off by the number of edits.
        """
        codes, source_pos, text_offsets = self._fold(texts)
        window, diagonal = np.concatenate(
            [np.zeros((2, 0), np.int64), *self._regions(codes, 0)], axis=1
        )
        edits, end = np.zeros((2, len(window)), np.int64)
        for batch_start in range(0, len(window), _ALIGNMENTS_AT_ONCE):
            batch = slice(batch_start, batch_start + _ALIGNMENTS_AT_ONCE)
            edits[batch], end[batch] = self._align(
                codes, window[batch], diagonal[batch]
            )
        window, edits, end = (
            column[edits <= self._rule.edits(self._size[window])]
            for column in (window, edits, end)
        )

        text_idx = (
            text_offsets.searchsorted(
                source_pos[end - (self._size[window] + 1) // 2], "right"
            )
            - 1
        )
        text_length = np.diff(text_offsets)[text_idx] - self._rule.band_width
        matches = {
            "text": text_idx,
            "item": self._item[window],
            "n_windows": self._windows[window],
            "window": window,
            "edits": edits,
            "start": (
                source_pos[end - self._size[window]] - text_offsets[text_idx]
            ).clip(0, text_length),
            "end": (source_pos[end - 1] + 1 - text_offsets[text_idx]).clip(
                0, text_length
            ),
        }
        by_pair = pd.DataFrame(matches).groupby(
            ["text", "item", "n_windows"], as_index=False
        )
        summary = by_pair.agg(
            {"window": "nunique", "edits": "min", "start": "min", "end": "max"}
        )
        return summary.rename(columns={"window": "n_matched"})

    def _quotes(self, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the windows that begin at a word of the given items, as a two-row array of starts and sizes."""
        rule = self._rule
        in_word = self._codes > ord(" ")
        positions = concat_ranges(first, length)
        is_start = in_word[positions] & ~in_word[positions - 1]
        starts = positions[is_start]
        item_ends = (first + length).repeat(length)[is_start]
        ends = (
            positions[in_word[positions] & ~in_word[positions + 1]][
                rule.quote_words - 1 :
            ]
            + 1
        )
        sizes = np.full(len(starts), rule.window)
        sizes[: len(ends)] = (ends - starts[: len(ends)]).clip(max=rule.window)
        return np.stack([starts, sizes])[
            :, (starts + sizes <= item_ends) & (sizes >= rule.shortest)
        ]

    def _fold(self, texts: pa.Array) -> _NormalizedTexts:
        """Normalize and concatenate texts, with band-width padding so that no alignment or band spans two of them."""
        gap = self._rule.band_width
        codes, gap_starts = to_code_points(texts, " " * gap)
        codes = self._folding.take(codes)
        codes[gap_starts[:, None] + np.arange(gap)] = _NOTHING
        is_space = codes == ord(" ")
        source_pos = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        return _NormalizedTexts(codes.take(source_pos), source_pos, gap_starts + gap)

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. A collision only adds a false hit, which the alignment then rejects."""
        hashes = np.zeros(max(len(codes) - self._rule.q + 1, 0), np.uint32)
        for shift in range(self._rule.q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= _HASH_FACTOR
        return hashes

    def _regions(self, codes: np.ndarray, offset: int) -> Iterator[np.ndarray]:
        """Yield candidates that reach the hit threshold, as two-row arrays of windows and first band diagonals."""
        rule, hashes = self._rule, self._hashes(codes)
        text_pos = np.flatnonzero(self._maybe.take(hashes >> self._shift))
        qgram_idx = self._qgrams.get_indexer(hashes[text_pos])
        text_pos = text_pos[qgram_idx >= 0]
        qgram_idx = qgram_idx[qgram_idx >= 0]
        counts = self._counts[qgram_idx]
        max_match_length = rule.window + rule.edits(rule.window)
        if counts.sum() > _MOST_HITS and len(codes) > 4 * max_match_length:
            middle = len(codes) // 2
            yield from self._regions(codes[: middle + max_match_length], offset)
            yield from self._regions(codes[middle:], offset + middle)
            return

        item_pos = self._places[concat_ranges(self._starts[qgram_idx], counts)]
        diagonal = text_pos.repeat(counts) + offset - item_pos
        hits = (diagonal & -rule.band_step) << 32 | item_pos
        in_overlap = diagonal & rule.band_step - 1 < rule.band_width - rule.band_step
        hits = np.sort(np.append(hits, hits[in_overlap] - (rule.band_step << 32)))
        hits = np.append(hits[:1], hits[1:][hits[1:] != hits[:-1]])

        # A hit can seed a candidate region only if enough hits follow within one window length in the same band.
        last_idx = np.arange(len(hits)) + self._least_hits[hits & 0xFFFFFFFF] - 1
        seeds = hits[
            (last_idx < len(hits))
            & (hits.take(last_idx, mode="clip") - hits <= rule.window - rule.q)
        ]
        band, item_pos = seeds >> 32, seeds & 0xFFFFFFFF
        first_window = self._first.searchsorted(item_pos - rule.window, "right")
        n_windows = self._first.searchsorted(item_pos, "right") - first_window
        pairs = np.unique(
            band.repeat(n_windows) << 32 | concat_ranges(first_window, n_windows)
        )
        band, window = pairs >> 32, pairs & 0xFFFFFFFF
        start_key = band << 32 | self._first[window]
        n_hits = hits.searchsorted(
            start_key + self._size[window] - rule.q, "right"
        ) - hits.searchsorted(start_key)
        yield np.stack([window, band])[:, n_hits >= rule.least_hits(self._size[window])]

    def _align(
        self, codes: np.ndarray, window: np.ndarray, diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and text end offset of each window's best semi-global alignment in its band."""
        size = self._size[window]
        width = self._rule.band_width
        positions = self._first[window] + np.arange(size.max() + width)[:, None]
        pattern = self._codes.take(positions, mode="clip")
        text = codes.take(positions + diagonal, mode="clip")
        costs, final_costs = np.zeros((2, width, len(window)), np.int32)
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        for row in range(size.max()):
            next_costs = costs + (text[row : row + width] != pattern[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            final_costs[:, size == row + 1] = costs[:, size == row + 1]
        return final_costs.min(axis=0), self._first[
            window
        ] + diagonal + size + final_costs.argmin(axis=0)
