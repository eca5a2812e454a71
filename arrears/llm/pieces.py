"""Pre-tokenization: splitting texts into the pieces that byte-level BPE encodes separately."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from arrears.functions.arrow import to_binary_array

# The BPE rank files were built with this pattern. ``pretokenize`` is a vectorized equivalent for a whole batch.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = np.arange(0xD800, 0xE000)
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_pretokenizer_classes() -> np.ndarray:
    """Build a lookup table from each code point to its character class in ``SPLIT_PATTERN``.

    Letters and numbers come from Arrow, whose Unicode version matches tiktoken's; the regex package uses a newer one.
    """
    codes = np.setdiff1d(np.arange(sys.maxunicode + 1), _SURROGATES, assume_unique=True)
    joined = codes.astype("<u4").tobytes().decode("utf-32-le")
    characters = pa.array(list(joined))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    char_classes[codes[pc.indices_nonzero(pc.utf8_is_alpha(characters))]] = _LETTER
    char_classes[codes[pc.indices_nonzero(pc.utf8_is_numeric(characters))]] = _NUMBER
    char_classes[list(map(ord, regex.findall(r"\s", joined)))] = _SPACE
    return char_classes


def pretokenize(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts as one binary array, and the offsets of each text's pieces in that array."""
    strings = texts.to_pylist()
    joined = "".join(strings)
    text_bounds = np.cumsum([0, *map(len, strings)])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    data = np.frombuffer(joined.encode(), np.uint8)
    classes = char_classes.take(codes)
    is_text_bound = np.zeros(len(codes) + 1, bool)
    is_text_bound[text_bounds] = True
    is_start = is_text_bound.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run if more text follows. A plain space then starts the next piece.
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_bound[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (codes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_bound[matches + distance]]
            matches = matches[codes[matches + distance] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    starts = np.flatnonzero(is_start)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[starts]
    return to_binary_array(data, offsets), starts.searchsorted(text_bounds)
