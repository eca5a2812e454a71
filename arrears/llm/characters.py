"""Convert text to code point arrays, with lookup tables for character classes and lowercasing."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE, LOWER, UPPER, DIGIT, SIGN = 0, 1, 2, 4, 8
ALPHANUMERIC = LOWER | UPPER | DIGIT


class CharacterTable(NamedTuple):
    """Character class and lowercase mapping per code point. Caseless letters are LOWER, and a line feed is SIGN."""

    classes: np.ndarray
    lower: np.ndarray


def build_unicode_table() -> CharacterTable:
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lower.view("U1")
    classes = np.full(len(lower), SIGN, np.uint8)
    classes[np.strings.isspace(characters) & (lower != ord("\n"))] = SPACE
    classes[np.strings.isalpha(characters)] = LOWER
    classes[np.strings.isupper(characters)] = UPPER
    classes[np.strings.isdigit(characters)] = DIGIT
    uppercase_codes = np.flatnonzero(classes == UPPER)
    lower[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return CharacterTable(classes, lower)


def to_code_points(texts: pa.Array, separator: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, joined and enclosed by ``separator``, and the offset of each separator."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        separator.join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, np.cumsum(
        [0, *(len(text) + len(separator) for text in strings)]
    )
