"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair, encoded on its own, yields the same two
tokens (Berglund and van der Merwe, 2023). So among the tokens that end a prefix, exactly one is compatible with
the last token of the preceding prefix. Storing that token for every prefix encodes a text in one pass, and each
entry stays valid when later bytes are appended or changed.

Bytes are stored as Latin-1 strings, one character per byte, because the Aho-Corasick matcher operates on strings.
"""

import base64
import math
from collections.abc import Iterable, Mapping

import ahocorasick

_START_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 19


class Vocabulary:
    """BPE vocabulary. A token's rank is its id, and merges that produce lower ranks are applied first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if any(chr(byte) not in self.ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.longest = max(map(len, self.ids))
        self.matcher = ahocorasick.Automaton()
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._verdicts: dict[int, bool] = {}
        for token in sorted(self.ids, key=self.ids.get):
            if len(token) == 1 or self._learn_merge(token):
                self.matcher.add_word(token, (self.ids[token], len(token)))
        self.matcher.make_automaton()

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> "Vocabulary":
        """Parse a rank file in which each line holds a base64-encoded token and its rank."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(str.split, lines))
            }
        )

    def spellings(self) -> list[bytes | None]:
        """Return the token bytes indexed by id, with None for unused ids."""
        tokens = {rank: token.encode("latin-1") for token, rank in self.ids.items()}
        return [tokens.get(rank) for rank in range(max(tokens) + 1)]

    def can_follow(self, left: int, right: int) -> bool:
        key = left << 32 | right
        is_compatible = self._verdicts.get(key)
        if is_compatible is None:
            if len(self._verdicts) >= _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            is_compatible = self._verdicts[key] = (
                left == _START_TOKEN or self._stay_apart(left, right)
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge across the token boundary takes priority, by undoing merges in reverse order."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            left_rank, right_rank = (
                token if token in self._halves else -1 for token in (left, right)
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, self._halves[left][1]
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit, right = right_rank + 1, self._halves[right][0]
            else:
                return True
        return False

    def _learn_merge(self, token: str) -> bool:
        """Record the pair of earlier tokens that merges into ``token``. Return False if no merge can produce it."""
        for split_pos in range(1, len(token)):
            parts = token[:split_pos], token[split_pos:]
            if all(
                len(part) == 1 or self.ids.get(part) in self._halves for part in parts
            ):
                pair = self.ids[parts[0]], self.ids[parts[1]]
                if self._stay_apart(*pair):
                    self._halves[self.ids[token]], self._merges[pair] = (
                        pair,
                        self.ids[token],
                    )
                    return True
        return False


class PrefixTable:
    """Incremental encoder for one piece of text. Stores the id and length of the last token of each byte prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._piece = ""
        self._last = [(_START_TOKEN, 0)]

    def append(self, data: bytes) -> None:
        """Append bytes to the piece, computing entries only for the new prefixes."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        encoded_len = len(self._piece)
        self._piece += data.decode("latin-1")
        for end, token in (
            vocabulary.matcher.iter(
                self._piece, max(encoded_len - vocabulary.longest, 0)
            )
            if data
            else ()
        ):
            if end == encoded_len and vocabulary.can_follow(
                last_tokens[-token[1]][0], token[0]
            ):
                last_tokens.append(token)
                encoded_len += 1

    def rewrite(self, data: bytes) -> None:
        """Replace the piece with ``data``, reusing the entries for their longest common prefix."""
        prefix_len = 0
        for old, new in zip(self._piece, data.decode("latin-1")):
            if old != new:
                break
            prefix_len += 1
        self._piece = self._piece[:prefix_len]
        del self._last[prefix_len + 1 :]
        self.append(data[prefix_len:])

    def ids(self) -> list[int]:
        """Return the piece's token ids by backtracking from its end. A piece in the vocabulary is a single token."""
        if self._piece in self._vocabulary.ids:
            return [self._vocabulary.ids[self._piece]]
        ids, end = [], len(self._piece)
        while end:
            token, length = self._last[end]
            ids.append(token)
            end -= length
        return ids[::-1]
