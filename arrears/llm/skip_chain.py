"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain of adjacent tokens, a skip edge links each capitalized word or long number to its next
mention in the same document, at any distance. Mentions are matched ignoring case and a trailing "s". All skip edges
share one potential that penalizes differing labels, so the label of "Dr. Okafor" propagates to a bare "Okafor". Skip
edges create cycles, so marginals are approximated with loopy belief propagation. Label 0 marks non-entity tokens.

Each sweep passes messages forward and backward along every mention chain. Sweeps repeat for each document until
its messages converge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from arrears.functions.draws import derive_random_bits
from arrears.llm.characters import (
    ALPHANUMERIC,
    DIGIT,
    SIGN,
    UPPER,
    CharacterTable,
    to_code_points,
)
from arrears.llm.documents import concat_ranges

# A document has converged when a sweep changes none of its log messages by more than this.
_TOLERANCE = 1e-3
# Messages can oscillate indefinitely, so after this many sweeps the step size decays by the damping factor per sweep.
_UNDAMPED_SWEEPS = 30
_DAMPING = 0.95
# Context window: a token's features are the words and shapes at these offsets.
_OFFSETS = range(-3, 3)
# Number of newlines between documents, enough to keep features from leaking across document boundaries.
_PADDING = 3
_MAX_NUMBER_LENGTH = 15
# Shape for a word that repeats the previous word. A run of repeats would otherwise look like a long name.
_REPEAT_SHAPE = 32 + _MAX_NUMBER_LENGTH + 1
_NUM_SHAPES = _REPEAT_SHAPE + 1
_POSITION_MULTIPLIERS = derive_random_bits(np.arange(64, dtype=np.uint64), 0)
_MAX_PENALTY = 12.0
_MIN_WORD_COUNT = 5
_TOKENS_PER_STEP = 2_000
_LEARNING_RATE = 0.5

Edges = tuple[slice | np.ndarray, slice | np.ndarray]


class Tokens(NamedTuple):
    """Word and symbol tokens of a text batch. Spans are code point offsets in ``doc``; padding has negative starts."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    stem: np.ndarray
    shape: np.ndarray
    is_mention: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Tokens":
        return Tokens(*(column[indexer] for column in self))

    def of_documents(self, doc_mask: np.ndarray) -> np.ndarray:
        """Return a token mask for the selected documents and the padding after the last document of the batch."""
        return np.append(doc_mask, True)[self.doc]

    def edges(self) -> list[Edges]:
        """Return the (earlier, later) endpoints of the chain edges and of the skip edges."""
        mentions = np.flatnonzero(self.is_mention)
        mentions = mentions[np.argsort(self.stem[mentions], kind="stable")]
        earlier, later = mentions[:-1], mentions[1:]
        is_linked = (self.stem[earlier] == self.stem[later]) & (
            self.doc[earlier] == self.doc[later]
        )
        return [
            (slice(None, -1), slice(1, None)),
            (earlier[is_linked], later[is_linked]),
        ]


def tokenize(texts: pa.Array, char_table: CharacterTable) -> Tokens:
    """Split texts into tokens: runs of letters and digits, or any other single non-space character."""
    code_points, doc_starts = to_code_points(texts, "\n" * _PADDING)
    classes = char_table.classes.take(code_points)
    in_word = classes & ALPHANUMERIC > 0
    is_symbol = classes == SIGN
    start = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
    end = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1

    positions = concat_ranges(
        np.zeros_like(start), np.diff(start, append=len(code_points))
    )
    lower = char_table.lower.take(code_points)
    prefix_hashes = np.append(
        np.uint64(0), (lower * _POSITION_MULTIPLIERS.take(positions & 63)).cumsum()
    )
    stem_end = end - ((lower[end - 1] == ord("s")) & (end - start > 3))

    class_bits = np.bitwise_or.reduceat(classes, start)
    is_capitalized = classes[start] == UPPER
    is_number = class_bits == DIGIT
    length = end - start
    word_shape = (class_bits & ALPHANUMERIC) + 8 * is_capitalized + 16 * (length == 1)
    shape = np.where(is_number, 32 + length.clip(max=_MAX_NUMBER_LENGTH), word_shape)
    is_mention = is_capitalized & (length > 2) | is_number & (length > 3)

    doc = np.arange(len(doc_starts)).repeat(
        np.diff(start.searchsorted(doc_starts), append=len(start))
    )
    text_start = doc_starts[doc] + _PADDING
    word = prefix_hashes[end] - prefix_hashes[start]
    stem = prefix_hashes[stem_end] - prefix_hashes[start]
    shape[(word == np.roll(word, 1)) & in_word[start] & ~is_number] = _REPEAT_SHAPE
    return Tokens(
        doc, start - text_start, end - text_start, word, stem, shape, is_mention
    )


@dataclass(frozen=True)
class SkipChain:
    """A skip-chain CRF model.

    In ``weights[offset, attribute, label]``, the attributes are the shapes, the unknown word and ``words``, in order.

    ``couplings`` holds the log potentials of chain edges and skip edges. They are capped at 0, the value for two
    non-entity tokens, so edges only propagate evidence and never create it.
    """

    words: pd.Index
    weights: np.ndarray
    couplings: np.ndarray

    def labels(self, tokens: Tokens) -> np.ndarray:
        """Predict each token's most probable label. Mentions labelled 0 fall back to ``_paired_labels``.

        If no token's unary scores favour an entity, the document's best labelling has none, so it skips inference.
        """
        scores = self._scores(self._attributes(tokens))
        has_evidence = np.bincount(tokens.doc, scores.max(axis=0) > scores[0])[:-1] > 0
        active = tokens.of_documents(has_evidence)
        labels = np.zeros(len(tokens.doc), np.intp)
        tokens = tokens.select(active)
        unary, messages = self._messages(scores[:, active], tokens)
        joint_labels = (unary * messages.prod(axis=(0, 1))).argmax(axis=0)
        labels[active] = np.where(
            joint_labels > 0,
            joint_labels,
            self._paired_labels(
                _normalize_columns(unary * messages[0].prod(axis=0)), tokens
            ),
        )
        return labels

    def gradients(
        self, tokens: Tokens, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weight and coupling gradients: observed minus expected counts, using beliefs as marginals."""
        attributes = self._attributes(tokens)
        one_hot = np.eye(self.weights.shape[2], dtype=np.float32)[:, labels]
        beliefs, cavities = self._propagate(self._scores(attributes), tokens)
        weight_grads = np.zeros_like(self.weights)
        coupling_grads = np.zeros_like(self.couplings)
        for grad, offset in zip(weight_grads, _OFFSETS):
            attribute_ids = np.roll(attributes, -offset, axis=1).ravel()
            grad[:] = np.transpose(
                [
                    np.bincount(attribute_ids, np.tile(error, 2), len(grad))
                    for error in one_hot - beliefs
                ]
            )
        for edge_type, ((earlier, later), (left, right)) in enumerate(
            zip(tokens.edges(), cavities)
        ):
            potential = np.exp(self.couplings[edge_type])
            expected = potential * (
                left / (left * (potential @ right)).sum(axis=0) @ right.T
            )
            coupling_grads[edge_type] = (
                one_hot[:, earlier] @ one_hot[:, later].T - expected
            )
        return weight_grads, coupling_grads

    def _attributes(self, tokens: Tokens) -> np.ndarray:
        return np.stack(
            [tokens.shape, _NUM_SHAPES + 1 + self.words.get_indexer(tokens.word)]
        )

    def _scores(self, attributes: np.ndarray) -> np.ndarray:
        """Return the unary log potentials as a (label, token) matrix."""
        scores = np.zeros((attributes.shape[1], self.weights.shape[2]), np.float32)
        for offset_weights, offset in zip(self.weights, _OFFSETS):
            for attribute_ids in np.roll(attributes, -offset, axis=1):
                scores += offset_weights.take(attribute_ids, axis=0)
        return np.ascontiguousarray(scores.T)

    def _propagate(
        self, scores: np.ndarray, tokens: Tokens
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return token beliefs and, for both endpoints of each edge, cavity beliefs excluding that edge's message."""
        unary, messages = self._messages(scores, tokens)
        beliefs = _normalize_columns(unary * messages.prod(axis=(0, 1)))
        return beliefs, [
            (
                _normalize_columns(beliefs[:, earlier] / backward[:, earlier]),
                _normalize_columns(beliefs[:, later] / forward[:, later]),
            )
            for (earlier, later), (forward, backward) in zip(tokens.edges(), messages)
        ]

    def _messages(
        self, scores: np.ndarray, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unary potentials and the converged ``messages[chain or skip, forward or backward, label, token]``.

        Convergence is checked per document, so a document's labels don't depend on the rest of its batch.
        """
        unary = np.exp(
            (scores - scores.max(axis=0)).clip(min=-2 * _MAX_PENALTY), order="C"
        )
        unary[1:, tokens.start < 0] = 0
        messages = np.ones((2, 2, *unary.shape), unary.dtype)
        indices = np.arange(len(tokens.doc))
        previous = messages.copy()
        for sweep in count(1):
            updated = self._sweep(unary.take(indices, axis=1), previous, tokens)
            if sweep > _UNDAMPED_SWEEPS:
                updated = previous * (updated / previous) ** _DAMPING ** (
                    sweep - _UNDAMPED_SWEEPS
                )
            has_changed = (
                np.abs(np.log(updated / previous)).max(axis=(0, 1, 2)) > _TOLERANCE
            ) & (tokens.start >= 0)
            unconverged = (
                tokens.of_documents(np.bincount(tokens.doc, has_changed)[:-1] > 0)
                & has_changed.any()
            )
            messages[..., indices[~unconverged]] = updated.compress(
                ~unconverged, axis=-1
            )
            if not unconverged.any():
                return unary, messages
            tokens = tokens.select(unconverged)
            indices = indices[unconverged]
            previous = updated.compress(unconverged, axis=-1)

    def _sweep(
        self, unary: np.ndarray, messages: np.ndarray, tokens: Tokens
    ) -> np.ndarray:
        """Return the messages after one update of the chain edges and a forward-backward pass over the skip edges."""
        (chain_potential, skip_potential), messages = (
            np.exp(self.couplings),
            messages.copy(),
        )
        chain, skip = messages
        evidence = unary * skip[0] * skip[1]
        chain[0][:, 1:] = (
            chain_potential.T @ _normalize_columns(evidence * chain[0])[:, :-1]
        )
        chain[1][:, :-1] = (
            chain_potential @ _normalize_columns(evidence * chain[1])[:, 1:]
        )

        evidence, (earlier, later) = unary * chain[0] * chain[1], tokens.edges()[1]
        depth = np.arange(len(earlier)) - _first_edge_indices(earlier, later)
        levels = np.split(depth.argsort(), np.bincount(depth).cumsum()[:-1])
        passes = (skip_potential.T, earlier, later, levels), (
            skip_potential,
            later,
            earlier,
            levels[::-1],
        )
        for skip_messages, (potential, senders, receivers, schedule) in zip(
            skip, passes
        ):
            for edges in schedule:
                outgoing = evidence.take(senders[edges], axis=1) * skip_messages.take(
                    senders[edges], axis=1
                )
                skip_messages[:, receivers[edges]] = potential @ _normalize_columns(
                    outgoing
                )
        return messages

    def _paired_labels(self, local_beliefs: np.ndarray, tokens: Tokens) -> np.ndarray:
        """Label each mention as if it were linked only to the other mention in its chain most likely to be an entity.

        Each bare mention is weak evidence against an entity, so in joint inference enough of them outweigh any strong
        cue. Pairwise inference is independent of their count and distance. ``local_beliefs`` excludes skip messages.
        """
        earlier, later = tokens.edges()[1]
        mentions, first_indices = np.unique(
            np.append(earlier, later), return_index=True
        )
        chain_ids = np.tile(_first_edge_indices(earlier, later), 2)[first_indices]
        order = np.lexsort((local_beliefs[0, mentions], chain_ids))
        mentions = mentions[order]
        best = chain_ids[order].searchsorted(chain_ids[order])
        partners = mentions[best + (best == np.arange(len(best)))]
        potential = np.exp(self.couplings[1])
        partner_beliefs = local_beliefs[:, partners]
        labels = np.zeros(len(tokens.doc), np.intp)
        messages = np.where(
            partners < mentions,
            potential.T @ partner_beliefs,
            potential @ partner_beliefs,
        )
        labels[mentions] = (local_beliefs[:, mentions] * messages).argmax(axis=0)
        return labels


def fit_skip_chain(
    tokens: Tokens, labels: np.ndarray, entity_types: Sequence[str], epochs: int = 3
) -> SkipChain:
    """Fit the model by maximum likelihood with projected AdaGrad. Label n denotes ``entity_types[n - 1]``."""
    words, counts = np.unique(tokens.word, return_counts=True)
    words = words[counts >= _MIN_WORD_COUNT]
    num_labels = len(entity_types) + 1
    weights = np.zeros(
        (len(_OFFSETS), _NUM_SHAPES + 1 + len(words), num_labels), np.float32
    )
    model = SkipChain(
        pd.Index(words), weights, np.zeros((2, num_labels, num_labels), np.float32)
    )
    parameters = model.weights, model.couplings
    accumulators = [np.ones_like(parameter) for parameter in parameters]

    doc_starts = np.flatnonzero(tokens.start == -_PADDING)
    batch_bounds = np.unique(
        [
            *doc_starts[np.diff(doc_starts // _TOKENS_PER_STEP, prepend=-1) > 0],
            doc_starts[-1],
        ]
    )
    for batch in [
        slice(start, end + _PADDING)
        for start, end in zip(batch_bounds, batch_bounds[1:])
    ] * epochs:
        gradients = model.gradients(tokens.select(batch), labels[batch])
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        model.couplings.clip(-_MAX_PENALTY, 0, out=model.couplings)
        model.couplings[:, range(num_labels), range(num_labels)] = 0
    return model


def _first_edge_indices(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """For each skip edge, return the index of the first edge in its mention chain."""
    return np.maximum.accumulate(
        np.arange(len(earlier)) * (earlier != np.roll(later, 1))
    )


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
