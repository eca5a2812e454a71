"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each observed history is a state, with an arc for each token that followed it. If a token has no arc, the lookup
follows the failure arc to the next shorter history, adds the backoff weight and retries. State 0 is the empty
history; its failure weight is the log probability of an out-of-vocabulary token.

Probabilities are smoothed with a Dirichlet prior centered on those of the shorter history (MacKay and Peto, 1995):
P(w | h) = (c(hw) + prior * P(w | shorter h)) / (c(h) + prior). Unigrams use additive smoothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from arrears.llm.ngram_counts import Ngrams

SMOOTHING_ALPHA = 0.1

_ROOT_STATE = 0
_TOKENS_PER_LANE = 128


def unigram_probability(
    counts: np.ndarray | int, total_tokens: int, vocab_size: int
) -> np.ndarray:
    """Return smoothed unigram probabilities. All out-of-vocabulary words share one token with count 0."""
    return (counts + SMOOTHING_ALPHA) / (
        total_tokens + SMOOTHING_ALPHA * (vocab_size + 1)
    )


@dataclass(frozen=True)
class Automaton:
    """Backoff automaton. ``arcs`` maps (state, token) keys to positions in ``targets`` and the log10 ``weights``."""

    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def from_counts(
        cls,
        tables: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        totals: tuple[int, int],
        prior: float,
    ) -> "Automaton":
        """Build the part of the corpus automaton reachable from a block, using the global counts of its n-grams."""
        tokens = tables[0].ending_at
        arcs, targets, weights = [], [], []
        failure_targets = [[_ROOT_STATE]]
        failure_weights = [[np.log10(unigram_probability(0, *totals))]]
        for order, (ngrams, count) in enumerate(zip(tables, counts), start=1):
            positions = np.zeros(len(count) + 1, np.int32)
            positions[ngrams.ending_at] = np.arange(len(tokens))
            seen = np.flatnonzero(count)
            positions = positions[seen]
            if order == 1:
                source = backoff_state = np.full(len(seen), _ROOT_STATE, np.int32)
                probability = unigram_probability(count[seen], *totals)
                is_state = np.ones(len(seen), bool)
            else:
                history, suffix = tables[order - 2].ending_at[
                    [positions - 1, positions]
                ]
                source = ngram_states[history]
                backoff_state = ngram_states[suffix]
                probability = (count[seen] + prior * ngram_probs[suffix]) / (
                    counts[order - 2][history] + prior
                )
                # The end-of-text token never extends a history, so it always transitions back to the start state.
                is_state = tokens[positions] != tokens[0]
            is_state &= order < len(tables)
            target = np.where(
                is_state,
                sum(map(len, failure_targets)) + is_state.cumsum(dtype=np.int32) - 1,
                backoff_state,
            )
            arcs.append(_pack_transition_keys(source, tokens[positions]))
            targets.append(target)
            weights.append(np.log10(probability))
            failure_targets.append(backoff_state[is_state])
            failure_weights.append(np.log10(prior / (count[seen[is_state]] + prior)))
            ngram_states = np.zeros(len(count), np.int32)
            ngram_probs = np.zeros(len(count))
            ngram_states[seen], ngram_probs[seen] = target, probability
        arcs, *other_fields = map(
            np.concatenate, (arcs, targets, weights, failure_targets, failure_weights)
        )
        return cls(pd.Index(arcs), *other_fields)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log probability of each token given the preceding tokens.

        The tokens are split into lanes that advance in lockstep. A state depends on a bounded history, so each lane
        recovers its correct initial state by first reading that many preceding tokens.
        """
        warmup_steps = 0
        state = np.arange(len(self.failure_targets))
        while state.any():
            warmup_steps = warmup_steps + 1
            state = self.failure_targets[state[state != _ROOT_STATE]]
        lane_starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT_STATE)
        log_probs = np.zeros((warmup_steps + _TOKENS_PER_LANE, len(lane_starts)))
        for step, step_log_probs in enumerate(log_probs, start=-warmup_steps):
            self._read(
                tokens.take(lane_starts + step, mode="clip"), states, step_log_probs
            )
        return log_probs[warmup_steps:].T.ravel()[: len(tokens)]

    def _read(
        self, tokens: np.ndarray, states: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """Advance each lane by one token, updating ``states`` and adding the arc weights to ``log_probs`` in place."""
        pending = np.arange(len(tokens))
        while len(pending):
            arc_idx = self.arcs.get_indexer(
                _pack_transition_keys(states[pending], tokens[pending])
            )
            matched = pending[arc_idx >= 0]
            matched_arcs = arc_idx[arc_idx >= 0]
            unmatched = pending[arc_idx < 0]
            log_probs[matched] += self.weights[matched_arcs]
            log_probs[unmatched] += self.failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT_STATE]
            states[matched], states[pending] = (
                self.targets[matched_arcs],
                self.failure_targets[states[pending]],
            )


def _pack_transition_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | tokens
