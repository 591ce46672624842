"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

A state is a history seen in training and an arc is an observed n-gram that extends it. A token with
no matching arc follows the failure arc to the next shorter history and incurs its back-off weight.
"""

from typing import NamedTuple

import numpy as np

ROOT = 0
# End-of-text token. In a history, it also marks the start of the next text.
END = 0
LANE_TOKENS = 128


class NGrams(NamedTuple):
    """The distinct n-grams of one order, sorted by history and then by last token.

    `history` and `suffix` index the (n-1)-grams obtained by dropping the last and the first token,
    respectively. Unigrams are indexed by token ID.
    """

    history: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    key: np.ndarray
    count: np.ndarray


class Smoothing(NamedTuple):
    """Two-stage smoothing (Zhai and Lafferty, 2002), which requires only raw counts.

    The lower-order distribution acts as a Dirichlet prior with `prior_tokens` pseudo-counts, and
    is then interpolated with weight `shorter_share`. Unigrams use add-one smoothing.
    """

    prior_tokens: float = 100.0
    shorter_share: float = 0.5


def token_probabilities(
    counts: np.ndarray, train_tokens: int, train_types: int
) -> np.ndarray:
    """Compute add-one smoothed probabilities, treating all unknown tokens as one extra type."""
    return (counts + 1) / (train_tokens + train_types + 1)


class BackoffAutomaton:
    """The subset of the corpus model reachable from texts with the given n-grams."""

    def __init__(
        self, levels: list[NGrams], unigram_probs: np.ndarray, smoothing: Smoothing
    ) -> None:
        self._alphabet = len(unigram_probs)
        self._memory = len(levels) - 1
        self._start = 1 + END if self._memory else ROOT
        failure_states = [[ROOT]]
        backoff_weights = [[0.0]]
        arcs = []
        lower_order_states = np.array([ROOT])
        probabilities = unigram_probs
        state_count = 1
        for order, ngrams in enumerate(levels, 1):
            is_observed = ngrams.count > 0
            if order > 1:
                history_counts = levels[order - 2].count[ngrams.history]
                count_weight = _weight_per_count(history_counts, smoothing)
                lower_order_probs = probabilities[ngrams.suffix]
                probabilities = (
                    count_weight * ngrams.count
                    + (1 - count_weight * history_counts) * lower_order_probs
                )
            states = lower_order_states[ngrams.suffix]
            if order < len(levels):
                failure_states.append(states)
                backoff_mass = (
                    1 - _weight_per_count(ngrams.count, smoothing) * ngrams.count
                )
                backoff_weights.append(np.log10(backoff_mass))
                states = state_count + np.arange(len(is_observed))
                state_count += len(is_observed)
            labels = lower_order_states[ngrams.history] * self._alphabet + ngrams.token
            targets = np.where(ngrams.token == END, self._start, states)
            # The root also has an arc for unknown tokens, so every token is consumed.
            has_arc = is_observed | (order == 1)
            arcs.append(
                (labels[has_arc], np.log10(probabilities[has_arc]), targets[has_arc])
            )
            lower_order_states = states
        self._failures = np.concatenate(failure_states)
        self._penalties = np.concatenate(backoff_weights)
        self._labels, self._weights, self._targets = map(np.concatenate, zip(*arcs))

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in concatenated texts, scored left to right.

        Tokens are split into fixed-size lanes for vectorized scoring. A state depends only on the
        last n-1 tokens, so each lane recovers its initial state by replaying the preceding tokens.
        """
        lane_count = -(-len(tokens) // LANE_TOKENS)
        padding = (self._memory, lane_count * LANE_TOKENS - len(tokens))
        padded = np.pad(tokens, padding, constant_values=END)
        states = np.full(lane_count, self._start)
        scores = np.empty((self._memory + LANE_TOKENS, lane_count))
        for step in range(len(scores)):
            states, scores[step] = self._advance(
                states, padded[step::LANE_TOKENS][:lane_count]
            )
        return scores[self._memory :].T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Root arcs are stored first, in token order, so a token ID is also its root arc index.
        arcs = tokens.astype(np.int64)
        total_backoff = np.zeros(len(tokens))
        pending = np.flatnonzero(states != ROOT)
        states = states[pending]
        while len(pending):
            labels = states * self._alphabet + tokens[pending]
            positions = self._labels.searchsorted(labels).clip(
                max=len(self._labels) - 1
            )
            found = self._labels[positions] == labels
            arcs[pending[found]] = positions[found]
            pending, states = pending[~found], states[~found]
            total_backoff[pending] += self._penalties[states]
            states = self._failures[states]
            pending = pending[states != ROOT]
            states = states[states != ROOT]
        return self._targets[arcs], total_backoff + self._weights[arcs]


def _weight_per_count(history_counts: np.ndarray, smoothing: Smoothing) -> np.ndarray:
    """Return the probability mass contributed by each observation following a history."""
    return (1 - smoothing.shorter_share) / (history_counts + smoothing.prior_tokens)
