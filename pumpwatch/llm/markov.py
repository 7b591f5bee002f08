"""Forward and backward algorithms for a hidden Markov model (Rabiner, 1989), vectorized across sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SELF_TRANSITION_PROB = 0.95
_PRIOR_COUNT = 2.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``initial[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def starting_guess(
        cls, symbol_freqs: np.ndarray, n_states: int
    ) -> "HiddenMarkovModel":
        """Initialize with high self-transition probabilities and randomly perturbed symbol frequencies as emissions."""
        emission = symbol_freqs[:, None] * np.random.default_rng(0).gamma(
            2.0, size=(len(symbol_freqs), n_states)
        )
        transition = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_freqs: np.ndarray
    ) -> "HiddenMarkovModel":
        """Re-estimate from ``expected_counts`` (M-step). Smoothing gives rare symbols similar emissions in all states."""
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + 1 / n_states
        emission_counts = counts[n_states + 1 :]
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        occupancy = emission_counts.sum(axis=0) + 1
        emission_counts = emission_counts + _PRIOR_COUNT * occupancy / occupancy.sum()
        emission = (
            emission_counts
            / emission_counts.sum(axis=1, keepdims=True)
            * symbol_freqs[:, None]
        )
        return cls(transitions[0], transitions[1:], emission / emission.sum(axis=0))

    def log10_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths, from the forward scaling factors."""
        order = np.argsort(-lengths, kind="stable")
        log_likelihoods = np.zeros(len(lengths))
        for _, _, scale in self._forward(symbols, starts[order], lengths[order]):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run forward-backward (E-step) and stack the initial, transition and emission counts, one column per state."""
        order = np.argsort(-lengths, kind="stable")
        n_states = len(self.initial)
        steps = list(self._forward(symbols, starts[order], lengths[order]))
        transition_weights = np.zeros((n_states, n_states))
        next_weighted_beta = np.zeros((0, n_states))
        for observations, alpha, scale in reversed(steps):
            transition_weights += (
                alpha[: len(next_weighted_beta)].T @ next_weighted_beta
            )
            beta = np.ones_like(alpha)
            beta[: len(next_weighted_beta)] = next_weighted_beta @ self.transition.T
            next_weighted_beta = (
                beta * self.emission.take(observations, axis=0) / scale[:, None]
            )
            alpha *= beta
        observations, posteriors, _ = zip(*steps)
        observations, posteriors_by_state = np.concatenate(
            observations
        ), np.concatenate([posterior.T for posterior in posteriors], axis=1)
        emission_counts = np.column_stack(
            [
                np.bincount(observations, weights, len(self.emission))
                for weights in posteriors_by_state
            ]
        )
        return np.vstack(
            [
                posteriors[0].sum(axis=0),
                transition_weights * self.transition,
                emission_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the observations, scaled forward probabilities and scaling factors of the active sequences at each
        step. Sequences must be sorted by descending length."""
        prior = np.tile(self.initial, (len(starts), 1))
        ones = np.ones(len(self.initial))
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            observations = symbols[starts[:n_active] + step].astype(np.intp)
            alpha = prior[:n_active] * self.emission.take(observations, axis=0)
            scale = alpha @ ones
            alpha /= scale[:, None]
            prior = alpha @ self.transition
            yield observations, alpha, scale
