"""Noisy-OR toxicity model: score sentences from cue weights, aggregate per text, and fit the weights to labels.

A word can be offensive near other insults but harmless in isolation. A sentence's log-odds is therefore the sum
of a bias, the weights of its own cues, and context support from nearby cues. Support only amplifies existing
evidence: it cannot make a sentence toxic if the sentence's own score is close to zero.
"""

import numpy as np

from cinderlake.llm.boosting import sigmoid

BIAS = -9.0
# Cues in other sentences contribute the fraction SUPPORT of their weight if those sentences start within NEAR_WORDS words.
SUPPORT, NEAR_WORDS = 0.5, 100
# Cap on a sentence's context support, as a multiple of its own score.
_MAX_SUPPORT = 2.0
# Assumed fraction of incorrect labels.
_LABEL_NOISE = 0.01
_PENALTY = 2.0
_STEPS, _STEP_SIZE = 200, 0.3


class SentenceFeatures:
    """Features of the sentences that contain at least one cue.

    The input arrays have one entry per cue match: its text index, its sentence's word offset, and its cue index.
    ``text_of`` maps each sentence to its text, and ``first_hit`` to the index of its first match.
    """

    def __init__(
        self,
        texts: np.ndarray,
        word_offsets: np.ndarray,
        cues: np.ndarray,
        support: float,
    ) -> None:
        sentence_keys = texts.astype(np.int64) << 32 | word_offsets
        sentence_keys, self.first_hit, self._holders = np.unique(
            sentence_keys, return_index=True, return_inverse=True
        )
        self.text_of = sentence_keys >> 32
        self._cues = cues
        self._support = support
        self._near = np.searchsorted(
            sentence_keys, np.add.outer(sentence_keys, [-NEAR_WORDS, NEAR_WORDS + 1])
        ).ravel()

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return each sentence's log-odds, excluding the bias term."""
        base_scores = self._own(weights)
        return base_scores + np.minimum(
            self._lent(base_scores), _MAX_SUPPORT * base_scores
        )

    def gradient(self, weights: np.ndarray, evidence_grad: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to each sentence's ``evidence`` to the cue weights."""
        base_scores = self._own(weights)
        is_capped = self._lent(base_scores) > _MAX_SUPPORT * base_scores
        base_score_grad = evidence_grad * (1 + _MAX_SUPPORT * is_capped) + self._lent(
            evidence_grad * ~is_capped
        )
        return np.bincount(self._cues, base_score_grad[self._holders], len(weights))

    def noisy_or(self, log_odds: np.ndarray, texts: int) -> np.ndarray:
        """Return the probability that each text has at least one toxic sentence. ``texts`` is the number of texts."""
        return -np.expm1(-np.bincount(self.text_of, np.logaddexp(0, log_odds), texts))

    def _own(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._holders, weights[self._cues])

    def _lent(self, values: np.ndarray) -> np.ndarray:
        # Sum each window directly: differencing a cumulative sum would leak rounding error between texts.
        return self._support * (
            np.add.reduceat(np.append(values, 0), self._near)[::2] - values
        )


def fit_weights(
    sentences: SentenceFeatures, labels: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Fit non-negative cue weights by maximum likelihood using Adam. Cues with less evidence are regularized more."""
    weights, first_moment, second_moment = np.zeros((3, len(evidence)))
    for step in range(1, _STEPS + 1):
        log_odds = BIAS + sentences.evidence(weights)
        clean_label_prob = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * (
            1 - sentences.noisy_or(log_odds, len(labels))
        )
        text_grad = (clean_label_prob - _LABEL_NOISE) / np.where(
            labels, 1 - clean_label_prob, -clean_label_prob
        )
        gradient = sentences.gradient(
            weights, text_grad[sentences.text_of] * sigmoid(log_odds)
        )
        gradient = gradient - _PENALTY * (1 + weights) / evidence**2
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(
            weights + _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction, 0
        )
    return weights
