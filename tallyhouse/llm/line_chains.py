"""A linear-chain conditional random field (CRF) that labels lines as boilerplate or content.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001. The score of a label sequence
is the weighted feature sum of its content lines plus a transition weight per adjacent label pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ITERATIONS = 150
LEARNING_RATE = 0.3
REGULARISATION = 1e-4


@dataclass(frozen=True)
class ChainModel:
    """Feature `weights` for the content label (1), and `transitions` indexed by [from, to]."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the best line labels for one text using Viterbi decoding. Ties favour content."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        boilerplate_score, (content_score, *emissions) = (
            0.0,
            (features @ self.weights).tolist(),
        )
        backpointers = []
        for emission in emissions:
            to_boilerplate = (boilerplate_score + trans_00, content_score + trans_10)
            to_content = (boilerplate_score + trans_01, content_score + trans_11)
            backpointers.append(
                (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + emission
        labels = [content_score >= boilerplate_score]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


class ChainBatch:
    """A batch of labelled line sequences, padded to equal length for vectorised training."""

    def __init__(self, chains: Sequence[tuple[np.ndarray, np.ndarray]]):
        """Build a batch from (features, labels) pairs. Every chain must be non-empty."""
        lengths = np.array([len(labels) for _, labels in chains])
        self._is_line = np.arange(lengths.max()) < lengths[:, None]
        self._features = np.concatenate([features for features, _ in chains])
        self._labels = np.concatenate([labels for _, labels in chains])
        transition_ids = np.concatenate(
            [2 * labels[:-1] + labels[1:] for _, labels in chains]
        )
        self._pair_counts = np.bincount(transition_ids, minlength=4)

    def fit(self) -> ChainModel:
        """Maximise the regularised conditional log-likelihood with the Adam optimiser."""
        parameters = np.zeros(self._features.shape[1] + 4)
        model = ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, ITERATIONS + 1):
            grad = (
                self.gradient(model) / len(self._labels) - REGULARISATION * parameters
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            parameters += LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
        return model

    def gradient(self, model: ChainModel) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights and transitions.

        Computed as observed minus expected counts, using the forward-backward algorithm.
        """
        is_line = self._is_line
        exp_transitions = np.exp(model.transitions)
        potentials = np.ones((*is_line.shape, 2))
        potentials[is_line, 1] = np.exp(
            (self._features @ model.weights).clip(-200, 200)
        )

        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for line in range(1, is_line.shape[1]):
            forward[:, line] *= _normalise_rows(forward[:, line - 1]) @ exp_transitions
        expected_pairs = np.zeros((2, 2))
        for line in range(is_line.shape[1] - 1, 0, -1):
            mask = is_line[:, line]
            alpha = forward[mask, line - 1]
            weighted_beta = potentials[mask, line] * backward[mask, line]
            beta = weighted_beta @ exp_transitions.T
            expected_pairs += exp_transitions * (
                (alpha / (alpha * beta).sum(axis=1, keepdims=True)).T @ weighted_beta
            )
            backward[mask, line - 1] = _normalise_rows(beta)

        content_probs = _normalise_rows((forward * backward)[is_line])[:, 1]
        weight_grad = (self._labels - content_probs) @ self._features
        return np.append(weight_grad, self._pair_counts - expected_pairs.ravel())


def _normalise_rows(values: np.ndarray) -> np.ndarray:
    return values / (values[:, :1] + values[:, 1:])
