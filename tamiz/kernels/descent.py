"""Log loss and the Adam optimiser (Kingma and Ba, 2015), shared by the sequence classifiers."""

from typing import NamedTuple, Protocol

import numpy as np

Weights = dict[str, np.ndarray]

N_BATCH_METRICS = 3


class SparseGradient(NamedTuple):
    """Gradient for selected rows of a weight matrix. All other rows have zero gradient."""

    values: np.ndarray
    rows: np.ndarray | slice = slice(None)


class Architecture(Protocol):
    """Interface for classifiers of word id sequences.

    In addition to the classifier's own tensors, `weights` contains `embedding`, with one vector per
    word id, and `found`, a mask of the ids that have a vector.
    """

    def shapes(self, vector_size: int) -> dict[str, tuple[int, int]]:
        """Return the shapes of the classifier's own tensors for the given embedding size."""

    def initial_weights(self, vectors: Weights, rng: np.random.Generator) -> Weights:
        """Initialise all trainable weights, given `embedding` and `found`."""

    def probabilities(self, weights: Weights, ids: np.ndarray) -> np.ndarray:
        """Return class probabilities per sequence, in a dtype at least as precise as the classifier's tensors."""

    def gradients(
        self,
        weights: Weights,
        ids: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, dict[str, SparseGradient]]:
        """Return the training-mode probabilities and the gradients of their mean log loss."""


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_loss_gradient(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean log loss with respect to the logits."""
    gradient = probabilities.copy()
    gradient[np.arange(len(labels)), labels] -= 1
    return gradient / len(labels)


def compute_batch_metrics(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the row count, total log loss and number of correct predictions, which can be summed across tasks."""
    true_class_probs = np.maximum(
        probabilities[np.arange(len(labels)), labels], 1e-30, dtype=float
    )
    return np.array(
        [
            len(labels),
            -np.log(true_class_probs).sum(),
            (probabilities.argmax(axis=1) == labels).sum(),
        ]
    )


class Adam:
    """Adam optimiser that updates weights in place, one mini-batch at a time.

    It can resume from `second_moments` accumulated over `previous_steps`; only the momentum is reset.
    """

    def __init__(
        self,
        weights: Weights,
        learning_rate: float,
        second_moments: Weights,
        previous_steps: int,
    ):
        self.weights = weights
        self.learning_rate = learning_rate
        self.means = {name: np.zeros_like(matrix) for name, matrix in weights.items()}
        self.squares = second_moments
        self.earlier_steps = previous_steps
        self.steps = 0

    def step(self, gradients: dict[str, SparseGradient]) -> None:
        """Apply one update. Rows without a gradient are left unchanged."""
        self.steps += 1
        step_size = (
            self.learning_rate
            * (1 - 0.999 ** (self.earlier_steps + self.steps)) ** 0.5
            / (1 - 0.9**self.steps)
        )
        for name, (values, rows) in gradients.items():
            first_moments = self.means[name]
            second_moments = self.squares[name]
            m, v = first_moments[rows], second_moments[rows]
            m *= 0.9
            m += 0.1 * values
            v *= 0.999
            v += 0.001 * values * values
            first_moments[rows], second_moments[rows] = m, v
            denominator = np.sqrt(v)
            denominator += 1e-7
            self.weights[name][rows] -= np.divide(
                step_size * m, denominator, denominator
            )
