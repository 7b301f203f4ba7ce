"""A single-layer causal self-attention language model, small enough to train on and score a whole corpus on CPUs.

The output layer is a hierarchical softmax over a tree whose leaves are the tokens, with every branch choice
conditioned on the context. Token probabilities sum to one.

Each batch holds many short, overlapping windows. Attention is computed as one batched matrix multiplication
with a banded causal mask. Activations have shape (feature, window, position).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tamiz.llm.kernels.arrays import sizes_to_offsets, row_sums, find_run_starts
from tamiz.llm.kernels.token_tree import BranchChoices, TokenTree

_LOG2_E = math.log2(math.e)
_MAX_EXPONENT = 40.0
_MAX_GRADIENT_NORM = 1.0
_MAX_VECTOR_ENTRY = 2.0
_STEPS_BETWEEN_CLIPS = 16
# Damps the updates of nodes visited fewer than this many times per batch.
_NODE_DAMPING = 16
# Avoids division by zero at positions that attend only to padding.
_MIN_ATTENTION_WEIGHT = 1e-30


@dataclass(frozen=True)
class AttentionConfig:
    """Model hyperparameters. Each token is predicted from the preceding `context` tokens.

    Each window scores `stride` tokens and overlaps the previous window by `context` tokens. `fan_out` is the
    branching factor of the output tree.
    """

    width: int = 8
    context: int = 8
    stride: int = 24
    fan_out: int = 16
    windows_per_batch: int = 400
    learning_rate: float = 1.0

    def __post_init__(self) -> None:
        if self.width % 2:
            raise ValueError("width must be even")


class Weights(NamedTuple):
    """Views into the flat parameter array. The key and value projections are folded into `query` and `output`."""

    embedding: np.ndarray
    query: np.ndarray
    position_bias: np.ndarray
    output: np.ndarray


class _ForwardActivations(NamedTuple):
    inputs: np.ndarray
    attention: np.ndarray
    normaliser: np.ndarray
    hidden: np.ndarray


class _NodeSoftmaxes:
    """Softmax over the branches at each of `choices`, computed from the corresponding positions' `features`."""

    def __init__(
        self, output: np.ndarray, choices: BranchChoices, features: np.ndarray
    ) -> None:
        self.nodes = choices.nodes
        self.weights = output[choices.nodes]
        self.features = features
        self.odds = _clipped_exp2(features @ (_LOG2_E * self.weights).mT)
        fan_out = output.shape[1]
        self.totals = self.odds.reshape(-1, fan_out) @ np.ones(fan_out, np.float32)
        self.taken = np.arange(0, self.odds.size, fan_out) + choices.branches.ravel()

    def log10_probabilities(self) -> np.ndarray:
        """Return the log10 probability of the target branch at each choice."""
        return np.log10(self.odds.take(self.taken) / self.totals)

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return natural-log loss gradients for each choice's features (excluding bias) and each distinct node."""
        grad_logits = self.odds * (1 / self.totals).reshape(*self.odds.shape[:2], 1)
        grad_logits.ravel()[self.taken] -= 1
        grad_features = grad_logits @ self.weights[..., :-1]
        grad_tiles = grad_logits.mT @ self.features
        return grad_features.reshape(-1, grad_features.shape[-1]), _sum_runs(
            grad_tiles, find_run_starts(self.nodes)
        )


def _sum_runs(tiles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of tiles. Most runs have a single tile, and copying those is much cheaper than reducing them."""
    sums = tiles[starts]
    sizes = np.diff(starts, append=len(tiles))
    sums[sizes > 1] = np.add.reduceat(
        tiles[np.repeat(sizes > 1, sizes)], sizes_to_offsets(sizes[sizes > 1])[:-1]
    )
    return sums


def _clipped_exp2(logits: np.ndarray) -> np.ndarray:
    """Compute `exp2` in place, clipping to avoid underflow and overflow. `exp2` costs half as much as `exp`."""
    if max(logits.max(initial=0), -logits.min(initial=0)) > _MAX_EXPONENT:
        np.clip(logits, -_MAX_EXPONENT, _MAX_EXPONENT, out=logits)
    return np.exp2(logits, out=logits)


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add `updates` to the given rows, which may repeat. The complex view adds two features at a time."""
    for column, column_updates in zip(
        matrix.view(np.complex64).T, updates.view(np.complex64).T
    ):
        np.add.at(column, row_indices, column_updates)


def _flatten_windows(activations: np.ndarray) -> np.ndarray:
    """Reshape activations to (feature, window * position)."""
    return activations.reshape(len(activations), -1)


def _split_by_window(activations: np.ndarray) -> np.ndarray:
    """Transpose activations to (window, feature, position)."""
    return activations.swapaxes(0, 1)


class AttentionModel:
    """Language model over token ids below `len(token_counts)`. The last id marks both start and end of text."""

    def __init__(
        self,
        config: AttentionConfig,
        token_counts: np.ndarray,
        token_groups: np.ndarray,
        seed: int,
    ) -> None:
        """Initialize an untrained model from token frequencies. The tree's root chooses among `token_groups`."""
        self.shape = config
        self.end = len(token_counts) - 1
        self.frequencies = (token_counts + 1) / (token_counts + 1).sum()
        self.tree = TokenTree(self.frequencies, token_groups, config.fan_out)

        width, masses = config.width, self.tree.masses
        self._shapes = [
            (len(token_counts), width),
            (width, width),
            (config.context, 1),
            (*masses.shape, 2 * width + 1),
        ]
        self.parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.1, sum(map(np.prod, self._shapes)))
            .astype("f4")
        )
        self.weights.position_bias[:, 0] = (
            -np.abs(np.arange(config.context)[::-1] - 1) / 2
        )
        self.weights.output[..., -1] = np.log(
            masses / masses.sum(axis=1, keepdims=True) + _MIN_ATTENTION_WEIGHT
        )
        # One mask per relative position in the context, selecting a window's (key, query) pairs at that offset.
        window_size = config.context + config.stride
        self._diagonals = _flatten_windows(
            np.stack(
                [
                    np.eye(window_size, config.stride, -k, "f4")
                    for k in range(config.context)
                ]
            )
        )

    @property
    def weights(self) -> Weights:
        """Named views into `parameters`. The last column of `output` is its bias."""
        parts = np.split(
            self.parameters, np.cumsum([np.prod(shape) for shape in self._shapes[:-1]])
        )
        return Weights(*map(np.reshape, parts, self._shapes))

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack texts into overlapping windows; return the windows and the text offsets within the scored positions.

        Texts are separated by a context's length of padding (-1), so attention never crosses a text boundary.
        """
        context = self.shape.context
        stride = self.shape.stride
        scored_offsets = offsets + (context + 1) * np.arange(len(offsets))
        stream = np.full(
            context + scored_offsets[-1] + -scored_offsets[-1] % stride, -1, np.int32
        )
        starts = context + scored_offsets[:-1]
        sizes = np.diff(offsets)
        run_lengths = np.column_stack([sizes, np.full(len(sizes), context + 1)]).ravel()
        stream[context : context + scored_offsets[-1]][
            np.repeat(np.tile([True, False], len(sizes)), run_lengths)
        ] = tokens
        stream[starts - 1] = stream[starts + sizes] = self.end
        return sliding_window_view(stream, context + stride)[::stride], scored_offsets

    def _batches(
        self, windows: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows, each with a mask of which positions after the initial context are scored."""
        context = self.shape.context
        for start in range(0, len(order), self.shape.windows_per_batch):
            batch = windows[order[start : start + self.shape.windows_per_batch]].astype(
                np.intp
            )
            is_token = batch >= 0
            yield batch, (is_token[:, context:] & is_token[:, context - 1 : -1]).ravel()

    def _forward(self, weights: Weights, batch: np.ndarray) -> _ForwardActivations:
        width = self.shape.width
        # The last feature is a constant 1, so attending to it sums the attention weights. Padding is zeroed out.
        inputs = np.empty((width + 1, *batch.shape), np.float32)
        inputs[:-1], inputs[-1] = (
            weights.embedding.take(batch, axis=0).transpose(2, 0, 1),
            1,
        )
        _flatten_windows(inputs)[:, np.flatnonzero(batch < 0)] = 0
        hidden = np.empty((2 * width + 1, len(batch), self.shape.stride), np.float32)
        hidden[:width] = inputs[:-1, :, self.shape.context - 1 : -1]
        queries = (_LOG2_E * weights.query @ _flatten_windows(hidden[:width])).reshape(
            width, len(batch), -1
        )
        attention = _clipped_exp2(
            _split_by_window(inputs[:-1]).mT @ _split_by_window(queries)
        )
        attention *= (
            _clipped_exp2(_LOG2_E * weights.position_bias.T) @ self._diagonals
        ).reshape(attention.shape[1:])
        np.matmul(
            _split_by_window(inputs), attention, out=_split_by_window(hidden[width:])
        )
        normaliser = 1 / (hidden[-1] + _MIN_ATTENTION_WEIGHT)
        hidden[width:] *= normaliser
        return _ForwardActivations(inputs, attention, normaliser, hidden)

    def _softmaxes(
        self,
        weights: Weights,
        hidden: np.ndarray,
        batch: np.ndarray,
        is_scored: np.ndarray,
    ) -> tuple[_NodeSoftmaxes, _NodeSoftmaxes, np.ndarray]:
        """Return root softmaxes for all positions, subtree softmaxes for scored ones, and the latter's positions.

        Unscored positions have all-zero features. One extra all-zero position is used to pad the tiles.
        """
        targets = batch[:, self.shape.context :].ravel()
        scored_positions = np.flatnonzero(is_scored)
        features = np.zeros((len(targets) + 1, len(hidden)), np.float32)
        features[:-1] = (_flatten_windows(hidden) * is_scored).T
        subtree_choices = self.tree.later_choices(targets.take(scored_positions))
        positions = np.append(scored_positions, len(targets)).take(
            subtree_choices.tokens
        )
        root = _NodeSoftmaxes(
            weights.output, self.tree.first_choices(targets), features[None, :-1]
        )
        return (
            root,
            _NodeSoftmaxes(
                weights.output, subtree_choices, features.take(positions, axis=0)
            ),
            positions.ravel(),
        )

    def log10_probabilities(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's log10 probability, including its end token. Tokens are scored once, with full context."""
        (windows, scored_offsets), weights, log_probs = (
            self.windows(tokens, offsets),
            self.weights,
            [],
        )
        for batch, is_scored in self._batches(windows, np.arange(len(windows))):
            root, subtrees, positions = self._softmaxes(
                weights, self._forward(weights, batch).hidden, batch, is_scored
            )
            subtree_log_probs = np.bincount(
                positions, subtrees.log10_probabilities(), len(is_scored) + 1
            )[:-1]
            log_probs.append(root.log10_probabilities() * is_scored + subtree_log_probs)
        return row_sums(np.concatenate(log_probs), scored_offsets)

    def train(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        seed: int,
        lr_scales: tuple[float, float] = (1.0, 0.0),
    ) -> None:
        """Run one epoch of mini-batch gradient descent over all windows of the texts, in random order.

        The learning rate is scaled linearly from `lr_scales[0]` to `lr_scales[1]` times the configured rate.
        Embeddings are clipped to a fixed range; otherwise they saturate the attention and training diverges.
        """
        (windows, _), weights = self.windows(tokens, offsets), self.weights
        batch_tokens = self.shape.windows_per_batch * self.shape.stride
        # Scale by inverse frequency so each embedding and node is updated by roughly its mean gradient in a batch.
        token_lrs = np.outer(
            1 / (4 + batch_tokens * self.frequencies), np.ones(self.shape.width)
        ).astype(np.float32)
        node_lrs = (
            1 / (_NODE_DAMPING + batch_tokens * self.tree.masses.sum(axis=1))
        ).astype(np.float32)
        batches = self._batches(
            windows, np.random.default_rng(seed).permutation(len(windows))
        )
        n_steps = math.ceil(len(windows) / self.shape.windows_per_batch)
        for step, (lr_scale, (batch, is_scored)) in enumerate(
            zip(np.linspace(*lr_scales, n_steps, False).tolist(), batches)
        ):
            (grad_inputs, *dense_grads, grad_nodes), nodes = self.gradients(
                weights, batch, is_scored
            )
            lr = lr_scale * self.shape.learning_rate
            dense_norm = float(
                np.sqrt(sum(np.vdot(gradient, gradient) for gradient in dense_grads))
            )
            for weight, gradient in zip(
                (weights.query, weights.position_bias), dense_grads
            ):
                weight -= (
                    lr / max(dense_norm / _MAX_GRADIENT_NORM, batch_tokens) * gradient
                )
            node_norms = (
                np.sqrt(np.einsum("nbf,nbf->n", grad_nodes, grad_nodes))
                * node_lrs[nodes]
            )
            grad_nodes *= (
                lr * node_lrs[nodes] / np.maximum(node_norms / _MAX_GRADIENT_NORM, 1)
            )[:, None, None]
            weights.output[nodes] -= grad_nodes
            grad_inputs *= token_lrs.take(batch.ravel(), axis=0)
            grad_inputs *= -lr
            _scatter_add_rows(weights.embedding, batch.ravel(), grad_inputs)
            if step % _STEPS_BETWEEN_CLIPS == 0:
                np.clip(
                    weights.embedding,
                    -_MAX_VECTOR_ENTRY,
                    _MAX_VECTOR_ENTRY,
                    out=weights.embedding,
                )

    def gradients(
        self, weights: Weights, batch: np.ndarray, is_scored: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the summed natural-log loss, and the tree nodes that were visited.

        The `embedding` gradient is per batch position, and the `output` gradient is per visited node.
        """
        (inputs, attention, normaliser, hidden), width = (
            self._forward(weights, batch),
            self.shape.width,
        )
        root, subtrees, positions = self._softmaxes(weights, hidden, batch, is_scored)
        grad_hidden = np.zeros((len(is_scored) + 1, 2 * width + 2), np.float32)
        (grad_hidden[:-1, :-2], grad_root), (grad_features, grad_nodes) = (
            root.gradients(),
            subtrees.gradients(),
        )
        _scatter_add_rows(grad_hidden, positions, grad_features)
        grad_hidden = (
            np.ascontiguousarray(grad_hidden[:-1, :-1].T) * is_scored
        ).reshape(hidden.shape)
        grad_last_token = grad_hidden[:width]
        grad_sums = grad_hidden[width:]
        grad_sums[-1] = -(grad_sums[:-1] * hidden[width:-1]).sum(axis=0)
        grad_sums *= normaliser
        grad_scores = _split_by_window(inputs).mT @ _split_by_window(grad_sums)
        grad_scores *= attention
        grad_queries = np.empty_like(grad_last_token)
        np.matmul(
            _split_by_window(inputs[:-1]),
            grad_scores,
            out=_split_by_window(grad_queries),
        )
        grad_last_token += (weights.query.T @ _flatten_windows(grad_queries)).reshape(
            grad_last_token.shape
        )
        queries = (_flatten_windows(hidden[:width]).T @ weights.query.T).reshape(
            len(batch), -1, width
        )
        grad_inputs = attention @ np.ascontiguousarray(
            grad_sums[:-1].transpose(1, 2, 0)
        )
        grad_inputs += grad_scores @ queries
        grad_inputs[:, self.shape.context - 1 : -1] += np.ascontiguousarray(
            grad_last_token.transpose(1, 2, 0)
        )
        grad_inputs[batch < 0] = 0
        gradients = Weights(
            grad_inputs.reshape(-1, width),
            _flatten_windows(grad_queries) @ _flatten_windows(hidden[:width]).T,
            self._diagonals @ grad_scores.sum(axis=0).reshape(-1, 1),
            np.concatenate([grad_nodes, grad_root]),
        )
        return gradients, np.append(np.unique(subtrees.nodes), root.nodes)
