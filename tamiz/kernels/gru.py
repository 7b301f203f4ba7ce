"""A gated recurrent unit (Cho et al., 2014) with a softmax output.

Kernel columns are ordered as update gate, reset gate, candidate. The reset gate is applied
after the recurrent matrix product.

At each time step, every gate is stored contiguously and updated in place, because NumPy is several
times slower on strided slices and newly allocated arrays.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tamiz.kernels.batches import PADDING_ID, compact_word_ids
from tamiz.kernels.descent import SparseGradient, Weights, log_loss_gradient, softmax
from tamiz.settings import CLASS_IDS, GRU_UNITS

_UPDATE_GATE_SLICE = np.s_[:, :GRU_UNITS]
_CANDIDATE_SLICE = np.s_[:, 2 * GRU_UNITS :]
_SEQUENCES_PER_BATCH = 128


class _PackedSequences(NamedTuple):
    """Sequence positions in time-major order, with the longest sequence first within each time step."""

    order: np.ndarray
    sequence: np.ndarray
    position: np.ndarray
    steps: list[slice]


def _pack_sequences(lengths: np.ndarray) -> _PackedSequences:
    order = np.argsort(-lengths, kind="stable")
    position, rank = np.nonzero(np.arange(lengths.max())[:, None] < lengths[order])
    ends = np.cumsum(np.bincount(position)).tolist()
    return _PackedSequences(
        order, order[rank], position, [slice(*step) for step in zip([0, *ends], ends)]
    )


def _split_by_gate(products: np.ndarray) -> np.ndarray:
    """Return a view of the kernel products with shape (3, rows, GRU_UNITS), one matrix per gate."""
    return products.reshape(-1, 3, GRU_UNITS).swapaxes(0, 1)


def _project_inputs(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    projected = vectors @ weights["input_kernel"]
    projected += weights["input_bias"]
    return projected


class _GruCell:
    """Holds and updates the hidden states of a batch. Finished sequences keep their final `state`."""

    def __init__(self, weights: Weights, n_sequences: int, dtype: np.dtype):
        self.kernel = weights["recurrent_kernel"]
        self.bias = np.repeat(weights["recurrent_bias"], n_sequences, axis=0)
        self.state, self.products = np.zeros((n_sequences, GRU_UNITS), dtype), np.empty(
            self.bias.shape, dtype
        )
        self.gate_products = _split_by_gate(self.products)

    def advance(self, projected: np.ndarray, cache: np.ndarray) -> None:
        """Advance the active (leading) sequences one step, saving five arrays in `cache` for the backward pass."""
        n_active = cache.shape[1]
        state = self.state[:n_active]
        products = self.products[:n_active]
        gates = cache[:2]
        update = cache[0]
        reset = cache[1]
        candidate = cache[2]
        state_diff = cache[3]
        recurrent_term = cache[4]
        np.matmul(state, self.kernel, products)
        products += self.bias[:n_active]
        cache[:2], cache[2:] = projected[:2], self.gate_products[:, :n_active]
        gates += cache[2:4]
        gates *= 0.5
        np.tanh(gates, gates)
        gates *= 0.5
        gates += 0.5
        candidate[:] = projected[2]
        candidate += np.multiply(reset, recurrent_term, state_diff)
        np.tanh(candidate, candidate)
        np.multiply(update, np.subtract(state, candidate, state_diff), state)
        state += candidate


def _predict_probabilities(weights: Weights, state: np.ndarray) -> np.ndarray:
    return softmax(state @ weights["output_kernel"] + weights["output_bias"])


def _backprop_through_time(
    weights: Weights,
    tape: list[tuple],
    d_state: np.ndarray,
    d_recurrent: np.ndarray,
    d_candidates: np.ndarray,
) -> None:
    """Backpropagate through the tape, overwriting its cached activations.

    For each packed position, write the gradients of the recurrent products to `d_recurrent` and the
    gradient of the candidate's pre-activation to `d_candidates`.
    """
    kernel = weights["recurrent_kernel"].T
    d_by_gate = _split_by_gate(d_recurrent)
    scratch = np.empty((2 * len(d_state), GRU_UNITS), d_state.dtype)
    for step, cache in reversed(tape):
        gates = cache[:2]
        d_gates = cache[3:]
        d_active_state = d_state[: cache.shape[1]]
        update = cache[0]
        reset = cache[1]
        candidate = cache[2]
        state_diff = cache[3]
        recurrent_term = cache[4]
        one_minus_gates = np.subtract(
            1, gates, scratch[: 2 * len(d_active_state)].reshape(gates.shape)
        )
        d_candidate = np.multiply(
            d_active_state, one_minus_gates[0], d_candidates[step]
        )
        candidate *= candidate
        d_candidate *= np.subtract(1, candidate, candidate)
        state_diff *= d_active_state
        recurrent_term *= d_candidate
        d_gates *= gates
        d_gates *= one_minus_gates
        d_by_gate[:2, step], d_by_gate[2, step] = d_gates, np.multiply(
            d_candidate, reset, reset
        )
        d_active_state *= update
        d_active_state += np.matmul(d_recurrent[step], kernel, candidate)


@dataclass(frozen=True)
class Gru:
    """GRU implementation of `Architecture`.

    The hidden state is also updated on padding unless `skip_padding` is set. Skipping saves two thirds
    of the time steps, and the network does not have to learn to retain a short review across them.
    Both dropouts use one mask for the whole sequence (Gal and Ghahramani, 2016).
    """

    skip_padding: bool
    input_dropout: float = 0.0
    dimension_dropout: float = 0.0
    learn_embedding: bool = False

    def shapes(self, vector_size: int) -> dict[str, tuple[int, int]]:
        return {
            "input_kernel": (vector_size, 3 * GRU_UNITS),
            "input_bias": (1, 3 * GRU_UNITS),
            "recurrent_kernel": (GRU_UNITS, 3 * GRU_UNITS),
            "recurrent_bias": (1, 3 * GRU_UNITS),
            "output_kernel": (GRU_UNITS, len(CLASS_IDS)),
            "output_bias": (1, len(CLASS_IDS)),
        }

    def initial_weights(self, vectors: Weights, rng: np.random.Generator) -> Weights:
        embedding = vectors["embedding"]
        rms_norm = (
            np.linalg.norm(embedding) / np.sqrt(max(vectors["found"].sum(), 1)) or 1.0
        )
        stddevs = {
            "input_kernel": 0.3 / rms_norm,
            "recurrent_kernel": 0.04,
            "output_kernel": 0.125,
        }
        weights = {
            name: rng.normal(0, stddevs.get(name, 0), shape).astype(np.float32)
            for name, shape in self.shapes(embedding.shape[1]).items()
        }
        # Chrono initialisation with time scales of 2 to 100 tokens (Tallec and Ollivier, 2018).
        weights["input_bias"][_UPDATE_GATE_SLICE] = np.log(
            rng.uniform(2, 100, GRU_UNITS)
        )
        if self.learn_embedding:
            weights["embedding"] = embedding
        return weights

    def _dropout(self, rng: np.random.Generator, shape: tuple[int, int]) -> np.ndarray:
        mask = np.ones(shape, np.float32)
        for rate in (self.dimension_dropout, self.input_dropout):
            mask *= (rng.random(shape, np.float32) >= rate) / np.float32(1 - rate)
        return mask

    def _lengths(self, ids: np.ndarray) -> np.ndarray:
        return (
            (ids != PADDING_ID).sum(axis=1)
            if self.skip_padding
            else np.full(len(ids), ids.shape[1])
        )

    def probabilities(self, weights: Weights, ids: np.ndarray) -> np.ndarray:
        unique_ids, compact_ids = compact_word_ids(ids)
        projected = _project_inputs(weights, weights["embedding"][unique_ids])
        lengths = self._lengths(ids)
        length_order = np.argsort(lengths)
        final_states = np.empty((len(ids), GRU_UNITS), projected.dtype)
        cache = np.empty((5 * _SEQUENCES_PER_BATCH, GRU_UNITS), projected.dtype)
        for start in range(0, len(ids), _SEQUENCES_PER_BATCH):
            chunk = length_order[start : start + _SEQUENCES_PER_BATCH]
            packed = _pack_sequences(lengths[chunk])
            input_ids = compact_ids[chunk[packed.sequence], packed.position]
            cell = _GruCell(weights, len(chunk), projected.dtype)
            for step in packed.steps:
                step_inputs = projected.take(input_ids[step], axis=0)
                cell.advance(
                    _split_by_gate(step_inputs),
                    cache[: 5 * len(step_inputs)].reshape(5, -1, GRU_UNITS),
                )
            final_states[chunk[packed.order]] = cell.state
        return _predict_probabilities(weights, final_states)

    def gradients(
        self,
        weights: Weights,
        ids: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, dict[str, SparseGradient]]:
        packed = _pack_sequences(self._lengths(ids))
        word_ids = ids[packed.sequence, packed.position]
        # A frozen all-zero padding vector adds nothing to the input products, and most positions may be padding.
        has_zero_padding = not (
            self.skip_padding
            or self.learn_embedding
            or weights["embedding"][PADDING_ID].any()
        )
        input_indices = (
            np.flatnonzero(word_ids != PADDING_ID) if has_zero_padding else slice(None)
        )
        dropout_mask = self._dropout(rng, (len(ids), weights["embedding"].shape[1]))

        def apply_dropout(vectors: np.ndarray) -> np.ndarray:
            if has_zero_padding:
                return np.multiply(
                    vectors, dropout_mask[packed.sequence[input_indices]], vectors
                )
            sorted_mask = dropout_mask[packed.order]
            for step in packed.steps:
                vectors[step] *= sorted_mask[: step.stop - step.start]
            return vectors

        vectors = apply_dropout(
            weights["embedding"].take(word_ids[input_indices], axis=0)
        )
        projected = projected_words = _project_inputs(weights, vectors)
        if has_zero_padding:
            projected = np.full(
                (len(word_ids), 3 * GRU_UNITS),
                weights["input_bias"],
                projected_words.dtype,
            )
            projected[input_indices] = projected_words
        # Use a single allocation so that the allocator can reuse it for the next batch without new page faults.
        buffer = np.empty((7, len(word_ids), GRU_UNITS), projected.dtype)
        states = buffer[0]
        d_candidates = buffer[1]
        caches = buffer[2:].reshape(-1, 5 * GRU_UNITS)
        cell = _GruCell(weights, len(ids), projected.dtype)
        inputs = _split_by_gate(projected)
        tape = [(step, caches[step].reshape(5, -1, GRU_UNITS)) for step in packed.steps]
        for step, cache in tape:
            states[step] = cell.state[: cache.shape[1]]
            cell.advance(inputs[:, step], cache)
        probabilities = _predict_probabilities(weights, cell.state)

        d_logits = log_loss_gradient(probabilities, labels[packed.order])
        d_products = projected
        _backprop_through_time(
            weights,
            tape,
            d_logits @ weights["output_kernel"].T,
            d_products,
            d_candidates,
        )
        gradients = {
            "recurrent_kernel": SparseGradient(states.T @ d_products),
            "recurrent_bias": SparseGradient(d_bias := d_products.sum(axis=0)),
            "output_kernel": SparseGradient(cell.state.T @ d_logits),
            "output_bias": SparseGradient(d_logits.sum(axis=0)),
        }
        # The input and recurrent products have the same gradients, except in the candidate columns.
        d_products[_CANDIDATE_SLICE] = d_candidates
        gradients["input_kernel"] = SparseGradient(
            vectors.T @ d_products[input_indices]
        )
        gradients["input_bias"] = SparseGradient(
            np.append(d_bias[:-GRU_UNITS], d_candidates.sum(axis=0))
        )
        if self.learn_embedding:
            gradients["embedding"] = _sum_gradients_by_word(
                word_ids, apply_dropout(d_products @ weights["input_kernel"].T)
            )
        return probabilities[np.argsort(packed.order)], gradients


def _sum_gradients_by_word(
    word_ids: np.ndarray, d_vectors: np.ndarray
) -> SparseGradient:
    sort_order = np.argsort(word_ids)
    rows, starts = np.unique(word_ids[sort_order], return_index=True)
    return SparseGradient(np.add.reduceat(d_vectors[sort_order], starts), rows)
