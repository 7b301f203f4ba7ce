import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tamiz.kernels import batches, lda
from tamiz.kernels.descent import softmax, compute_batch_metrics
from tamiz.kernels.gru import Gru, _GruCell
from tamiz.kernels.pooled import PooledLogistic, mean_pool_embeddings
from tests import brute_force

IDS = np.array([[3, 1, 3, 0, 0], [0, 0, 0, 0, 0], [2, 4, 5, 1, 2], [4, 0, 0, 0, 0]])
LABELS = np.array([0, 2, 1, 2])


def make_random_weights(architecture) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, shape)
        for name, shape in (architecture.shapes(7) | {"embedding": (6, 7)}).items()
    }
    return weights | {"found": np.arange(6) > 1}


@pytest.mark.parametrize("skip_padding", [False, True])
def test_batched_gru_matches_per_sequence_reference(skip_padding):
    gru = Gru(skip_padding)
    rng = np.random.default_rng(1)
    weights = make_random_weights(gru)
    ids = rng.integers(1, 6, (300, 9)) * (np.arange(9) < rng.integers(0, 10, (300, 1)))
    expected = [
        brute_force.run_gru(
            weights, weights["embedding"][row[row > 0] if skip_padding else row]
        )
        for row in ids
    ]
    np.testing.assert_allclose(gru.probabilities(weights, ids), expected, rtol=1e-10)


@pytest.mark.parametrize(
    "architecture",
    [
        Gru(skip_padding=False),
        Gru(skip_padding=True, input_dropout=0.3, learn_embedding=True),
        PooledLogistic(),
    ],
)
def test_gradients_match_finite_differences(architecture):
    weights = make_random_weights(architecture)
    rng = np.random.default_rng(2)

    def run_with_fixed_dropout(params: dict[str, np.ndarray]):
        return architecture.gradients(params, IDS, LABELS, np.random.default_rng(3))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = run_with_fixed_dropout(weights | {name: weights[name] + delta})[
            0
        ]
        return compute_batch_metrics(probabilities, LABELS)[1] / len(IDS)

    gradients = run_with_fixed_dropout(weights)[1]
    assert set(gradients) == set(architecture.initial_weights(weights, rng))
    for name, (values, rows) in gradients.items():
        direction = 1e-6 * rng.normal(size=weights[name].shape)
        central_difference = (
            compute_loss(name, direction) - compute_loss(name, -direction)
        ) / 2
        assert (values * direction[rows]).sum() == pytest.approx(
            central_difference, 1e-5
        )


def test_input_projection_skips_padding_with_zero_embedding():
    class MatmulSpy(np.ndarray):
        def __rmatmul__(self, vectors):
            matmul_row_counts.append(len(vectors))
            return vectors @ np.asarray(self)

    weights = make_random_weights(Gru(skip_padding=False))
    matmul_row_counts = []
    weights["embedding"][batches.PADDING_ID] = 0
    expected, expected_grads = Gru(False, learn_embedding=True).gradients(
        weights, IDS, LABELS, np.random.default_rng(0)
    )
    weights["input_kernel"] = weights["input_kernel"].view(MatmulSpy)
    probabilities, gradients = Gru(False).gradients(
        weights, IDS, LABELS, np.random.default_rng(0)
    )
    assert matmul_row_counts == [np.count_nonzero(IDS)]
    np.testing.assert_allclose(probabilities, expected)
    for name, gradient in gradients.items():
        np.testing.assert_allclose(gradient.values, expected_grads[name].values)


def test_challenger_is_linear_model_over_pooled_embeddings():
    weights = make_random_weights(PooledLogistic())
    expected = softmax(
        mean_pool_embeddings(weights, IDS)[1] @ weights["output_kernel"]
        + weights["output_bias"]
    )
    np.testing.assert_allclose(
        PooledLogistic().probabilities(weights, IDS), expected, rtol=1e-12
    )


def test_encoding_handles_padding_and_oov_tokens():
    tokens = pa.array([["sliced off"], ["b", "x"], [], ["a", "a", "b", "a"]]).slice(1)
    ids = batches.pad_sequences(
        batches.tokens_to_ids(tokens, pa.array(["<OOV>", "a", "b"])), 4
    )
    assert ids.tolist() == [[3, 1, 0, 0], [0] * 4, [2, 2, 3, 2]]


def test_exp_digamma_matches_numerical_log_gamma_derivative():
    points = np.array([0.05, 0.2, 1, 7.5, 1000])
    derivatives = [
        (math.lgamma(x * (1 + 1e-5)) - math.lgamma(x * (1 - 1e-5))) / (2e-5 * x)
        for x in points
    ]
    np.testing.assert_allclose(lda.exp_digamma(points), np.exp(derivatives), rtol=1e-5)


def test_chunked_topic_inference_matches_per_review_reference():
    rng = np.random.default_rng(4)
    topic_weights = lda.exp_dirichlet_expectation(rng.gamma(0.5, 10, (4, 300)) + 0.25)
    term_ids = [
        rng.choice(300, length, replace=False)
        for length in [0, 300, *rng.integers(0, 60, 1500)]
    ]
    counts = [rng.integers(1, 4, len(ids)) for ids in term_ids]
    mixtures = []
    reference_counts = np.zeros_like(topic_weights)
    for ids, term_counts in zip(term_ids, counts):
        concentration = np.ones(4)
        for _ in range(7):
            topic_counts = (
                lda.exp_digamma(concentration)[:, None] * topic_weights[:, ids]
            )
            topic_counts *= term_counts / topic_counts.sum(axis=0)
            concentration = 0.25 + topic_counts.sum(axis=1)
        mixtures.append(concentration / concentration.sum())
        reference_counts[:, ids] += topic_counts

    columns = pa.array(term_ids), pa.array(counts)
    actual_counts = sum(
        lda.compute_expected_counts(topic_weights, chunk, 7)
        for chunk in lda.iter_bow_chunks(*columns)
    )
    np.testing.assert_allclose(
        lda.infer_topic_mixtures(topic_weights, *columns, 7), mixtures
    )
    np.testing.assert_allclose(actual_counts, reference_counts)
    assert actual_counts.sum() == pytest.approx(np.concatenate(counts).sum())


def test_gru_time_step_does_not_allocate_arrays():
    cell = _GruCell(make_random_weights(Gru(True)), 512, float)
    projected = np.ones((3, *cell.state.shape))
    step_cache = np.empty((5, *cell.state.shape))
    tracemalloc.start()
    try:
        cell.advance(projected, step_cache)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cell.state.all() and peak_bytes < cell.state.nbytes / 10


def test_all_padding_batch_has_gradient_only_for_output_bias():
    gru = Gru(skip_padding=True, learn_embedding=True)
    gradients = gru.gradients(
        make_random_weights(gru), 0 * IDS, LABELS, np.random.default_rng(0)
    )[1]
    assert [name for name, gradient in gradients.items() if gradient.values.any()] == [
        "output_bias"
    ]
