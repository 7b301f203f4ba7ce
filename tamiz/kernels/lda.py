"""The per-review E-step of variational inference for latent Dirichlet allocation (Blei et al., 2003)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SLOTS_PER_CHUNK = 16_000


class BagOfWordsChunk(NamedTuple):
    """Sparse term counts for selected `rows` of a batch, shaped (slots, reviews) and padded with zero counts."""

    rows: np.ndarray
    term_ids: np.ndarray
    counts: np.ndarray


def iter_bow_chunks(term_ids: pa.Array, counts: pa.Array) -> Iterator[BagOfWordsChunk]:
    """Yield the non-empty reviews, bucketed by length, in chunks that fit the CPU cache."""
    lengths = term_ids.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    flat_ids, flat_counts = (
        np.append(column.flatten().to_numpy(), 0) for column in (term_ids, counts)
    )
    non_empty_rows = np.flatnonzero(lengths)
    length_buckets = np.ceil(2 * np.log2(lengths[non_empty_rows] + 4))
    for bucket in np.unique(length_buckets):
        rows = non_empty_rows[length_buckets == bucket]
        slots = np.arange(lengths[rows].max())[:, None]
        rows_per_chunk = max(_SLOTS_PER_CHUNK // len(slots), 1)
        for chunk_rows in np.split(
            rows, range(rows_per_chunk, len(rows), rows_per_chunk)
        ):
            flat_indices = np.where(
                slots < lengths[chunk_rows], starts[chunk_rows] + slots, -1
            )
            yield BagOfWordsChunk(
                chunk_rows, flat_ids[flat_indices], flat_counts[flat_indices]
            )


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) for positive x, using the asymptotic series at x + 4."""
    shifted = x + 3.5
    inverse_square = 1 / (shifted * shifted)
    series = shifted * (1 + inverse_square * (1 / 24 - inverse_square * (37 / 5760)))
    return series * np.exp(-(1 / x + 1 / (x + 1) + 1 / (x + 2) + 1 / (x + 3)))


def exp_dirichlet_expectation(pseudo_counts: np.ndarray) -> np.ndarray:
    """Return exp(E[log p(term | topic)]) as (topics, terms). Only ratios matter, so each term's max is scaled to 1."""
    expected = exp_digamma(pseudo_counts) / exp_digamma(
        pseudo_counts.sum(axis=1, keepdims=True, initial=1e-9)
    )
    return expected / expected.max(axis=0)


def _run_e_step(
    exp_elog_beta: np.ndarray, chunk: BagOfWordsChunk, n_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the topic mixtures (topics, reviews) and the expected counts (topics, slots, reviews).

    Every review has the same initialization and number of iterations, so its result does not depend on
    the other reviews in the chunk. The computation uses the dtype of `exp_elog_beta`.
    """
    prior = 1 / len(exp_elog_beta)
    slot_weights = exp_elog_beta.take(chunk.term_ids, axis=1)
    counts = chunk.counts.astype(exp_elog_beta.dtype)
    concentration = np.ones(
        (len(exp_elog_beta), 1, len(chunk.rows)), exp_elog_beta.dtype
    )
    expected_counts = np.empty_like(slot_weights)
    for _ in range(n_iterations):
        np.multiply(slot_weights, exp_digamma(concentration), out=expected_counts)
        expected_counts *= counts / expected_counts.sum(axis=0, initial=1e-30)
        concentration = prior + expected_counts.sum(axis=1, keepdims=True)
    return (concentration / concentration.sum(axis=0))[:, 0], expected_counts


def infer_topic_mixtures(
    exp_elog_beta: np.ndarray, term_ids: pa.Array, counts: pa.Array, n_iterations: int
) -> np.ndarray:
    """Infer topic mixtures, shaped (reviews, topics). A review with no terms gets the uniform prior."""
    mixtures = np.full((len(term_ids), len(exp_elog_beta)), 1 / len(exp_elog_beta))
    for chunk in iter_bow_chunks(term_ids, counts):
        mixtures[chunk.rows] = _run_e_step(exp_elog_beta, chunk, n_iterations)[0].T
    return mixtures


def compute_expected_counts(
    exp_elog_beta: np.ndarray, chunk: BagOfWordsChunk, n_iterations: int
) -> np.ndarray:
    """Return the expected topic-term counts, summed over the reviews in the chunk."""
    slot_counts = _run_e_step(exp_elog_beta, chunk, n_iterations)[1]
    return np.array(
        [
            np.bincount(chunk.term_ids.ravel(), topic.ravel(), exp_elog_beta.shape[1])
            for topic in slot_counts
        ]
    )


def completion_log_likelihood(
    exp_elog_beta: np.ndarray,
    term_weights: np.ndarray,
    chunk: BagOfWordsChunk,
    n_iterations: int,
) -> np.ndarray:
    """Predict held-out terms (odd ids) from observed ones (even ids); return their count and total log likelihood."""
    held_out_counts = chunk.counts * (chunk.term_ids % 2)
    mixtures = _run_e_step(
        exp_elog_beta,
        chunk._replace(counts=chunk.counts - held_out_counts),
        n_iterations,
    )[0]
    likelihoods = (mixtures[:, None] * term_weights[:, chunk.term_ids]).sum(axis=0)
    return np.array(
        [held_out_counts.sum(), (held_out_counts * np.log(likelihoods)).sum()]
    )
