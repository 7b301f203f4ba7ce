"""Tests for converting a review's words into counts of in-vocabulary terms."""

import pyarrow as pa

from tamiz.kernels.batches import count_vectorize


def test_bigrams_do_not_cross_review_boundaries():
    words = pa.array(
        [["sliced", "off"], ["a", "b", "a", "b"], [], ["a"], ["b", "x"]]
    ).slice(1)
    vocabulary = pa.array(["a", "a b", "b a", "b x"])
    term_counts = [
        dict(zip(*vector.values()))
        for vector in count_vectorize(words, vocabulary).to_pylist()
    ]
    assert term_counts == [{0: 2, 1: 2, 2: 1}, {}, {0: 1}, {3: 1}]
    assert count_vectorize(words.slice(1, 1), vocabulary).to_pylist() == [
        {"term_ids": [], "counts": []}
    ]
