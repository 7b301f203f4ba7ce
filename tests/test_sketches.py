"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from tamiz.plans import features, insights
from tests import brute_force


@pytest.fixture(params=["awkward_dir", "large_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    stop_words = {row["word"] for row in brute_force.table(data_dir, "stop_words")}
    exact_counts = Counter()
    for text in {
        row["submission_id"]: row["text"]
        for row in brute_force.table(data_dir, "submissions")
    }.values():
        exact_counts.update(brute_force.count_topic_terms(text, stop_words))
    total = exact_counts.total()
    rows = insights.approx_frequent_terms(spark, data_dir).collect()
    assert {row.term for row in rows} >= {
        term for term, count in exact_counts.items() if count >= 0.001 * total
    }
    for row in rows:
        assert exact_counts[row.term] >= 0.0008 * total
        assert (row.estimated_count, row.total_terms) == (
            pytest.approx(exact_counts[row.term], abs=0.0001 * total),
            total,
        )
