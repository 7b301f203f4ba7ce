import numpy as np
import pyarrow as pa
import pytest

from tamiz.cluster import create_small_dataframe
from tamiz.llm.kernels.statistics import compute_document_statistics
from tamiz.llm.quality_classifier import classify
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, table


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id BIGINT, quality INT")


def test_scores_match_reference_quadratic_discriminant(spark):
    texts = [
        generate_prose(n, 40 + n) + "!" * (n % 3 == 0) * (n % 5) for n in range(90)
    ]
    quality = np.array([int(n % 3 > 0) for n in range(90)])
    features = compute_document_statistics(pa.array(texts))
    densities = []
    for label in (0, 1):
        class_features = features[:60][quality[:60] == label]
        covariance = 0.9 * np.cov(class_features.T, bias=True) + 0.1 * np.diag(
            features[:60].var(axis=0) + 1e-3
        )
        centered = features - class_features.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            (len(class_features) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    labels = [
        *enumerate(quality[:60].tolist()),
        (0, 0),
        (70, None),
        (None, 1),
        (71, 7),
        (999, 0),
    ]
    scored_rows = (
        classify(table(spark, list(enumerate(texts))), make_labels_df(spark, labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        densities[1] / sum(densities), abs=1e-6
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)


def test_statistics_match_hand_computed_values():
    def log_odds(count: int, total: int) -> float:
        return np.log((count + 0.5) / (total - count + 0.5))

    text = "Buy buy it now!\nBuy buy it now!\n\nOnly $25, café | ok."
    n_words, n_bytes = 13, 54
    short_words = 8
    adjacent_repeats = 2
    repeated_words = 5
    repeated_trigrams = 2
    capitals = 3
    digits = 2
    periods = 1
    commas = 1
    exclamations = 2
    symbols = 1
    pipes = 1
    newlines = 3
    assert compute_document_statistics(pa.array([text]))[0] == pytest.approx(
        [
            np.log(1 + n_words),
            np.log((41 + 1) / (n_words + 1)),
            *(
                log_odds(n, n_words)
                for n in (
                    short_words,
                    adjacent_repeats,
                    repeated_words,
                    repeated_trigrams,
                )
            ),
            log_odds(1, 3),
            *(
                log_odds(n, n_bytes)
                for n in (
                    capitals,
                    digits,
                    periods,
                    commas,
                    exclamations,
                    symbols,
                    pipes,
                    newlines,
                )
            ),
        ]
    )


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "same same\nsame same",
        "same",
    ]
    unbatched_stats = np.vstack(
        [compute_document_statistics(pa.array([text])) for text in texts]
    )
    assert np.isfinite(unbatched_stats).all() and np.array_equal(
        compute_document_statistics(pa.array(texts)), unbatched_stats
    )


@pytest.mark.parametrize(
    ("labels", "prior"),
    [([], 1 / 2), ([(9004, 1)], 2 / 3), ([(9004, 0), (9010, 1)], None)],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels, prior):
    scores = [
        row.score
        for row in classify(
            table(spark, EDGE_CASE_ROWS), make_labels_df(spark, labels)
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert prior is None or scores == pytest.approx([prior] * len(scores))


def test_empty_input_returns_no_scores(spark):
    assert classify(table(spark, []), make_labels_df(spark, [(1, 1)])).count() == 0
