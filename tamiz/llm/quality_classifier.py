"""Document quality classifier using regularised quadratic discriminant analysis (QDA) on document statistics.

Good and bad documents are each modelled as a Gaussian with its own covariance, so an outlier in any
direction can be classified as bad. Fitting needs only additive sufficient statistics, which Spark aggregates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import (
    SPARSE_ENTRY_SCHEMA,
    ROW_KEY_TYPE,
    to_sparse_entries,
    map_slices,
    row_key,
    sum_sparse_entries,
    select_texts,
)
from tamiz.llm.checkpoints import checkpoint_reliably
from tamiz.llm.kernels.arrays import to_list_array
from tamiz.llm.kernels.statistics import N_STATISTICS, compute_document_statistics

THRESHOLD = 0.7
SHRINKAGE = 0.1

_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class _Gaussian:
    """A multivariate Gaussian, stored as its mean and the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all distributions."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A fitted QDA model. If either class had no training data, it has no distributions and always predicts the prior."""

    prior_log_odds: float
    bad_and_good: tuple[_Gaussian, _Gaussian] | None

    @classmethod
    def fit(
        cls, features: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE
    ) -> "Discriminant":
        """Fit on the rows of `features` (see `extract_features`) whose `doc_id` has a `quality` label of 0 or 1.

        Each class covariance is shrunk towards the diagonal covariance of all labelled documents with
        weight `shrinkage`, or more for a class with few samples. Duplicate labels count once.
        """
        moments = _compute_moments(features, labels)
        class_counts = moments[:, 0, 0]
        prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
        if not class_counts.all():
            return cls(prior_log_odds, None)
        shrinkage_target = np.diag(
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
        )

        def fit_gaussian(label: int) -> _Gaussian:
            mean, covariance = _mean_and_covariance(moments[label])
            weight = max(shrinkage, 1 / (1 + class_counts[label]))
            return _Gaussian(
                mean,
                np.linalg.inv(
                    np.linalg.cholesky(
                        (1 - weight) * covariance + weight * shrinkage_target
                    )
                ),
            )

        return cls(prior_log_odds, (fit_gaussian(0), fit_gaussian(1)))

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of `statistics`."""
        log_odds = np.full(len(statistics), self.prior_log_odds)
        if self.bad_and_good:
            bad, good = self.bad_and_good
            log_odds += good.log_density(statistics) - bad.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Replace the `statistics` column with `score` and `predicted` (1 if `score` >= `threshold`, else 0)."""

        @F.arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_statistics_to_matrix(statistics)))

        scored = features.withColumn("score", predict_probability("statistics")).drop(
            "statistics"
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _statistics_to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)


def _compute_moments(features: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per label, giving the count, sums and cross products in one matrix."""
    n_columns = N_STATISTICS + 1

    def compute_partial_moments(batch: pa.RecordBatch) -> list:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _statistics_to_matrix(batch["statistics"])]
        )
        rows_by_label = [
            design_matrix[batch["quality"].to_numpy() == label] for label in (0, 1)
        ]
        return to_sparse_entries(np.stack([rows.T @ rows for rows in rows_by_label]))

    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int")
    ).filter("quality IN (0, 1)")
    labelled = features.join(valid_labels.distinct(), "doc_id").select(
        "quality", "statistics"
    )
    return sum_sparse_entries(
        map_slices(
            labelled, compute_partial_moments, SPARSE_ENTRY_SCHEMA, "statistics"
        ),
        (2, n_columns, n_columns),
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `row_key` and the full-text `statistics` vector for each row of `docs`."""

    def extract_batch(batch: pa.RecordBatch) -> list:
        statistics = compute_document_statistics(batch["text"]).ravel()
        return [
            batch["doc_id"],
            batch["row_key"],
            to_list_array(statistics, np.arange(len(batch) + 1) * N_STATISTICS),
        ]

    schema = f"doc_id BIGINT, row_key {ROW_KEY_TYPE}, statistics ARRAY<DOUBLE>"
    return map_slices(select_texts(docs, row_key()), extract_batch, schema)


def classify(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit on the labelled documents and score every row, returning `doc_id`, `row_key`, `score` and `predicted`.

    Scores depend only on the text, so identical texts get the same score. Null text is treated as empty,
    rows with a null id are scored but excluded from training, and label rows containing a null are ignored.
    With no labels, every score is 0.5. Very long texts are not chunked and need tens of bytes of memory
    per input byte.
    """
    features = checkpoint_reliably(extract_features(docs))
    return Discriminant.fit(features, labels).score(features, threshold)
