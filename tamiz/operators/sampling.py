"""Reproducible stratified sampling with an exact number of reviews per split and class."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.operators.ranking import number_rows
from tamiz.settings import CLASS_IDS, SEED, SPLITS

log = logging.getLogger(__name__)

STRATA = tuple(product(SPLITS, CLASS_IDS))


@dataclass(frozen=True)
class StratifiedSample:
    """Sampled reviews, with the sample size (`drawn`) and shortfall (`lacking`) per split and class.

    The `position` column is a consecutive zero-based index, ordered by split, class and sampling order.
    """

    reviews: DataFrame
    drawn: dict[tuple[str, int], int]
    lacking: dict[tuple[str, int], int]


def _stratum_id() -> Column:
    when_clauses = " ".join(
        f"WHEN '{split}' THEN {index}" for index, split in enumerate(SPLITS)
    )
    return F.expr(f"CASE split {when_clauses} END * {len(CLASS_IDS)} + sentiment_id")


def _lookup_by_stratum(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[stratum]")


def _count_per_stratum(reviews: DataFrame) -> list[int]:
    counts = dict(reviews.groupBy("stratum").count().collect())
    return [counts.get(stratum, 0) for stratum in range(len(STRATA))]


def _hash_threshold(sample_size: int, size: int, surplus: float) -> int:
    """Return the 64-bit hash threshold that selects `sample_size` of `size` rows plus `surplus` standard deviations."""
    fraction = (sample_size + surplus * math.sqrt(sample_size)) / max(size, 1)
    return min(int(fraction * 2**64) - 2**63, 2**63 - 1)


def sample_one_in(n: int) -> Column:
    """Return a predicate that selects about one in `n` reviews by hashing their IDs.

    Samples are nested: a review selected for a multiple of `n` is also selected for `n`.
    """
    return (
        F.conv(
            F.substring(F.md5(F.col("review_id").cast("string")), 1, 8), 16, 10
        ).cast("long")
        % n
        == 0
    )


def draw_stratified_sample(
    prepared: DataFrame,
    target_sizes: Mapping[tuple[str, int], int],
    seed: int = SEED,
    surplus: float = 6.0,
) -> StratifiedSample:
    """Sample without replacement by taking the reviews with the smallest seeded ID hashes in each stratum.

    Only hashes below a threshold that almost certainly leaves enough rows are sorted (Meng, 2013), so the
    cost scales with the sample, not the corpus. If a threshold is too low, it is raised and sampling is
    retried; `surplus` therefore affects performance but never the sample.
    """
    hashed = prepared.withColumns(
        {"stratum": _stratum_id(), "lot": F.xxhash64(F.lit(seed), "review_id")}
    )
    stratum_sizes = _count_per_stratum(hashed)
    requested_sizes = [max(target_sizes.get(stratum, 0), 0) for stratum in STRATA]
    sample_sizes = list(map(min, requested_sizes, stratum_sizes))
    while True:
        thresholds = [
            _hash_threshold(n, size, surplus)
            for n, size in zip(sample_sizes, stratum_sizes)
        ]
        candidates = materialize(
            hashed.filter(F.col("lot") <= _lookup_by_stratum(thresholds))
        )
        candidate_counts = _count_per_stratum(candidates)
        if all(count >= n for count, n in zip(candidate_counts, sample_sizes)):
            break
        surplus = 2 * surplus + 1

    cumulative_excess = accumulate(
        (count - n for count, n in zip(candidate_counts, sample_sizes)), initial=0
    )
    reviews = (
        number_rows(candidates, ["stratum", "lot", "review_id"], "position")
        .withColumn(
            "position", F.col("position") - _lookup_by_stratum(list(cumulative_excess))
        )
        .filter(F.col("position") < _lookup_by_stratum(list(accumulate(sample_sizes))))
        .drop("stratum", "lot")
    )
    shortfall = {
        stratum: n - size
        for stratum, n, size in zip(STRATA, requested_sizes, stratum_sizes)
        if n > size
    }
    if shortfall:
        log.warning(
            "the sample is short; reviews lacking per split and class: %s", shortfall
        )
    return StratifiedSample(reviews, dict(zip(STRATA, sample_sizes)), shortfall)


def as_records(sample: StratifiedSample) -> DataFrame:
    """Return the sample in the processed dataset's schema, with `review_id` appended."""
    return sample.reviews.selectExpr(
        "format_string('r%06d', position) AS record_id",
        "split",
        "text_raw",
        "text_raw AS text_classic",
        "text_raw AS text_lda",
        "label_original",
        "sentiment_id",
        "sentiment_label",
        "review_id",
    )
