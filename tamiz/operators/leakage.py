"""Detect texts shared by the training and held-out sets, which would inflate a model's evaluation metrics.

Texts are shuffled as digests and aggregated before any join, so even a text with a billion duplicates
shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import text
from tamiz.operators import bloom
from tamiz.operators.lookup import Lookup

# Held-out texts with at least this many copies stay in the lookup even if not leaked, so the join can salt them.
_HOT_TEXT_MIN_COPIES = 1000


def measure_train_test_overlap(prepared: DataFrame) -> DataFrame:
    """Return one row counting the distinct texts in train, in test and in both, and the leaked test reviews."""
    text_counts = (
        prepared.filter("split IN ('train', 'test')")
        .select("split", text.digest("text_raw").alias("digest"))
        .groupBy("digest")
        .agg(
            *(
                F.expr(f"count(digest) FILTER (WHERE split = '{split}') AS in_{split}")
                for split in ("train", "test")
            )
        )
    )
    return text_counts.selectExpr(
        "count_if(in_train > 0) AS train_texts",
        "count_if(in_test > 0) AS test_texts",
        "count_if(in_train > 0 AND in_test > 0) AS shared_texts",
        "coalesce(sum(if(in_train > 0, in_test, 0)), 0) AS leaked_test_reviews",
    ).withColumn("passed", F.col("shared_texts") == 0)


class Leaks:
    """Identifies held-out reviews whose text also appears in the training set. Null texts never match."""

    def __init__(self, held_out: DataFrame, text_stats: DataFrame):
        """`held_out` must have a `digest` column; `text_stats` provides `held_copies` and `in_train` per digest."""
        self._held_out = held_out
        leaked_or_hot = text_stats.filter(
            f"held_copies >= if(in_train, 1, {_HOT_TEXT_MIN_COPIES})"
        )
        self._texts = Lookup.of(leaked_or_hot, "digest", uses="held_copies")

    @classmethod
    def exact(cls, held_out: DataFrame, train: DataFrame) -> "Leaks":
        """Detect leaks by comparing full text digests."""
        held_out = held_out.withColumn("digest", text.digest("text_raw"))
        all_digests = held_out.selectExpr("digest", "true AS held").unionByName(
            train.select(
                text.digest("text_raw").alias("digest"), F.lit(False).alias("held")
            )
        )
        text_stats = all_digests.groupBy("digest").agg(
            F.expr("count(digest) FILTER (WHERE held) AS held_copies"),
            F.expr("bool_or(NOT held) AS in_train"),
        )
        return cls(held_out, text_stats)

    @classmethod
    def screened(cls, held_out: DataFrame, train: DataFrame, n_reviews: int) -> "Leaks":
        """Detect leaks with Bloom filters built on `train` and sized for all `n_reviews`.

        There are no false negatives, but there may be a few false positives.
        """
        held_out, train = (
            df.withColumn("digest", text.hash64("text_raw")) for df in (held_out, train)
        )
        counts = (
            held_out.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.count("*").alias("held_copies"))
        )
        return cls(
            held_out,
            bloom.screen(
                counts, train.filter("digest IS NOT NULL"), n_reviews, "in_train"
            ),
        )

    def count(self) -> int:
        """Return the number of leaked held-out reviews."""
        return (
            self._texts.rows.filter("in_train").agg(F.sum("held_copies")).first()[0]
            or 0
        )

    def marked(self) -> DataFrame:
        """Return all held-out reviews with a boolean `leaked` column."""
        joined = self._texts.join(self._held_out)
        return joined.withColumn("leaked", F.expr("in_train IS TRUE")).drop(
            *self._texts.rows.columns
        )

    def removed(self) -> DataFrame:
        """Return the held-out reviews with the leaked ones filtered out."""
        return self.marked().filter("NOT leaked").drop("leaked")
