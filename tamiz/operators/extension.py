"""Extend the training data with customer reviews rated on a different scale."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.operators import corpus
from tamiz.operators.leakage import Leaks


class RatedSource(NamedTuple):
    """Raw reviews (`review_id`, `text`, `label`, `split`) rated on a five-point scale starting at `lowest_label`."""

    name: str
    rows: DataFrame
    lowest_label: int

    def _tagged(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            F.lit(self.name).alias("source"),
            F.col("review_id").alias("source_id"),
            *columns
        )

    def prepared(self) -> DataFrame:
        """Return the valid reviews from `corpus.prepare`, keeping the original `text` and `label` columns."""
        with_originals = self.rows.withColumn("sent", F.struct("text", "label"))
        return (
            corpus.prepare(with_originals, self.lowest_label)
            .select("*", "sent.*")
            .drop("sent")
        )

    def accepted(self, prepared: DataFrame) -> DataFrame:
        """Project prepared reviews from this source to the extended corpus schema."""
        return self._tagged(prepared, *corpus.PREPARED_COLUMNS[1:])

    def refused(self, rejected: DataFrame | None = None) -> DataFrame:
        """Project rows with a rejection `reason` to the quarantine schema. Defaults to this source's invalid rows."""
        rejected = (
            corpus.get_rejected_rows(self.rows, self.lowest_label)
            if rejected is None
            else rejected
        )
        return self._tagged(rejected, "text", "label", "split", "reason")


def extend(existing: RatedSource, incoming: RatedSource) -> tuple[DataFrame, DataFrame]:
    """Return the extended corpus and the quarantined rows. Every input row appears in exactly one of them.

    An incoming review is rejected if its cleaned text matches an existing test review. This keeps the leak-free
    test set unchanged, so metrics from before and after are comparable. Null text never matches.
    """
    reviews = existing.prepared()
    flagged = Leaks.exact(
        materialize(incoming.prepared()), reviews.filter("split = 'test'")
    ).marked()
    leaked = incoming.refused(
        flagged.filter("leaked").withColumn("reason", F.lit("text_in_test"))
    )
    extended = existing.accepted(reviews).union(
        incoming.accepted(flagged.filter("NOT leaked"))
    )
    return extended, existing.refused().union(incoming.refused()).union(leaked)
