"""Join fact rows to a lookup table with a unique key, handling any table size and key skew."""

import itertools
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.operators import bloom
from tamiz.operators.broadcasts import (
    broadcast_if_small,
    broadcast_limit,
    estimate_size_bytes,
    fits_broadcast,
    measure_size_bytes,
    row_bytes,
)
from tamiz.operators.skew import (
    NULL_HOT_KEYS,
    HotKeys,
    hot_keys,
    salted_join,
    estimate_hot_keys,
)

# Entries are ranked in log-scale frequency buckets, with this many buckets per doubling.
_LEVELS_PER_OCTAVE = 8

Clustering = tuple[int, *tuple[str, ...]]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a unique join key and a measured size.

    `uses` names a column with the number of fact rows per key. It is only valid if the counts come from the
    same facts the table is joined to, and the table contains all their frequent keys. `frequency` names a column
    that is only a hint about which keys are common, such as their counts at fit time.
    """

    rows: DataFrame
    key: str
    n_bytes: int
    uses: str | None = None
    frequency: str | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        uses: str | None = None,
        frequency: str | None = None,
    ) -> "Lookup":
        """Build a lookup by materializing `rows` and measuring their size."""
        materialized = materialize(rows)
        return cls(materialized, key, measure_size_bytes(materialized), uses, frequency)

    @property
    def is_small(self) -> bool:
        """Whether the whole table fits within the broadcast limit."""
        return fits_broadcast(self.rows.sparkSession, self.n_bytes)

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
        cluster_by: Clustering | None = None,
        n_keys: int | None = None,
    ) -> DataFrame:
        """Join `expand(facts)` to the lookup table on its key; `how` is "left" or "inner".

        There are four join strategies, all with the same result.

        - A small table is broadcast.
        - For a small input, such as a micro-batch, only the matching entries are broadcast, if they fit.
          This is skipped when `n_keys`, the row count of the expanded facts, is given.
        - With a `frequency`, the most frequent entries are broadcast, and the remaining rows use the next strategy.
          This expands the facts twice, but a few words make up most of any text, so little data is shuffled.
        - Otherwise the facts are expanded once for a single shuffle join. Keys that are hot
          in these facts are salted, whether or not they are in the table.

        In an inner join with `n_keys`, a Bloom filter built on the smaller side drops unmatched rows from the
        larger side before the shuffle, so each batch shuffles only the entries it needs.

        `expand` explodes a fact into keyed rows, such as a review into its terms. `cluster_by` gives a
        partition count and columns to repartition the result by; for a broadcast join, the facts are
        repartitioned before they are expanded.
        """

        def apply_clustering(rows: DataFrame) -> DataFrame:
            return rows.repartition(*cluster_by) if cluster_by else rows

        lookup = self
        if (
            n_keys is None
            and not self.is_small
            and fits_broadcast(facts.sparkSession, estimate_size_bytes(facts))
        ):
            fact_keys = broadcast_if_small(
                materialize(expand(facts).select(self.key).distinct())
            )
            lookup = Lookup.of(
                self.rows.join(fact_keys, self.key, "left_semi"),
                self.key,
                self.uses,
                self.frequency,
            )
        if lookup.is_small:
            return expand(apply_clustering(facts)).join(
                F.broadcast(lookup.rows), self.key, how
            )
        if (is_frequent := lookup._commonest()) is None:
            return apply_clustering(lookup._shuffled(facts, expand, how, n_keys))
        frequent = F.broadcast(lookup.rows.filter(is_frequent))
        rare = replace(lookup, rows=lookup.rows.filter(~is_frequent).hint("merge"))
        rare_joined = rare._shuffled(
            facts,
            lambda df: expand(df).join(frequent, self.key, "left_anti"),
            how,
            n_keys,
        )
        return (
            expand(apply_clustering(facts))
            .join(frequent, self.key)
            .unionByName(apply_clustering(rare_joined))
        )

    def _commonest(self) -> Column | None:
        """Return a predicate for the most frequent entries that fit in half the broadcast limit, or None.

        The limit is halved because these entries are broadcast twice.
        """
        if not self.frequency or not (
            max_bytes := broadcast_limit(self.rows.sparkSession) // 2
        ):
            return None
        bucket = F.floor(
            _LEVELS_PER_OCTAVE * F.log2(F.greatest(self.frequency, F.lit(1)))
        )
        bucket_sizes = sorted(
            self.rows.groupBy(bucket).agg(F.sum(row_bytes(self.rows))).collect(),
            reverse=True,
        )
        n_buckets = sum(
            total <= max_bytes
            for total in itertools.accumulate(n_bytes for _, n_bytes in bucket_sizes)
        )
        return bucket >= bucket_sizes[n_buckets - 1][0] if n_buckets else None

    def _shuffled(
        self,
        facts: DataFrame,
        expand: Callable[[DataFrame], DataFrame],
        how: str,
        n_keys: int | None,
    ) -> DataFrame:
        rows, entries = expand(facts), self.rows
        if n_keys is not None and how == "inner":
            if (n_entries := entries.count()) < n_keys:
                rows = bloom.bloom_prefilter(rows, entries, self.key, n_entries)
            else:
                entries = bloom.bloom_prefilter(entries, rows, self.key, n_keys)
        return salted_join(rows, entries, self.key, self._hot_keys(facts, expand), how)

    def _hot_keys(
        self, facts: DataFrame, expand: Callable[[DataFrame], DataFrame]
    ) -> HotKeys:
        """Find the hot keys in the facts. Fit-time frequencies are unreliable: a key may be pruned, new or spiking."""
        if self.uses:
            return NULL_HOT_KEYS | hot_keys(self.rows, self.key, F.col(self.uses))
        return estimate_hot_keys(facts, self.key, expand)
