"""A merge-on-read table whose upsert cost scales with the number of changes rather than the table size.

Rows are hash-partitioned into buckets by key. Each bucket has a base segment and a few small deltas with
later changes. A new version writes only deltas and a manifest that maps each segment to its version.
Deltas are merged on read and compacted into a new base once they exceed a fraction of the base's size.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.sources import files
from tamiz.sources.versions import read_table

MIN_BUCKETS = 8
ROWS_PER_BUCKET = 1_000_000
# Buckets grow at the same rate, so their thresholds range from 1x to 2x this ratio to stagger compactions.
MAX_DELTA_RATIO = 0.2

# Takes base rows and all changes to their buckets, in any order, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class BucketSegment(NamedTuple):
    """A bucket's base or delta: the version that wrote it (a path relative to the root) and its row count."""

    version: str
    n_rows: int


def _count_deltas_to_keep(deltas: list[BucketSegment], n_new_rows: int) -> int:
    """Return how many of the oldest deltas to keep; the rest are merged into the new delta.

    Deltas are merged newest first until the preceding one is over twice the merged size. This keeps
    the number of deltas low and rewrites each change only a logarithmic number of times.
    """
    n_retained = len(deltas)
    while n_retained and deltas[n_retained - 1].n_rows <= 2 * n_new_rows:
        n_retained -= 1
        n_new_rows += deltas[n_retained].n_rows
    return n_retained


@dataclass(frozen=True)
class BucketedTable:
    """A table snapshot. `bases` and `deltas` (oldest first) hold the segments of each bucket that has any."""

    spark: SparkSession
    root: str
    key: str
    n_buckets: int
    schema: str
    change_schema: str | None
    bases: dict[int, BucketSegment]
    deltas: dict[int, list[BucketSegment]]

    @classmethod
    def create(cls, df: DataFrame, key: str, root: str, version: str) -> None:
        """Write the initial version, deriving the bucket count from the row count."""
        n_buckets = max(math.ceil(df.count() / ROWS_PER_BUCKET), MIN_BUCKETS)
        empty_table = cls(
            df.sparkSession,
            root,
            key,
            n_buckets,
            df.schema.toNullable().toDDL(),
            None,
            {},
            {},
        )
        replace(
            empty_table, bases=empty_table._write_bases(df, version)
        )._write_manifest(version)

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: str) -> "BucketedTable":
        """Load the snapshot for `version` from its manifest."""
        manifest = files.read_json(spark, f"{version}/manifest.json")
        bases = {
            int(bucket): BucketSegment(*entry)
            for bucket, entry in manifest.pop("bases").items()
        }
        deltas = {
            int(bucket): [BucketSegment(*entry) for entry in entries]
            for bucket, entries in manifest.pop("deltas").items()
        }
        return cls(spark, root, **manifest, bases=bases, deltas=deltas)

    def read(self, merge_fn: MergeFunction) -> DataFrame:
        """Read all rows with the deltas applied."""
        base_df = self._read_bases(self.bases)
        return (
            merge_fn(base_df, self._read("deltas", self.change_schema, self.deltas))
            if self.deltas
            else base_df
        )

    def write(
        self, changes_df: DataFrame, merge_fn: MergeFunction, version: str
    ) -> None:
        """Write a new version that includes `changes_df`, which is read more than once and should be cached."""
        change_counts = dict(changes_df.groupBy(self._bucket()).count().collect())
        to_compact = [
            bucket
            for bucket, n_new_rows in change_counts.items()
            if self._is_due(bucket, n_new_rows)
        ]
        table = replace(self, change_schema=changes_df.schema.toNullable().toDDL())
        if to_compact:
            table = table._compacted(
                changes_df.filter(self._bucket().isin(to_compact)),
                to_compact,
                merge_fn,
                version,
            )
        if append_counts := {
            bucket: change_counts[bucket]
            for bucket in change_counts.keys() - to_compact
        }:
            table = table._extended(
                changes_df.filter(~self._bucket().isin(to_compact)),
                append_counts,
                version,
            )
        table._write_manifest(version)

    def _is_due(self, bucket: int, n_new_rows: int) -> bool:
        n_changes = n_new_rows + sum(
            delta.n_rows for delta in self.deltas.get(bucket, ())
        )
        n_base_rows = self.bases[bucket].n_rows if bucket in self.bases else 0
        return n_changes > MAX_DELTA_RATIO * (1 + bucket / self.n_buckets) * n_base_rows

    def _compacted(
        self,
        changes_df: DataFrame,
        buckets: list[int],
        merge_fn: MergeFunction,
        version: str,
    ) -> "BucketedTable":
        deltas = dict(self.deltas)
        deltas_df = self._read(
            "deltas",
            self.change_schema,
            {bucket: deltas.pop(bucket, []) for bucket in buckets},
        )
        merged_df = merge_fn(
            self._read_bases(buckets), changes_df.unionByName(deltas_df)
        )
        return replace(
            self,
            bases=self.bases | self._write_bases(merged_df, version),
            deltas=deltas,
        )

    def _extended(
        self, changes_df: DataFrame, change_counts: Mapping[int, int], version: str
    ) -> "BucketedTable":
        deltas, to_merge = dict(self.deltas), {}
        for bucket, n_new_rows in change_counts.items():
            segments = deltas.get(bucket, [])
            n_retained = _count_deltas_to_keep(segments, n_new_rows)
            to_merge[bucket] = segments[n_retained:]
            n_rows = n_new_rows + sum(segment.n_rows for segment in to_merge[bucket])
            deltas[bucket] = [*segments[:n_retained], self._part(version, n_rows)]
        self._write(
            changes_df.unionByName(self._read("deltas", self.change_schema, to_merge)),
            f"{version}/deltas",
        )
        return replace(self, deltas=deltas)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), self.n_buckets)

    def _part(self, version: str, n_rows: int) -> BucketSegment:
        return BucketSegment(version.removeprefix(f"{self.root}/"), n_rows)

    def _read(
        self, kind: str, schema: str, segments: Mapping[int, list[BucketSegment]]
    ) -> DataFrame:
        paths = (
            f"{self.root}/{segment.version}/{kind}/bucket={bucket}"
            for bucket in segments
            for segment in segments[bucket]
        )
        return read_table(self.spark, schema, *paths)

    def _read_bases(self, buckets: Iterable[int]) -> DataFrame:
        segments = {
            bucket: [self.bases[bucket]] for bucket in self.bases.keys() & buckets
        }
        return self._read("bases", self.schema, segments)

    def _write(self, df: DataFrame, path: str) -> None:
        """Write rows partitioned by bucket. Rebalancing yields one file per bucket unless it is too large for one task."""
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(path)

    def _write_bases(self, df: DataFrame, version: str) -> dict[int, BucketSegment]:
        self._write(df, f"{version}/bases")
        written_df = read_table(
            self.spark, f"{self.schema}, bucket BIGINT", f"{version}/bases"
        )
        return {
            bucket: self._part(version, n_rows)
            for bucket, n_rows in written_df.groupBy("bucket").count().collect()
        }

    def _write_manifest(self, version: str) -> None:
        manifest = {
            name: value
            for name, value in vars(self).items()
            if name not in ("spark", "root")
        }
        files.write_json(self.spark, f"{version}/manifest.json", manifest)
