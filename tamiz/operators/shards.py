"""Repeated passes over sharded rows, each reduced to one array. All iterative training uses this pattern."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import cached, compute_num_partitions
from tamiz.settings import SEED

FAN_IN = 32
_MAX_ROWS_PER_SHARD = 500_000
# Below this size, task startup overhead outweighs the gain from parallelism.
_MIN_ROWS_PER_SHARD = 500

ShardAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Rows cached or stored for repeated passes, in at most `count` evenly sized partitions."""

    rows: DataFrame
    count: int

    def sum(self, summarise: ShardAggregator) -> np.ndarray:
        """Apply `summarise` to each partition and sum the resulting 1-D arrays.

        Uses tree aggregation on the executors, so at most `FAN_IN` arrays are collected to the driver.
        """
        partial_sums = _one_array_per_task(self.rows, summarise)
        n_partitions = self.count
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partial_sums = _one_array_per_task(
                partial_sums.repartition(n_partitions), _sum_batches
            )
        collected = partial_sums.toArrow()
        # Spark runs no tasks for an empty table.
        return (
            _sum_batches(iter(collected.to_batches()))
            if len(collected)
            else summarise(iter(()))
        )


def busy_shard_count(spark: SparkSession, n_reviews: int) -> int:
    """Return a shard count that utilizes the available cores. Use only for sums that are independent of sharding."""
    return min(
        compute_num_partitions(spark, n_reviews, _MAX_ROWS_PER_SHARD),
        max(n_reviews // _MIN_ROWS_PER_SHARD, 1),
    )


@contextmanager
def shards_of(reviews: DataFrame, count: int) -> Iterator[Shards]:
    """Hash-partition reviews by `review_id` into `count` cached shards. Recomputing a shard is deterministic."""
    partitioned = reviews.repartition(count, "review_id").sortWithinPartitions(
        F.xxhash64(F.lit(SEED), "review_id")
    )
    with cached(partitioned.drop("review_id")) as rows:
        yield Shards(rows, count)


def _one_array_per_task(rows: DataFrame, summarise: ShardAggregator) -> DataFrame:
    """Aggregate each partition into one array, encoded as a bitmask plus its nonzero values.

    Each zero takes only one bit, which helps because a task leaves much of a large model unchanged.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.asarray(summarise(batches), float)
        nonzero_mask = values != 0
        encoded = {
            "filled": [np.packbits(nonzero_mask).tobytes()],
            "values": [values[nonzero_mask].tobytes()],
        }
        yield pa.record_batch({"size": [values.size]} | encoded)

    return rows.mapInArrow(
        aggregate_partition, "size BIGINT, filled BINARY, values BINARY"
    )


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(1)
    for batch in batches:
        for size, bitmask, values in zip(
            batch["size"].to_pylist(), batch["filled"], batch["values"]
        ):
            if size > len(total):
                total = np.pad(total, (0, size - len(total)))
            nonzero_mask = np.unpackbits(
                np.frombuffer(bitmask.as_buffer(), np.uint8), count=size
            ).view(bool)
            total[:size][nonzero_mask] += np.frombuffer(values.as_buffer())
    return total
