"""Schedule a parameter-averaging training pass and store its data partitioned by round.

Rows are hashed into fixed-size shards, and the shards are grouped into rounds. Shards in a round start from
the same weights and run in parallel; rounds run sequentially. More rounds give more update steps, and more
shards per round give more stable updates and better cluster utilization, so both scale equally with the corpus.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import get_shared_dir, compute_num_partitions
from tamiz.operators.shards import Shards
from tamiz.settings import SEED
from tamiz.sources import files
from tamiz.sources.versions import read_table

# Capped because a task reads all shards in a file at once.
_MAX_SHARDS_PER_FILE = 16


@dataclass(frozen=True)
class Schedule:
    """The schedule for one training pass: a total of `shards`, distributed evenly across `rounds`."""

    shards: int
    rounds: int

    @classmethod
    def of(
        cls, n_items: int, items_per_shard: int, rounds_per_copy: float = 1.0
    ) -> "Schedule":
        """Build a schedule whose rounds and model copies both scale with the square root of the shard count.

        `rounds_per_copy` is their ratio; 0 puts all shards in one round. The result is independent of the core count.
        """
        n_shards = max(math.ceil(n_items / items_per_shard), 1)
        return cls(
            n_shards,
            min(max(round(math.sqrt(n_shards * rounds_per_copy)), 1), n_shards),
        )

    @property
    def copies(self) -> int:
        """The maximum number of shards per round, each with its own copy of the weights."""
        return math.ceil(self.shards / self.rounds)


@dataclass(frozen=True)
class TrainingRounds:
    """Stored shards, one per row: `shard` is the shard ID, and `rows` holds its data in a seeded random order."""

    in_turn: list[Shards]
    at_once: Shards


@contextmanager
def stored_rounds(
    rows: DataFrame, key: str, schedule: Schedule
) -> Iterator[TrainingRounds]:
    """Shard `rows` by a hash of `key`, drop `key`, and store them in the shared directory until the context exits.

    The rows are shuffled once. Each round then reads only its own files, so a pass reads each row once
    regardless of the number of rounds, and an executor failure loses only its running tasks. Empty
    rounds are skipped.

    A round takes as long as its slowest task, so its shards are assigned round-robin to a number of files
    that fills whole task waves.
    """
    spark = rows.sparkSession
    n_files = compute_num_partitions(spark, schedule.copies, _MAX_SHARDS_PER_FILE)
    partition_cols = {
        "round": F.expr(f"shard * {schedule.rounds} DIV {schedule.shards}"),
        "file": F.col("shard") % n_files,
    }
    row = F.struct(
        F.xxhash64(F.lit(SEED), key).alias("order"),
        *(name for name in rows.columns if name != key),
    )
    sharded = rows.select(
        F.pmod(F.xxhash64(key), schedule.shards).alias("shard"), row.alias("row")
    )
    partitioned = sharded.withColumns(partition_cols).repartition(*partition_cols)
    shards = partitioned.groupBy(*partition_cols, "shard").agg(
        F.sort_array(F.collect_list("row")).alias("rows")
    )

    with files.scratch_folder(spark, get_shared_dir(spark)) as tmp_dir:
        shards.write.partitionBy(*partition_cols).parquet(f"{tmp_dir}/shards")

        def read_shards(path: str) -> Shards:
            df = read_table(spark, shards.drop(*partition_cols).schema, path)
            return Shards(df, len(df.inputFiles()))

        paths = sorted(
            files.find(spark, f"{tmp_dir}/shards", "round=*"),
            key=lambda path: int(path.rpartition("=")[2]),
        )
        yield TrainingRounds(
            list(map(read_shards, paths)), read_shards(f"{tmp_dir}/shards")
        )


def iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the ID and rows of each stored shard in a task's input. Runs on the executors."""
    for batch in batches:
        for shard_id, rows in zip(batch["shard"].to_pylist(), batch["rows"]):
            yield shard_id, pa.RecordBatch.from_struct_array(rows.values)
