"""Checkpoint intermediate results to shared storage and coalesce them according to their size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.operators.broadcasts import fits_broadcast, measure_size_bytes
from tamiz.operators.skew import HotKeys, salted_join
from tamiz.sources import files

_BYTES_PER_TASK = 2 * 2**20

CheckpointFn = Callable[[DataFrame], DataFrame]


def _write_checkpoint(rows: DataFrame) -> tuple[DataFrame, str]:
    """Checkpoint `rows` and return the resulting DataFrame and its new checkpoint directory."""
    checkpointed = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    checkpoint_dir = (
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return (
        checkpointed.coalesce(
            files.get_size_in_bytes(rows.sparkSession, checkpoint_dir)
            // _BYTES_PER_TASK
            + 1
        ),
        checkpoint_dir,
    )


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and write them to a checkpoint that survives executor loss.

    A checkpoint has one file per writing task, however small. Like a table scan, this coalesces small
    files, so a long pipeline over little data launches few tasks. Upstream shuffle files are released
    immediately; Spark would otherwise keep them until its next garbage collection.
    """
    return _write_checkpoint(rows)[0]


@contextmanager
def interim() -> Iterator[CheckpointFn]:
    """Yield a temporary `checkpoint_reliably` whose files are deleted on exit, so they do not accumulate over a job.

    Any rows needed after the block must be persisted elsewhere before it exits.
    """
    checkpoint_paths = []

    def temp_checkpoint(rows: DataFrame) -> DataFrame:
        checkpointed, checkpoint_dir = _write_checkpoint(rows)
        checkpoint_paths.append(
            files.get_fs_and_path(rows.sparkSession, checkpoint_dir)
        )
        return checkpointed

    try:
        yield temp_checkpoint
    finally:
        for fs, path in checkpoint_paths:
            fs.delete(path, True)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    find_hot_keys: Callable[[], HotKeys],
    how: str = "inner",
) -> DataFrame:
    """Join to a checkpointed `lookup`, broadcasting it if its measured size allows and salting hot keys otherwise."""
    if fits_broadcast(rows.sparkSession, measure_size_bytes(lookup)):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, find_hot_keys(), how)
