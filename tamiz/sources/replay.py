"""Replay a stored table as a stream to backfill a streaming job with historical data."""

import math

from pyspark.sql import DataFrame

from tamiz.sources import files
from tamiz.sources.tables import Tables
from tamiz.sources.versions import Versions

_MIN_FILE_BYTES = 2**17
_MAX_FILE_BYTES = 16 * 2**20
_MAX_BATCH_BYTES_PER_CORE = 64 * 2**20


def _compute_file_count(n_bytes: float, cores: int) -> int:
    """Return the file count: one per core, adjusted to avoid very small or very large files."""
    return max(
        min(cores, math.ceil(n_bytes / _MIN_FILE_BYTES)),
        math.ceil(n_bytes / _MAX_FILE_BYTES),
    )


def _compute_files_per_batch(n_files: int, n_batches: int) -> int:
    """Return the number of files per micro-batch, rounded up unless that yields too few batches.

    Rounding up avoids an extra batch of leftover files, which would need its own pass over a model.
    """
    batch_size = math.ceil(n_files / n_batches)
    return max(
        batch_size if batch_size * (n_batches - 1) < n_files else batch_size - 1, 1
    )


def replay_table(
    tables: Tables, table_name: str, stream_dir: str, min_batches: int = 3
) -> DataFrame:
    """Stream every row of a table in micro-batches sized for the cluster.

    A table with at least `min_batches` files is streamed in place. Otherwise it is repartitioned and
    staged under `stream_dir`, only once, so that a restarted stream sees the same files.
    """
    spark = tables.spark
    path = tables.path(table_name)
    df = tables.read(table_name)
    n_bytes = max(files.get_size_in_bytes(spark, path), 1)
    n_files = len(df.inputFiles())
    cores = spark.sparkContext.defaultParallelism
    staging = Versions(spark, f"{stream_dir}/arrivals")
    if n_files < min_batches and not staging.all():
        with staging.publish() as version:
            df.repartition(
                min_batches * _compute_file_count(n_bytes / min_batches, cores)
            ).write.parquet(version)
    if staging.all():
        path = staging.latest()
        n_files = len(files.find(spark, path, "*.parquet"))

    n_batches = max(min_batches, math.ceil(n_bytes / cores / _MAX_BATCH_BYTES_PER_CORE))
    files_per_batch = _compute_files_per_batch(n_files, n_batches)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
