"""Shared streaming utilities: exactly-once micro-batch publishing and deduplication of redelivered rows."""

import threading
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from types import MappingProxyType
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.cluster import cached
from tamiz.sources.versions import Versions, read_table, parse_version_number
from tamiz.streaming.state import ROCKSDB_STATE_CONF, StateSize

Trigger = Mapping[str, Any]

# Process all available data and stop. Pass {"processingTime": "1 minute"} to keep a stream running.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

# Compaction fan-in: this many batches are merged into one segment, and this many segments into a larger one.
MERGE_EVERY = 16

_STREAM_START_LOCK = threading.Lock()
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def get_batch_versions(spark: SparkSession, folder: str) -> Versions:
    """Return a stream's versioned output: one version per micro-batch, numbered by batch id."""
    return Versions(spark, f"{folder}/batches")


def start(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], None],
    trigger: Trigger,
    state: StateSize | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch(batch_df, path)` for each micro-batch and publish the output. Checkpoints are kept in `folder`.

    After a failure Spark replays the last batch. If already published, it is evaluated only to update the
    state store and is not rewritten. `state` is None for a stateless stream. It sets the partition count
    on the first start only; after that the count is fixed, and a warning is logged if the state outgrows it.
    """
    spark, query = stream_df.sparkSession, None
    output = get_batch_versions(spark, folder)

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        if state and query:
            state.warn_if_outgrown(query.lastProgress, folder)
        with cached(batch_df):
            batch_df.count()
            if not output.numbered(batch_id):
                with output.publish(batch_id) as path:
                    write_batch(batch_df, path)

    writer = stream_df.writeStream.foreachBatch(publish_once).option(
        "checkpointLocation", f"{folder}/progress"
    )
    defaults = ROCKSDB_STATE_CONF | {
        _SHUFFLE_PARTITIONS_SETTING: spark.sparkContext.defaultParallelism
    }
    with _temporary_conf(
        spark,
        defaults,
        overrides={_SHUFFLE_PARTITIONS_SETTING: state.partitions} if state else {},
    ):
        query = writer.outputMode(mode).trigger(**trigger).start()
    return query


def _count_compacted_batches(batch_id: int) -> int:
    n_batches = 1
    while (batch_id + 1) % (n_batches * MERGE_EVERY) == 0:
        n_batches *= MERGE_EVERY
    return n_batches


def _iter_segment_paths(
    output: Versions, table: str, first_batch_id: int, last_batch_id: int
) -> Iterator[str]:
    """Yield the fewest segment paths that cover batches `first_batch_id` through `last_batch_id`."""
    while last_batch_id >= first_batch_id:
        n_batches = _count_compacted_batches(last_batch_id)
        yield f"{output.numbered(last_batch_id)}/{table if n_batches == 1 else f'merged/{table}'}"
        last_batch_id -= n_batches


def append(rows: DataFrame, folder: str, path: str, table: str) -> None:
    """Append the rows of the batch at `path` to one of the stream's tables, compacting earlier batches when due.

    The table's segments are derived from the latest batch id, so the number of directories a reader
    opens is logarithmic in the batch count, and no other segments need to be listed.
    """
    rows.write.parquet(f"{path}/{table}")
    spark = rows.sparkSession
    batch_id = parse_version_number(path)
    if (n_batches := _count_compacted_batches(batch_id)) > 1:
        segment_paths = _iter_segment_paths(
            get_batch_versions(spark, folder),
            table,
            batch_id - n_batches + 1,
            batch_id - 1,
        )
        compacted_df = read_table(spark, rows.schema, f"{path}/{table}", *segment_paths)
        compacted_df.hint("rebalance").write.parquet(f"{path}/merged/{table}")


def read_appended(
    spark: SparkSession, folder: str, schema: str, table: str
) -> DataFrame:
    """Read all rows that published batches have written to a table with `append`."""
    output = get_batch_versions(spark, folder)
    latest_path = output.newest()
    return read_table(
        spark,
        schema,
        *_iter_segment_paths(
            output, table, 0, parse_version_number(latest_path) if latest_path else -1
        ),
    )


def start_running_totals(
    stream_df: DataFrame,
    folder: str,
    compute_increments: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    trigger: Trigger,
    state: StateSize,
    maxima: Collection[str] = (),
) -> StreamingQuery:
    """Maintain running totals per key by adding each batch's `compute_increments` rows to the previous totals."""
    output = get_batch_versions(stream_df.sparkSession, folder)

    def write_batch(batch_df: DataFrame, path: str) -> None:
        metrics_df = compute_increments(batch_df)
        if previous_path := output.numbered(parse_version_number(path) - 1):
            metrics_df = metrics_df.unionByName(
                read_table(batch_df.sparkSession, metrics_df.schema, previous_path)
            )
        agg_exprs = (
            (F.max if name in maxima else F.sum)(name).alias(name)
            for name in metrics_df.columns
            if name not in keys
        )
        metrics_df.groupBy(*keys).agg(*agg_exprs).write.parquet(path)

    return start(stream_df, folder, write_batch, trigger, state)


def read_running_totals(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest totals from `start_running_totals`. The result is empty before the first batch."""
    return read_table(
        spark, schema, *filter(None, [get_batch_versions(spark, folder).newest()])
    )


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key across the whole stream. The state store holds only the keys.

    Streaming deduplication has no built-in map-side step, so each task first drops exact duplicates
    locally. This prevents a heavily redelivered row from skewing one state partition.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(drop_local_duplicates, stream_df.schema).dropDuplicates(
        list(keys)
    )


@contextmanager
def _temporary_conf(
    spark: SparkSession, defaults: Mapping[str, Any], overrides: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply any unset `defaults` and all `overrides` to the session. A query copies them when it starts."""
    with _STREAM_START_LOCK:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *overrides)
        }
        applied_conf = {
            **{
                key: value
                for key, value in defaults.items()
                if original_conf[key] is None
            },
            **overrides,
        }
        for key, value in applied_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in applied_conf:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
