"""Pass text to Python workers in size-bounded Arrow batches, and chunk very long texts across tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.llm.checkpoints import checkpoint_reliably
from tamiz.llm.kernels.arrays import find_run_starts

SLICE_SIZE = 2**20
ROW_KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
SPARSE_ENTRY_SCHEMA = "cell BIGINT, value DOUBLE"

# Spark's 64 MB default is too large: each batch is copied several times, off-heap and in each Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20
_CHUNK_SCHEMA = "row_id BIGINT, doc_id BIGINT, chunk_no INT, before STRING, text STRING, after STRING"


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a composite join key from the id and text hash. Unlike the id alone, it is never null."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias(
        "row_key"
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices of at most `size` bytes or list items of `column`, plus one row."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.append(0, cumulative_sizes[:-1])
        boundaries = [0, *(np.flatnonzero(np.diff(starts // size)) + 1), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def _release_freed_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given `schema`. Return an empty batch if there are no columns."""
    return pa.record_batch(list(columns) or [[]] * len(schema), schema=schema)


def _map_split_batches(
    df: DataFrame,
    split_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    map_fn: Callable[[pa.RecordBatch], Iterable],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each slice from `split_fn`.

    If the session has no byte limit for Arrow batches, this sets a small one and leaves it in place.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in split_fn(batches):
            yield to_record_batch(map_fn(batch_slice), output_schema)
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    column: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `map_fn` to each size-bounded slice of `df`. It must return its columns in `schema` order."""
    return _map_split_batches(
        df, lambda batches: slice_batches(batches, column, size), map_fn, schema
    )


def map_key_runs(
    df: DataFrame,
    column: str,
    map_fn: Callable[[pa.RecordBatch], Iterable],
    schema: str,
) -> DataFrame:
    """Like `map_slices`, but for runs of consecutive rows with equal `column`. A run may be split across calls."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in itertools.pairwise(
                [*find_run_starts(batch[column].to_numpy()), len(batch)]
            ):
                yield batch.slice(start, end - start)

    return _map_split_batches(df, split_runs, map_fn, schema)


def sum_sparse_entries(entries: DataFrame, shape: int | tuple[int, ...]) -> np.ndarray:
    """Sum `SPARSE_ENTRY_SCHEMA` rows into a dense array. Spark aggregates them, so only the totals are collected."""
    totals = entries.groupBy("cell").sum("value").toArrow()
    array = np.zeros(shape)
    array.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return array


def to_sparse_entries(array: np.ndarray) -> list[np.ndarray]:
    """Return the nonzero entries of an array as `SPARSE_ENTRY_SCHEMA` columns."""
    flat_indices = np.flatnonzero(array)
    return [flat_indices, array.flat[flat_indices].astype(float)]


def split_into_chunks(texts: DataFrame, chunk_chars: int, margin: int) -> DataFrame:
    """Split texts into numbered chunks, each with up to `margin` characters of context on either side.

    Chunks from the same row share a `row_id` and are repartitioned across all tasks.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Iterable:
        chunks = []
        for row in batch.to_pylist():
            text = row["text"]
            for chunk_no, start in enumerate(range(0, len(text), chunk_chars)):
                end = start + chunk_chars
                parts = (
                    text[max(start - margin, 0) : start],
                    text[start:end],
                    text[end : end + margin],
                )
                chunks.append((row["row_id"], row["doc_id"], chunk_no, *parts))
        return zip(*chunks)

    # Checkpoint so that a task retry cannot assign different row ids.
    texts_with_ids = checkpoint_reliably(
        texts.withColumn("row_id", F.monotonically_increasing_id())
    )
    return map_slices(texts_with_ids, chunk_batch, _CHUNK_SCHEMA).repartition(
        "row_id", "chunk_no"
    )
