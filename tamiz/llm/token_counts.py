"""Count tokens without materializing them, using a tokenizer compiled into transducers.

Oversized documents are split into chunks at arbitrary characters. Each chunk is reduced, in its own task,
to a map from entry state to token count and exit state, and a prefix scan composes these maps.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import split_into_chunks, map_slices, select_texts
from tamiz.llm.kernels.transducers import CountingTransducer, StateMap

CHUNK_CHARS = 2**16

_SLICE_BYTES = 4 * 2**20
_COUNTS_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
_STATE_MAP_TYPE = "STRUCT<head: BINARY, emitted: BIGINT, pending: BINARY>"


def _count_in_chunks(
    texts: DataFrame, transducer: CountingTransducer, chunk_chars: int
) -> DataFrame:
    def build_state_maps(batch: pa.RecordBatch) -> list:
        maps = map(
            transducer.state_map,
            *(batch[name].to_pylist() for name in ("before", "text", "after")),
        )
        return [
            batch["row_id"],
            batch["doc_id"],
            batch["chunk_no"],
            pc.binary_length(batch["text"]),
            list(maps),
        ]

    def compose_state_maps(batch: pa.RecordBatch) -> list:
        documents = (
            [StateMap(**fields) for fields in maps]
            for maps in batch["maps"].to_pylist()
        )
        return [
            batch["doc_id"],
            batch["n_bytes"],
            [transducer.running_counts(maps)[-1] for maps in documents],
        ]

    schema = f"row_id BIGINT, doc_id BIGINT, chunk_no INT, n_bytes BIGINT, map {_STATE_MAP_TYPE}"
    chunk_maps = map_slices(
        split_into_chunks(texts, chunk_chars, transducer.margin),
        build_state_maps,
        schema,
    )
    sorted_maps = F.sort_array(F.collect_list(F.struct("chunk_no", "map")))["map"]
    documents = chunk_maps.groupBy("row_id", "doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), sorted_maps.alias("maps")
    )
    return map_slices(documents, compose_state_maps, _COUNTS_SCHEMA, "maps")


def count_tokens(
    docs: DataFrame, transducer: CountingTransducer, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return `doc_id`, the UTF-8 size `n_bytes` and the exact token count `n_tokens` for each row of `docs`.

    No special tokens are added, and one that appears literally in a text counts as one token. A null or empty
    text has zero bytes and zero tokens. Duplicate rows and null ids are preserved. `chunk_chars` never changes
    the result.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            transducer.count(batch["text"]),
        ]

    texts = select_texts(docs)
    is_oversized = F.octet_length("text") > chunk_chars
    unchunked_counts = map_slices(
        texts.filter(~is_oversized), count_batch, _COUNTS_SCHEMA, size=_SLICE_BYTES
    )
    return unchunked_counts.unionByName(
        _count_in_chunks(texts.filter(is_oversized), transducer, chunk_chars)
    )
