"""SentencePiece encoding and decoding, with oversized documents split across tasks.

An oversized document is split into chunks at arbitrary character offsets. Each chunk yields a max-plus transfer
matrix between its boundary states, a scan over these small matrices determines the piece that spans
each boundary, and every chunk is then backtraced independently. The ids match those of encoding the whole text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import split_into_chunks, map_slices, select_texts
from tamiz.llm.checkpoints import checkpoint_reliably
from tamiz.llm.kernels.pieces import (
    PieceModel,
    compute_boundary_overhangs,
    preprocess_text,
)

CHUNK_CHARS = 2**16

_SLICE_BYTES = 2 * 2**20
_TRANSFER_MATRIX_TYPE = (
    "ARRAY<STRUCT<entry: ARRAY<INT>, exit: ARRAY<INT>, score: DOUBLE>>"
)


def _prepared(chunk: dict) -> tuple[str, str, str]:
    return (
        preprocess_text(chunk["before"]),
        preprocess_text(chunk["text"], chunk["chunk_no"] == 0),
        preprocess_text(chunk["after"]),
    )


def _compute_chunk_overhangs(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Compute how many characters each chunk takes from the previous chunk and passes to the next."""

    def compute_transfer_matrices(batch: pa.RecordBatch) -> list:
        transfers = model.transfers(list(map(_prepared, batch.to_pylist())))
        entries = [
            [(*states, score) for states, score in transfer.items()]
            for transfer in transfers
        ]
        return [batch["row_id"], batch["chunk_no"], entries]

    def resolve_boundaries(doc_chunks: pa.Table) -> pa.Table:
        doc_chunks = doc_chunks.sort_by("chunk_no")
        transfers = [
            {
                (tuple(cell["entry"]), tuple(cell["exit"])): cell["score"]
                for cell in cells
            }
            for cells in doc_chunks["transfer"].to_pylist()
        ]
        overhangs = pa.array(compute_boundary_overhangs(transfers), pa.int32())
        return (
            doc_chunks.drop_columns("transfer")
            .append_column("taken", overhangs[:-1])
            .append_column("handed", overhangs[1:])
        )

    matrices = map_slices(
        chunks,
        compute_transfer_matrices,
        f"row_id BIGINT, chunk_no INT, transfer {_TRANSFER_MATRIX_TYPE}",
    )
    return matrices.groupBy("row_id").applyInArrow(
        resolve_boundaries, "row_id BIGINT, chunk_no INT, taken INT, handed INT"
    )


def _encode_in_chunks(
    texts: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    def encode_chunks(batch: pa.RecordBatch) -> list:
        raw_texts, preprocessed_texts = [], []
        for chunk in batch.to_pylist():
            prefixed_text = chunk["before"] + chunk["text"]
            raw_texts.append(
                prefixed_text[
                    len(chunk["before"])
                    - chunk["taken"] : len(prefixed_text)
                    - chunk["handed"]
                ]
            )
            preprocessed_texts.append(
                preprocess_text(raw_texts[-1], chunk["chunk_no"] == 0)
            )
        ids = model.encode_prepared(pa.array(preprocessed_texts, pa.string()))
        decoded = model.decode(ids, batch["chunk_no"].to_numpy() == 0)
        return [
            batch["row_id"],
            batch["doc_id"],
            batch["chunk_no"],
            ids,
            list(map(str.__eq__, decoded, raw_texts)),
        ]

    chunks = checkpoint_reliably(
        split_into_chunks(texts, chunk_chars, margin=model.longest)
    )
    chunks_with_overhangs = chunks.join(
        checkpoint_reliably(_compute_chunk_overhangs(chunks, model)),
        ["row_id", "chunk_no"],
    )
    schema = (
        "row_id BIGINT, doc_id BIGINT, chunk_no INT, ids ARRAY<INT>, round_trip BOOLEAN"
    )
    ordered_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("chunk_no", "ids")))["ids"]
    )
    chunks_by_doc = map_slices(
        chunks_with_overhangs, encode_chunks, schema, size=_SLICE_BYTES
    ).groupBy("row_id", "doc_id")
    return chunks_by_doc.agg(
        ordered_ids.alias("ids"), F.bool_and("round_trip").alias("round_trip")
    ).drop("row_id")


def encode(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id`, `ids`, `n_pieces` and `round_trip`.

    `round_trip` is true if the ids decode to the original text. It is false only for text containing
    the model's whitespace marker U+2581, which decodes to a space.

    No BOS or EOS id is added, and out-of-vocabulary characters use byte fallback.
    Null or empty text produces no ids. Ties between merge scores go to the leftmost merge.
    Duplicate rows and null ids are preserved. `chunk_chars` does not affect the result.
    """
    if chunk_chars < 2 * model.longest:
        raise ValueError(f"a chunk must hold at least {2 * model.longest} characters")

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = model.encode(batch["text"])
        return [
            batch["doc_id"],
            ids,
            list(map(str.__eq__, model.decode(ids), batch["text"].to_pylist())),
        ]

    texts = select_texts(docs)
    is_oversized = F.octet_length("text") > chunk_chars
    schema = "doc_id BIGINT, ids ARRAY<INT>, round_trip BOOLEAN"
    encoded_unchunked = map_slices(
        texts.filter(~is_oversized), encode_batch, schema, size=_SLICE_BYTES
    )
    encoded = encoded_unchunked.unionByName(
        _encode_in_chunks(texts.filter(is_oversized), model, chunk_chars)
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "round_trip"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row of `encoded` (`doc_id`, `ids`), returning `doc_id` and `text`.

    Null arrays, null ids and control ids produce no text. An id outside the vocabulary raises an error.
    """

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], model.decode(batch["ids"])]

    token_ids = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_slices(token_ids, decode_batch, "doc_id BIGINT, text STRING", "ids")
