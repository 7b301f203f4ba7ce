"""Generate candidate positions for near-duplicate passages across documents.

An aligned passage starts and ends with an exact match of a few words, so every such n-gram is a seed. Stock
phrases make single seeds too common to verify, but rarely produce two seeds a passage length apart. A candidate
span (a "stretch") is therefore keyed by the seeds at both ends, one of which must not be removed yet. In a source,
that seed may be removed only at its first occurrence: text removed as a duplicate is represented by its original.

Seeds, and then spans, are filtered as packed hashes. The first occurrence of a span is the leader of a candidate
group (`crowd`) containing all its occurrences, and spans with the same leader share a group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import ROW_KEY_TYPE, map_slices
from tamiz.llm.checkpoints import CheckpointFn, checkpoint_reliably, interim
from tamiz.llm.kernels.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    find_run_starts,
)
from tamiz.llm.kernels.chaining import MIN_EXACT_MATCH_WORDS
from tamiz.llm.kernels.entries import HAS_EARLIER, SHARED, SOUGHT, VARIED, Entries
from tamiz.llm.kernels.stretches import (
    CODE_DTYPE,
    FINGERPRINT_DTYPE,
    Block,
    Marks,
    SpanConfig,
)
from tamiz.llm.kernels.words import mix
from tamiz.llm.sieve import KeyFilter, map_blocks

_BLOCK_BYTES = 2**18
_BLOCK_SCHEMA = f"block BIGINT, row_keys ARRAY<{ROW_KEY_TYPE}>"


def pack_blocks(
    documents: DataFrame, checkpoint: CheckpointFn
) -> tuple[DataFrame, int]:
    """Sort and pack documents into checkpointed blocks, and return the blocks and their total word count.

    `documents` has `row_key`, `codes` and the `passages` found so far (nullable). Document ranks are consecutive,
    starting at the `block` id. Documents whose `passages` show them to be an exact substring of an earlier document
    are skipped, as they are needed neither as queries nor as sources.
    """

    def pack_batch(batch: pa.RecordBatch) -> list:
        codes, bounds = from_binary_array(batch["codes"], CODE_DTYPE)
        is_removed = np.zeros(len(codes), bool)
        for offset, passages in zip(bounds, batch["passages"].to_pylist()):
            for passage in passages or []:
                is_removed[offset + passage["start"] : offset + passage["end"]] = True
        packed = (
            [array.tobytes()] for array in (bounds, codes, np.packbits(is_removed))
        )
        return [
            batch["rank"][:1],
            to_list_array(batch["row_key"], np.array([0, len(batch)])),
            *packed,
        ]

    n_words = f"length(codes) / {CODE_DTYPE.itemsize}"
    is_exact_copy = (
        f"exists(passages, cut -> cut.edits = 0 AND cut.end - cut.start = {n_words})"
    )
    eligible = documents.filter(
        f"{n_words} >= {MIN_EXACT_MATCH_WORDS} AND {is_exact_copy} IS NOT TRUE"
    )
    sorted_docs = (
        eligible.repartitionByRange("row_key")
        .dropDuplicates(["row_key"])
        .sortWithinPartitions("row_key")
    )
    ranked = sorted_docs.withColumn("rank", F.monotonically_increasing_id())
    schema = f"{_BLOCK_SCHEMA}, bounds BINARY, codes BINARY, is_cut BINARY"
    blocks = checkpoint(map_slices(ranked, pack_batch, schema, "codes", _BLOCK_BYTES))
    return (
        blocks,
        (blocks.agg(F.sum(F.length("codes"))).first()[0] or 0) // CODE_DTYPE.itemsize,
    )


def unpack_block(row: pa.RecordBatch, config: SpanConfig) -> Block:
    """Deserialize one row produced by `pack_blocks`."""
    (bounds, _), (codes, _) = from_binary_array(
        row["bounds"], np.int64
    ), from_binary_array(row["codes"], CODE_DTYPE)
    return Block(
        bounds,
        codes,
        np.unpackbits(from_binary_array(row["is_cut"])[0], count=len(codes)).view(bool),
        config,
    )


def _mark_shared_seeds(
    blocks: DataFrame, n_words: int, config: SpanConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the seeds that occur in two documents with different neighbours, as `marks` per `block` and `part`."""
    key_filter = KeyFilter(n_words, CODE_DTYPE, SHARED | VARIED)

    def mark_block(row: pa.RecordBatch) -> list:
        block = unpack_block(row, config)
        matched, entries = key_filter.look_up(block.seeds[block.starts], row)
        parts = list(block.marks(block.starts[matched], entries.flags).in_parts())
        block_keys = row.select(["block", "row_keys"]).take(np.zeros(len(parts), int))
        return parts and [*block_keys.columns, np.arange(len(parts)), *zip(*parts)]

    with interim() as temp_checkpoint:
        matches = key_filter.answered(
            blocks,
            ["block"],
            lambda row: unpack_block(row, config).entries(),
            temp_checkpoint,
        ).dropna()
        return checkpoint(
            map_blocks(
                matches,
                mark_block,
                f"{_BLOCK_SCHEMA}, part BIGINT, marks BINARY, n_stretches BIGINT",
            )
        )


def assign_candidate_groups(
    blocks: DataFrame, n_words: int, config: SpanConfig
) -> DataFrame:
    """Return one checkpointed row per document `cell` and candidate group (`crowd`) in which it is a query or source.

    `blocks` comes from `pack_blocks`. A cell is identified by the position of its first word, and `sought` lists the
    offsets within it of the seeds that need a source. Earlier documents have a lower `rank`, and `leads` flags the
    first cell of each group.
    """
    with interim() as checkpoint:
        return checkpoint_reliably(
            _build_group_memberships(
                _mark_shared_seeds(blocks, n_words, config, checkpoint),
                config,
                checkpoint,
            )
        )


def _build_group_memberships(
    marked: DataFrame, config: SpanConfig, checkpoint: CheckpointFn
) -> DataFrame:
    key_filter = KeyFilter(
        marked.agg(F.sum("n_stretches")).first()[0] or 0, np.dtype("<i8"), HAS_EARLIER
    )

    def unpack_marks(row: pa.RecordBatch) -> tuple[Marks, np.ndarray, np.ndarray]:
        marks = Marks(from_binary_array(row["marks"], FINGERPRINT_DTYPE)[0], config)
        ranks = row["block"].to_numpy() + marks.rows["text"]
        return (
            marks,
            ranks,
            mix(ranks.view(np.uint64)).view(np.int64)
            + marks.rows["place"] // config.min_words,
        )

    def build_entries(row: pa.RecordBatch) -> tuple[Entries, np.ndarray]:
        marks, ranks, cell_ids = unpack_marks(row)
        anchors, hashes, is_query = marks.stretches()
        return Entries(hashes, SOUGHT * is_query, cell_ids[anchors]), ranks[anchors]

    def assign_groups(row: pa.RecordBatch) -> list:
        marks, ranks, cell_ids = unpack_marks(row)
        anchors, hashes, is_query = marks.stretches()
        matched, entries = key_filter.look_up(hashes, row)
        order = np.lexsort((~is_query[matched], anchors[matched], entries.tags))
        order = order[find_run_starts(entries.tags[order], anchors[matched[order]])]
        groups = entries.tags[order]
        anchors = anchors[matched[order]]
        is_query = is_query[matched[order]]
        starts = find_run_starts(groups, cell_ids[anchors])
        offsets = marks.rows["place"] % config.min_words
        queries = to_list_array(
            offsets[anchors[is_query]], sizes_to_offsets(is_query)[[*starts, -1]]
        )
        first_idx = anchors[starts]
        row_keys = row["row_keys"].flatten().take(marks.rows["text"][first_idx])
        cells = marks.rows["place"] - offsets
        return [
            row_keys,
            ranks[first_idx],
            cells[first_idx],
            groups[starts],
            groups[starts] == cell_ids[first_idx],
            queries,
        ]

    schema = f"row_key {ROW_KEY_TYPE}, rank BIGINT, cell INT, crowd BIGINT, leads BOOLEAN, sought ARRAY<INT>"
    return map_blocks(
        key_filter.answered(
            marked, ["block", "part"], build_entries, checkpoint
        ).dropna(),
        assign_groups,
        schema,
    )
