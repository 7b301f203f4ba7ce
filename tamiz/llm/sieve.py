"""Find hashes that occur in multiple documents, at a scale of one hash per word.

One row per hash would be many times larger than the hash itself. Instead, each block of documents shuffles its
distinct keys as one packed row per bucket and receives only the few that pass the filter. This keeps the buckets
roughly balanced even with hot keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import map_slices
from tamiz.llm.checkpoints import CheckpointFn
from tamiz.llm.kernels.arrays import (
    to_binary_array,
    from_binary_array,
    is_first_occurrence,
    find_run_starts,
    ragged_indices,
)
from tamiz.llm.kernels.entries import FIRST_FLAG, Entries

_KEYS_PER_BUCKET = 2**20


@dataclass(frozen=True)
class KeyFilter:
    """Distributed filter that keeps the keys whose merged entries have all the `wanted` flags.

    It is sized for about `n_keys` entries with tags of `tag_type`. A key consists of a bucket id and 32 bits of
    a hash. About one key in 4,000 collides, which can only cause false positives.
    """

    n_keys: int
    tag_type: np.dtype
    wanted: int

    @property
    def _answer(self) -> np.dtype:
        return np.dtype(list(zip(Entries._fields, ("<u8", "u1", self.tag_type))))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64((self.n_keys // _KEYS_PER_BUCKET + 1) << 32)

    def answered(
        self,
        blocks: DataFrame,
        id_cols: list[str],
        get_entries: Callable[[pa.RecordBatch], tuple[Entries, np.ndarray]],
        checkpoint: CheckpointFn,
    ) -> DataFrame:
        """Add the filter results to the checkpointed `blocks` as an `answers` column for `look_up`.

        The integer columns `id_cols` identify and order the blocks. `get_entries` returns the entries of one
        block, also in order, and the document each belongs to. The results are materialized with `checkpoint`.
        """

        def pack_by_bucket(block: pa.RecordBatch) -> list:
            entries, doc_ids = get_entries(block)
            (keys, flags, tags), _ = entries._replace(
                keys=self._keys(entries.keys)
            ).merged(doc_ids)
            buckets = (keys >> 32).view(np.int64)
            starts = find_run_starts(buckets)
            packed = (
                to_binary_array(array, np.append(starts, len(keys)))
                for array in (keys.astype("<u4"), flags, tags)
            )
            return [
                *block.select(id_cols).take(np.zeros_like(starts)).columns,
                buckets[starts],
                *packed,
            ]

        def filter_bucket(bucket: pa.Table) -> pa.Table:
            packed = bucket.sort_by([(name, "ascending") for name in id_cols])
            fields = zip(Entries._fields, ("<u4", "u1", self.tag_type))
            values, (bounds, *_) = zip(
                *(
                    from_binary_array(packed[name].combine_chunks(), dtype)
                    for name, dtype in fields
                )
            )
            merged, inverse = Entries(*values).merged(
                ragged_indices(np.diff(bounds))[0]
            )
            matched = np.flatnonzero(
                (merged.flags & self.wanted == self.wanted)[inverse]
            )
            results = np.rec.fromarrays(merged.take(inverse[matched]), self._answer)
            results["keys"] |= packed["bucket"][0].as_py() << 32
            results["flags"] |= FIRST_FLAG * is_first_occurrence(results["keys"])
            return packed.select(id_cols).append_column(
                "answer", to_binary_array(results, matched.searchsorted(bounds))
            )

        id_schema = "".join(f"{name} BIGINT, " for name in id_cols)
        bucketed = map_blocks(
            blocks,
            pack_by_bucket,
            f"{id_schema}bucket BIGINT, keys BINARY, flags BINARY, tags BINARY",
        )
        results = (
            bucketed.groupBy("bucket")
            .applyInArrow(filter_bucket, f"{id_schema}answer BINARY")
            .filter("length(answer) > 0")
        )
        by_block = checkpoint(
            results.groupBy(*id_cols).agg(F.collect_list("answer").alias("answers"))
        )
        # Each result list is needed by only one block, so use a sort-merge join rather than a broadcast.
        return blocks.join(by_block.hint("merge"), id_cols, "left")

    def look_up(
        self, hashes: np.ndarray, block: pa.RecordBatch
    ) -> tuple[np.ndarray, Entries]:
        """Return the indices of the block's hashes that passed the filter, and the merged entry for each one's key."""
        results, _ = from_binary_array(block["answers"].flatten(), self._answer)
        entries = Entries(
            *(np.ascontiguousarray(results[name]) for name in Entries._fields)
        )
        indices = (
            pc.index_in(self._keys(hashes), pa.array(entries.keys))
            .fill_null(-1)
            .to_numpy()
        )
        entries = entries.take(indices[indices >= 0])
        entries.flags[~is_first_occurrence(entries.keys)] &= ~FIRST_FLAG
        return np.flatnonzero(indices >= 0), entries


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Map each block (a row listing the `row_keys` of its documents) to the columns returned by `func`."""
    return map_slices(blocks, func, schema, "row_keys", size=1)
