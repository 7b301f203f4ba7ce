"""Dictionary-encode the unigrams and bigrams in a block of reviews so that NumPy can count them."""

import itertools
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TermCountEntries(NamedTuple):
    """A sparse review-term matrix in COO format: review row, term slot and term frequency."""

    rows: np.ndarray
    slots: np.ndarray
    tf: np.ndarray


class Block:
    """Reviews whose `words` share one dictionary. Slots are block-local term indices: unigrams first, then bigrams."""

    def __init__(self, reviews: pa.RecordBatch):
        words = reviews["words"].flatten()
        self.reviews = reviews
        self.words = words.dictionary
        self.word_slots = words.indices.to_numpy()
        self.rows = pc.list_parent_indices(reviews["words"]).to_numpy()
        self.is_pair = self.rows[1:] == self.rows[:-1]
        bigram_keys = (
            self.word_slots[:-1].astype(np.int64) << 32 | self.word_slots[1:]
        )[self.is_pair]
        self.pairs = pa.array(bigram_keys).dictionary_encode()
        self.n_terms = len(self.words) + len(self.pairs.dictionary)

    @classmethod
    def of(cls, batches: list[pa.RecordBatch]) -> "Block":
        """Build a block by concatenating the batches and dictionary-encoding their words."""
        reviews = pa.concat_batches(batches)
        offsets = np.append(0, np.cumsum(_lengths(reviews))).astype(np.int32)
        words = pa.ListArray.from_arrays(
            offsets, reviews["words"].flatten().dictionary_encode()
        )
        return cls(
            reviews.set_column(reviews.schema.get_field_index("words"), "words", words)
        )

    def to_bytes(self) -> bytes:
        """Serialize the reviews as a compressed Arrow IPC stream, which takes one to two bytes per word."""
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, self.reviews.schema, options=options) as writer:
            writer.write_batch(self.reviews)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, buffer: pa.Buffer) -> "Block":
        """Deserialize a block, preserving the slot of every term."""
        return cls(pa.ipc.open_stream(buffer).read_next_batch())

    def terms(self) -> pa.Array:
        """Return the term strings in slot order."""
        first, second = map(
            self.words.take, np.divmod(self.pairs.dictionary.to_numpy(), 1 << 32)
        )
        return pa.concat_arrays(
            [
                self.words,
                pc.binary_join_element_wise(first, second, pa.scalar(" ", first.type)),
            ]
        )

    @cached_property
    def cells(self) -> TermCountEntries:
        """The term frequencies, with one cell per review and distinct term."""
        bigram_keys = self.rows[1:][
            self.is_pair
        ] << 32 | self.pairs.indices.to_numpy() + len(self.words)
        cell_keys, tf = np.unique(
            np.concatenate([self.rows << 32 | self.word_slots, bigram_keys]),
            return_counts=True,
        )
        return TermCountEntries(cell_keys >> 32, cell_keys & 0xFFFFFFFF, tf)

    def column(self, name: str) -> np.ndarray:
        """Return a review column as a NumPy array. The column must not contain nulls."""
        return self.reviews[name].to_numpy(zero_copy_only=False)

    def occurrences(self) -> np.ndarray:
        """Return the total term count for each slot."""
        return np.bincount(self.cells.slots, self.cells.tf, self.n_terms).astype(
            np.int64
        )

    def doc_freq(self, review_mask: np.ndarray) -> np.ndarray:
        """Return each slot's document frequency among the reviews selected by `review_mask`."""
        return np.bincount(
            self.cells.slots[review_mask[self.cells.rows]], minlength=self.n_terms
        )

    def per_cell(self, entries: pa.Table, column: str) -> np.ndarray:
        """Look up `column` in `entries` by `slot` for each cell, defaulting to 0."""
        values = np.zeros(self.n_terms)
        values[entries["slot"].to_numpy()] = entries[column].fill_null(0).to_numpy()
        return values[self.cells.slots]

    def per_review(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-cell `values` by review."""
        return np.bincount(self.cells.rows, values, len(self.reviews)).astype(float)

    def raw_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return each cell's sublinear TF-IDF weight before L2 normalization."""
        return (1 + np.log(self.cells.tf)) * idf

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return each cell's TF-IDF weight, L2-normalized per review. Reviews with no known terms stay zero."""
        raw = self.raw_weights(idf)
        norms = np.sqrt(self.per_review(raw * raw))
        return raw / np.where(norms > 0, norms, 1)[self.cells.rows]

    def sums(self, weights: np.ndarray, review_mask: np.ndarray) -> np.ndarray:
        """Sum the per-cell `weights` by slot over the reviews selected by `review_mask`."""
        cell_mask = review_mask[self.cells.rows]
        return np.bincount(
            self.cells.slots[cell_mask], weights[cell_mask], self.n_terms
        ).astype(float)


def _lengths(reviews: pa.RecordBatch) -> np.ndarray:
    return reviews["words"].value_lengths().fill_null(0).to_numpy()


def blocks_in(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Block]:
    """Group a task's reviews into blocks of about `size` words. Each review counts one extra word and is never split."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        offset = 0
        for batch in filter(len, batches):
            ends = offset + np.cumsum(_lengths(batch) + 1)
            for block_id, start, n_rows in zip(
                *np.unique(ends // size, return_index=True, return_counts=True)
            ):
                yield block_id, batch.slice(start, n_rows)
            offset = ends[-1]

    for _, group in itertools.groupby(iter_block_slices(), lambda item: item[0]):
        yield Block.of([batch_slice for _, batch_slice in group])
