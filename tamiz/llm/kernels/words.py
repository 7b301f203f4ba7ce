"""Vectorized word splitting, word hashing and n-gram fingerprinting for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tamiz.llm.kernels.arrays import to_binary_array, sizes_to_offsets, ragged_indices

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


# Byte translation tables for the two word-splitting modes. Both lowercase A-Z and map every separator to a space.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_word_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of `length` words, indexed by its first word."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return mix(combined)


def hash_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of `length` bytes. The window doubles from eight bytes, so long n-grams add little cost."""
    width = min(length, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    hashes = (
        np.ndarray(max(len(data) - width + 1, 0), "<u8", padded, strides=(1,))
        & _BYTE_PREFIX_MASKS[width]
    )
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return mix(hashes)


@dataclass(frozen=True)
class WordIndex:
    """A flat index over the words of a batch of texts. `bounds` holds the offset of each text's first word."""

    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def place_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the position of each word within its own text."""
        return word_indices - self.bounds[self.text_of(word_indices)]

    def starts_run(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram of `length` words within their text."""
        return np.repeat(self.bounds[1:] - length, self.counts) >= np.arange(
            self.bounds[-1]
        )

    def window_minima(
        self,
        ngram_hashes: np.ndarray,
        ngram_size: int,
        window_size: int,
        leftmost: bool = False,
    ) -> np.ndarray:
        """Return the start index of the minimum-hash n-gram in each window of `window_size` words.

        Windows that extend past the end of their text get -1. Ties go to the rightmost n-gram unless
        `leftmost` is set, so the selection depends only on the words in the window.
        """
        tie_break_mask = np.uint64(0) if leftmost else _LOW_32_BITS_MASK
        min_keys = (
            ngram_hashes & ~_LOW_32_BITS_MASK
            | np.arange(len(ngram_hashes), dtype=np.uint64) ^ tie_break_mask
        )
        width = 1
        target_width = window_size - ngram_size + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        min_indices = np.full(self.bounds[-1], -1)
        min_indices[: len(min_keys)] = min_keys & _LOW_32_BITS_MASK ^ tie_break_mask
        return np.where(self.starts_run(window_size), min_indices, -1)


@dataclass(frozen=True)
class Words(WordIndex):
    """A word index with each word's start and end byte offsets in `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words using `WHITESPACE_TRANSLATION` or `ALPHANUMERIC_TRANSLATION`."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so an eight-byte read from anywhere in the last word stays in bounds.
        data = np.frombuffer(
            b" ".join([*encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            np.searchsorted(
                starts, sizes_to_offsets([len(text) + 1 for text in encoded])
            ),
            data,
            starts,
            ends,
        )

    def spellings(self) -> pa.BinaryArray:
        """Return the UTF-8 bytes of each word."""
        return to_binary_array(
            self.data[self.data != _SPACE], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
            return mix(chunks + bytes_left.astype(np.uint64) * _HASH_MULTIPLIER)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_indices, chunk_indices = ragged_indices(
            (lengths[long_words] - 1) // 8
        )
        word_indices = long_words[long_word_indices]
        offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes


def winnow(window_minima: np.ndarray) -> np.ndarray:
    """Return the distinct word indices selected by `WordIndex.window_minima`, in order."""
    selected = window_minima[np.diff(window_minima, prepend=-1) != 0]
    return selected[selected >= 0]
