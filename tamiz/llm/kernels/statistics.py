"""Language-independent document statistics, transformed to be approximately normally distributed."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamiz.llm.kernels.arrays import from_binary_array, row_sums
from tamiz.llm.kernels.words import WHITESPACE_TRANSLATION, Words, hash_word_ngrams

# Character classes whose relative frequency is measured in each text.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#*$%&<>=_~^{}[]\\",
    "|",
    "\n",
)
_SHORT_WORD_BYTES = 3

N_STATISTICS = len(_CHARACTER_CLASSES) + 7


def _log_odds(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.log((count + 0.5) / (np.maximum(total - count, 0) + 0.5))


def _count_duplicates(
    values: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the values in each text that duplicate an earlier one, comparing only the low 44 bits."""
    keys = np.sort(
        text_ids.astype(np.uint64) << np.uint64(44)
        | values.astype(np.uint64) & np.uint64(2**44 - 1)
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)).astype(int),
        minlength=n_texts,
    )


def _character_class_log_odds(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binary_array(texts)
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES))
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    n_classes = len(_CHARACTER_CLASSES) + 1
    bin_ids = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return _log_odds(counts[:, :-1], np.diff(offsets)[:, None])


def _duplicate_line_log_odds(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    codes = lines.flatten().dictionary_encode().indices.to_numpy()
    text_ids = lines.value_parent_indices().to_numpy()
    n_lines = np.bincount(text_ids[is_nonempty], minlength=len(texts))
    return _log_odds(
        _count_duplicates(codes[is_nonempty], text_ids[is_nonempty], len(texts)),
        n_lines,
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log-scaled lengths and the log-odds of character and repetition ratios."""
    words = Words.of(texts, WHITESPACE_TRANSLATION)
    n_words = words.counts
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    trigram_starts = np.flatnonzero(words.starts_run(3))
    equals_next = words.starts_run(2) & (hashes == np.roll(hashes, -1))
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((row_sums(lengths, words.bounds) + 1) / (n_words + 1)),
            _log_odds(row_sums(lengths <= _SHORT_WORD_BYTES, words.bounds), n_words),
            _log_odds(row_sums(equals_next, words.bounds), n_words),
            _log_odds(_count_duplicates(hashes, text_ids, len(texts)), n_words),
            _log_odds(
                _count_duplicates(
                    hash_word_ngrams(hashes, 3)[trigram_starts],
                    text_ids[trigram_starts],
                    len(texts),
                ),
                n_words,
            ),
            _duplicate_line_log_odds(texts),
            _character_class_log_odds(texts),
        ]
    )
