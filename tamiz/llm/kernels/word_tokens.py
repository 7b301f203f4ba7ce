"""Word-level tokenization: common words get their own token, and rare words are bucketed by first subword."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamiz.llm.kernels.subwords import ID_DTYPE, SubwordVocabulary


def max_common_words(subwords: SubwordVocabulary) -> int:
    """Return the number of ids left for common words after reserving one for every possible rare-word bucket."""
    return max(np.iinfo(ID_DTYPE).max - int(subwords.starts_word.sum()) - 1, 0)


class WordVocabulary:
    """A vocabulary of common words, then one bucket per first subword of the rare words, then a fallback token.

    `masses` holds each token's sum of add-one smoothed word counts. A token's unseen words count as one word.
    """

    def __init__(self, common_words: pa.Table, rare_masses: np.ndarray) -> None:
        """Build from `common_words` (`word` and its count `n`) and `rare_masses`, indexed by first subword."""
        self.common = common_words["word"].combine_chunks()
        used_subwords = np.flatnonzero(rare_masses)
        self.masses = (
            np.concatenate(
                [common_words["n"].to_numpy(), rare_masses[used_subwords], [0]]
            )
            + 1
        )
        self._by_subword = np.full(len(rare_masses), len(self.masses) - 1)
        self._by_subword[used_subwords] = len(common_words) + np.arange(
            len(used_subwords)
        )

    def ids(self, words: pa.BinaryArray, first_subwords: np.ndarray) -> np.ndarray:
        """Return the token id of each word."""
        common_ids = pc.index_in(words, self.common).fill_null(-1).to_numpy()
        return np.where(
            common_ids >= 0, common_ids, self._by_subword[first_subwords]
        ).astype(ID_DTYPE)
