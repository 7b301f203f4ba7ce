"""Lower-cased words as the subword ids of a byte-level BPE vocabulary."""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tamiz.llm.kernels.arrays import to_binary_array, from_binary_array
from tamiz.llm.kernels.words import WHITESPACE_TRANSLATION, Words

ID_DTYPE = np.dtype("<u2")


class SubwordVocabulary:
    """A vocabulary in tiktoken's rank format. Each word is encoded independently, with one leading space."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        if sorted(ranks.values()) != list(
            range(min(len(ranks), np.iinfo(ID_DTYPE).max))
        ):
            raise ValueError(
                f"{rank_file} must number fewer than 65,536 tokens without gaps"
            )
        self.encoding = tiktoken.Encoding(
            "words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
        )
        self.starts_word = np.array(
            [token.startswith(b" ") for token in sorted(ranks, key=ranks.get)]
        )

    def spell(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated subword ids of `words` and the offsets of the word boundaries."""
        prefixed_bytes, _ = from_binary_array(
            pc.binary_join_element_wise(b"", words, b" ")
        )
        ids = self.encoding.encode_to_numpy(prefixed_bytes.tobytes().decode()).astype(
            ID_DTYPE
        )
        return ids, np.append(np.flatnonzero(self.starts_word[ids]), len(ids))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the subword ids of each text, packed as `ID_DTYPE`. Each distinct word is encoded only once."""
        words = Words.of(texts, WHITESPACE_TRANSLATION)
        dict_array = words.spellings().dictionary_encode()
        ids, id_offsets = from_binary_array(
            to_binary_array(*self.spell(dict_array.dictionary)).take(
                dict_array.indices
            ),
            ID_DTYPE,
        )
        return to_binary_array(ids, id_offsets[words.bounds])
