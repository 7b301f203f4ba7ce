"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al., 2022).

Each text is split at two unit boundaries and the middle span is moved to the end. Boundaries are stored as a
Roaring set of byte offsets, so the nth character, word or line can be located without decoding the text. All
randomness is derived from a hash of the document id, so task retries are deterministic and no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import map_slices, select_texts
from tamiz.llm.kernels.roaring import RoaringSet

PLAIN, PSM, SPM = "plain", "psm", "spm"


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    is_space = (data == ord(" ")) | ((ord("\t") <= data) & (data <= ord("\r")))
    return is_space[:-1] & ~is_space[1:]


# Per unit type, a function that flags which bytes after the first start a unit. Words include trailing whitespace.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "character": lambda data: data[1:] & 0xC0 != 0x80,
    "word": _find_word_starts,
    "line": lambda data: data[:-1] == ord("\n"),
}


class SentinelTokens(NamedTuple):
    """Tokens that mark the start of the prefix, suffix and middle spans."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: `percent` of documents are transformed, and `suffix_first_percent` of those use SPM order.

    Change `seed` to get different split points, e.g. for each epoch.
    """

    unit: str = "character"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: SentinelTokens = SentinelTokens()

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
        tails = "".join(sentinel[1:] for sentinel in self.sentinels)
        if any(
            token[:1] in tails or sum(token in other for other in self.sentinels) > 1
            for token in self.sentinels
        ):
            raise ValueError(
                "cuts could forge a sentinel, unless they differ and none starts inside another"
            )


def find_unit_boundaries(text: bytes, unit: str) -> RoaringSet:
    """Return the start byte offset of each unit plus the end offset of the text (`n_units + 1` offsets)."""
    is_boundary = np.ones(len(text) + 1, bool)
    is_boundary[1:-1] = UNITS[unit](np.frombuffer(text, np.uint8))
    return RoaringSet(is_boundary)


def _seeded_random_values(seed: int) -> Column:
    """Derive four 32-bit integers from the SHA-256 of `<seed>:<doc_id>`."""
    hex_digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return F.array(
        *(
            F.conv(F.substring(hex_digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(4)
        )
    )


def _apply_fim_to_text(
    text: bytes, random_values: list[int], config: FimConfig
) -> tuple:
    boundaries = find_unit_boundaries(text, config.unit)
    sentinels = [token.encode() for token in config.sentinels]
    n_units = len(boundaries) - 1
    if (
        not text
        or random_values[2] % 100 >= config.percent
        or any(token in text for token in sentinels)
    ):
        return n_units, PLAIN, None, None, text
    start_unit, end_unit = sorted(value % (n_units + 1) for value in random_values[:2])
    start = boundaries.select(start_unit)
    end = boundaries.select(end_unit)
    prefix, suffix, middle = (
        token + span
        for token, span in zip(sentinels, (text[:start], text[end:], text[start:end]))
    )
    if random_values[3] % 100 < config.suffix_first_percent:
        return n_units, SPM, start_unit, end_unit - start_unit, suffix + prefix + middle
    return n_units, PSM, start_unit, end_unit - start_unit, prefix + suffix + middle


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply the FIM transformation to `docs`, producing one output row per input row.

    The output columns are `doc_id`, `n_units`, `form`, `prefix_units`, `middle_units` and the transformed `text`.

    The `psm` form is prefix, suffix, middle, each preceded by its sentinel; `spm` swaps the first two. Both split
    points are sampled from all boundaries, so any span may be empty (the middle is when they coincide). `plain`
    rows keep their text and have null span sizes. Texts that are empty, null or contain a sentinel are always
    `plain`, and null texts are returned as empty strings.

    Rows with the same id get the same random values, and a null id is hashed as an empty string. Empty input
    yields no rows. Very long texts get no special handling and need a few times their size in memory.
    """

    def transform_batch(batch: pa.RecordBatch) -> list:
        rows = zip(batch["data"].to_pylist(), batch["draws"].to_pylist())
        return [
            batch["doc_id"],
            *zip(
                *(
                    _apply_fim_to_text(text, random_values, config)
                    for text, random_values in rows
                )
            ),
        ]

    seeded_df = select_texts(docs).select(
        "doc_id",
        F.expr("binary(text) AS data"),
        _seeded_random_values(config.seed).alias("draws"),
    )
    schema = "doc_id BIGINT, n_units BIGINT, form STRING, prefix_units BIGINT, middle_units BIGINT, text BINARY"
    return map_slices(seeded_df, transform_batch, schema, "data").withColumn(
        "text", F.col("text").cast("string")
    )


def invert_fim(
    text_col: str = "text",
    form_col: str = "form",
    sentinels: SentinelTokens = SentinelTokens(),
) -> Column:
    """Reconstruct the original text from the text and form columns produced by `apply_fim`."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(text_col, end_token, 1), start_token, -1
        )

    prefix, suffix, middle = sentinels
    middle_text = F.substring_index(text_col, middle, -1)
    return (
        F.when(
            F.col(form_col) == PSM,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            F.col(form_col) == SPM,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(F.col(text_col))
    )
