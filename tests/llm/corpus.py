"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ta re mi no lu ka se di vo pe ñu ché".split()
_FUNCTION_WORDS = "the of and to in is".split()

# Column names used by the operators that may collide with columns of an input table.
CLASHING_COLUMNS = (
    "row_key row_id score kept n_words ids passages count values site a.b".split()
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic sentences. Different seeds produce unrelated text."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (
            rng.choice(_FUNCTION_WORDS) if rng.random() < 0.25 else synthetic_word
        ) + "." * (rng.random() < 0.1)

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{seed}x{edit}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [words[pos], new_word]])
    return " ".join(words)


# Nulls, blanks, duplicate rows, one ID with two texts, special characters, a very long word and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Word"),
    (9005, generate_prose(9005, 70)),
    (9005, generate_prose(9005, 70)),
    (9006, generate_prose(9006, 30)),
    (9006, generate_prose(9016, 30)),
    (None, generate_prose(9007, 25)),
    (None, None),
    (
        -(2**63),
        "ÉCOLE İstanbul 漢字 \U0001f9ff a\xa0b\u2028c \x00 \x1f <|endoftext|> it's",
    ),
    (2**63 - 1, "x" * 70_000),
    (9010, generate_prose(9010, 30_000)),
]


def table(
    spark: SparkSession, rows: list[tuple], column_names: str = "doc_id text"
) -> DataFrame:
    """Build a DataFrame with an ID column, string columns and `CLASHING_COLUMNS`, in at most two partitions."""
    id_col, *string_cols = column_names.split()
    schema = pa.schema(
        [(id_col, pa.int64()), *((name, pa.string()) for name in string_cols)]
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS}).coalesce(
        2
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def extract_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j - 1] + (left_item != right_item),
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                )
            )
    return row[-1]


def to_sorted_tuples(rows, *columns: str) -> list[tuple]:
    """Return the selected DataFrame columns, or plain rows, as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.select(*columns).collect() if columns else rows), key=repr
    )
