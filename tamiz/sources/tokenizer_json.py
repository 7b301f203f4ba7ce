"""The word index as `tokenizer.json`, the file in which Keras tokenizers travel between machines.

The file is one object whose `config` holds the settings and five strings, each a JSON object with an entry
per word. An index has no size limit, so no process ever holds those strings: Spark writes and parses them
entry by entry, and only the few settings around them are handled in one place.
"""

import json
import re
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NoReturn

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import materialize, get_shared_dir, create_small_dataframe
from tamiz.errors import InvalidInput, MissingArtifact
from tamiz.functions.text import NEURAL_FILTERS
from tamiz.kernels.batches import UNKNOWN_ID
from tamiz.sources import files

# The five nested JSON objects, each as (key column, value column, first id included).
_SECTIONS = {
    "word_counts": ("word", "cnt", UNKNOWN_ID + 1),
    "word_docs": ("word", "n_reviews", UNKNOWN_ID + 1),
    "index_docs": ("idx", "n_reviews", UNKNOWN_ID + 1),
    "index_word": ("idx", "word", UNKNOWN_ID),
    "word_index": ("word", "idx", UNKNOWN_ID),
}
# The Keras settings that match `neural_tokens`. Any other values imply incompatible tokenization.
_REQUIRED_TOKENIZER_CONFIG = {"lower": True, "char_level": False, "split": " "}

_WORD_INDEX_PATTERN = re.compile(r'"word_index"\s*:\s*"(?:[^"\\]|\\.)*+"')
# The skeleton (the file minus its parsed entries) is mostly config and is collected to the driver.
_MAX_SKELETON_BYTES = 2**20


@dataclass(frozen=True)
class Tokenizer:
    """An imported word index: each `word` with its `idx`, and the exclusive upper bound on the ids in use."""

    words: DataFrame
    max_vocab_size: int


def _to_json_value(value: Column) -> Column:
    json_array = F.to_json(F.array(value))
    return F.substring(json_array, 2, F.length(json_array) - 2)


def _format_entry(key_col: str, value_col: str, first_idx: int) -> Column:
    """Format a word's JSON entry, escaped again for embedding in a string. Return null for ids below `first_idx`."""
    separator = F.when(F.col("idx") > first_idx, ", ").otherwise("")
    quoted = _to_json_value(
        F.concat(
            separator,
            _to_json_value(F.col(key_col).cast("string")),
            F.lit(": "),
            _to_json_value(F.col(value_col)),
        )
    )
    return F.when(
        F.col("idx") >= first_idx, F.substring(quoted, 2, F.length(quoted) - 2)
    )


def write(
    index_df: DataFrame, path: str, max_vocab_size: int, oov_token: str, n_reviews: int
) -> None:
    """Write a stored index (`word`, `idx`, `cnt`, `n_reviews`), fitted on `n_reviews`, to a single new UTF-8 file."""
    spark = index_df.sparkSession
    config = {
        "num_words": max_vocab_size,
        "filters": NEURAL_FILTERS,
        **_REQUIRED_TOKENIZER_CONFIG,
    }
    config |= {"oov_token": oov_token, "document_count": n_reviews}
    header = json.dumps({"class_name": "Tokenizer", "config": config}).removesuffix(
        "}}"
    )
    section_prefixes = [
        f'{prefix}, "{name}": "{{'
        for prefix, name in zip([header, *['}"'] * len(_SECTIONS)], _SECTIONS)
    ]
    skeleton_rows = [
        (section, 0, text) for section, text in enumerate([*section_prefixes, '}"}}'])
    ]

    section_entries = F.posexplode(
        F.array(*(_format_entry(*section) for section in _SECTIONS.values()))
    ).alias("section", "text")
    entries_df = index_df.select("idx", section_entries).filter("text IS NOT NULL")
    fragments_df = create_small_dataframe(
        spark, skeleton_rows, "section INT, idx INT, text STRING"
    ).unionByName(entries_df)
    with files.scratch_folder(spark, get_shared_dir(spark)) as temp_dir:
        fragments_df.orderBy("section", "idx").select("text").write.text(
            f"{temp_dir}/parts", "none", lineSep=" "
        )
        files.concatenate_files(
            spark,
            sorted(files.find(spark, f"{temp_dir}/parts", "part-*"), key=len),
            path,
        )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read the file as comma-delimited fragments, with one task per file block.

    A fragment that is a complete entry of a nested object is parsed into `key` and `value`. The rest keep their
    raw `text`: the settings, the first and last entry of each object, and the parts of words containing a comma.
    """
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    fragments_df = spark.read.text(path, lineSep=",").select(
        position.alias("place"), F.col("value").alias("text")
    )
    decoded_array = F.from_json(
        F.concat(F.lit('["'), "text", F.lit('"]')), "ARRAY<STRING>"
    )
    unescaped = F.when(
        F.col("text").rlike(r'\A(?:[^"\\]++|\\.)*+\z'), F.get(decoded_array, 0)
    )
    is_entry = F.col("inner").rlike(
        r'\A\s*+"(?:[^"\\]++|\\.)*+"\s*+:\s*+(?:\d++|"(?:[^"\\]++|\\.)*+")\s*+\z'
    )
    entry = F.when(
        is_entry,
        F.from_json(F.concat(F.lit("{"), "inner", F.lit("}")), "MAP<STRING, STRING>"),
    )
    parsed_df = fragments_df.withColumn("inner", unescaped).withColumn(
        "entry", F.get(F.map_entries(entry), 0)
    )
    return parsed_df.select(
        "place",
        "entry.key",
        "entry.value",
        F.when(F.isnull("entry"), F.col("text")).alias("text"),
    )


def _raise_invalid_input(path: str, reason: str) -> NoReturn:
    raise InvalidInput(f"{path} cannot be imported: {reason}")


def _collect_skeleton(fragments_df: DataFrame, path: str) -> list[Row]:
    """Collect the unparsed fragments in file order. Joined by commas, they are valid JSON if the file is."""
    skeleton_df = fragments_df.filter("text IS NOT NULL").select("place", "text")
    if (
        skeleton_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) > _MAX_SKELETON_BYTES:
        _raise_invalid_input(
            path, "it holds much that is neither a setting nor the entry of a word"
        )
    return sorted(skeleton_df.collect())


def _parse_and_validate_config(skeleton_json: str, path: str) -> dict[str, Any]:
    """Parse and validate the config, including the `word_index` entries that remain in the skeleton."""
    try:
        document = json.loads(skeleton_json.removeprefix("\N{BYTE ORDER MARK}"))
    except json.JSONDecodeError:
        _raise_invalid_input(path, "it is cut off or is not JSON")
    match document:
        case {
            "class_name": "Tokenizer",
            "config": {
                "word_index": str(word_index_json),
                "filters": str(filters),
            } as config,
        }:
            pass
        case _:
            _raise_invalid_input(
                path, "it is not a Tokenizer with word_index and filters"
            )
    invalid_keys = [
        name
        for name, value in _REQUIRED_TOKENIZER_CONFIG.items()
        if config.get(name) != value
    ]
    invalid_keys += ["filters"] * (set(filters) - {" "} != set(NEURAL_FILTERS))
    invalid_keys += ["oov_token"] * (not isinstance(config.get("oov_token"), str))
    num_words = config.get("num_words")
    invalid_keys += ["num_words"] * (
        num_words is not None
        and not (isinstance(num_words, int) and num_words > UNKNOWN_ID)
    )
    if invalid_keys:
        _raise_invalid_input(
            path, f"texts cannot be encoded by its {', '.join(invalid_keys)}"
        )
    try:
        return config | {
            "word_index": {
                word: json.dumps(idx)
                for word, idx in json.loads(word_index_json).items()
            }
        }
    except (json.JSONDecodeError, AttributeError):
        _raise_invalid_input(path, "its word_index is not a JSON object")


def _is_in_word_index(skeleton: list[Row]) -> Column:
    """Return whether a fragment lies between the skeleton fragments where the `word_index` string starts and ends."""
    index_match = _WORD_INDEX_PATTERN.search(
        ",".join(fragment.text for fragment in skeleton)
    )
    end_offsets = list(accumulate(len(fragment.text) + 1 for fragment in skeleton))
    first, last = (
        next(
            fragment.place
            for fragment, end in zip(skeleton, end_offsets)
            if end > offset
        )
        for offset in index_match.span()
    )
    bounds = (
        F.expr(f"named_struct('block', {block}L, 'row', {row}L)")
        for block, row in (first, last)
    )
    return F.col("place").between(*bounds)


def read(spark: SparkSession, path: str) -> Tokenizer:
    """Read a tokenizer file with any whitespace, key order or escaping. If `num_words` is unset, all words are used.

    The file is rejected if it is truncated, lacks `word_index`, or is incompatible with `neural_tokens`.
    Word ids must also be contiguous from 1, with the OOV token first.
    """
    if not files.exists(spark, path):
        raise MissingArtifact(f"{path} does not exist")
    fragments_df = materialize(_read_fragments(spark, path))
    skeleton = _collect_skeleton(fragments_df, path)
    config = _parse_and_validate_config(
        ",".join(fragment.text for fragment in skeleton), path
    )
    parsed_df = fragments_df.filter(
        _is_in_word_index(skeleton) & F.isnull("text")
    ).select("key", "value")
    entries_df = parsed_df.union(
        create_small_dataframe(
            spark, config["word_index"].items(), "key STRING, value STRING"
        )
    )
    words_df = entries_df.selectExpr("key AS word", "try_cast(value AS INT) AS idx")

    is_oov = (F.col("word") == config["oov_token"]) & (F.col("idx") == UNKNOWN_ID)
    agg_exprs = [
        F.count("*"),
        F.count_distinct("word"),
        F.count_distinct("idx"),
        F.max("idx"),
    ]
    n_oov, min_idx, n_words, *size_stats = words_df.agg(
        F.count_if(is_oov), F.min("idx"), *agg_exprs
    ).first()
    if n_oov != 1 or min_idx != UNKNOWN_ID or set(size_stats) != {n_words}:
        _raise_invalid_input(
            path,
            "word_index should number distinct words from 1 without gaps, oov_token first",
        )
    return Tokenizer(words_df, config.get("num_words") or n_words + 1)
