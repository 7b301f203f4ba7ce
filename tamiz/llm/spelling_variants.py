"""Group the spelling variants of a word under its most frequent form.

Two words are neighbours if their edit distance is one (an insertion, deletion or substitution). Candidate pairs
come from an equi-join on PartEnum signatures of their letters and are verified letter by letter.

Signatures ignore letter order, so anagrams share all of them, and a vocabulary may contain any number of
anagrams. The join therefore uses a blocking key, `frame`, to bound the block size. Initially a frame contains all
words of two adjacent lengths. An oversized frame is split by halving the range in which the edit may occur:
neighbours agree on all letters outside that range, so they share a frame for one of the halves and no pair is lost.
"""

import string
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import select_texts
from tamiz.llm.checkpoints import checkpoint_reliably, broadcast_or_salted_join
from tamiz.llm.kernels.signatures import PartEnum, Spellings, iter_candidate_pairs
from tamiz.operators.skew import count_and_find_hot_keys, hot_keys, salted_join

# Matches ASCII letters and the upper quarter of Latin-1.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_WORDS_PER_TASK = 2**15


@dataclass(frozen=True)
class VariantSettings:
    """Settings for grouping spelling variants.

    Words need at least `min_length` letters and `min_count` occurrences. A canonical form must be at least
    `dominance` times as frequent as its variant. `signatures` and `frame_size` tune the search and never
    change the result.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: int = 2
    signatures: PartEnum = PartEnum()
    frame_size: int = 1024

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_length < 1:
            raise ValueError(
                "a form must be commoner than its variant, and a word must have a letter"
            )


def extract_words(docs: DataFrame) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each run of letters, with A-Z lower-cased. A null text yields no rows."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return select_texts(docs).select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)).alias("word"),
    )


def _framed(vocabulary: DataFrame, frame_size: int) -> tuple[DataFrame, int]:
    """Assign each word to its frames, and return the assignments and their row count.

    Within a `frame`, the longer words have `size` letters and the edit may occur from `start` to `end`.
    A frame with a single editable position is not split further; it has at most one word per letter of the alphabet.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    df = vocabulary.select("word", "n", sizes).withColumns(
        {"start": F.lit(0), "end": F.col("size")}
    )
    frame_key = F.expr(
        "xxhash64(size, start, end, left(word, start), right(word, size - end))"
    )
    midpoint = "int((start + end) DIV 2)"
    halves = f"inline(array(struct(start, {midpoint} AS end), struct({midpoint} AS start, end)))"
    completed, n_rows = [], 2 * vocabulary.count()
    while True:
        df = df.withColumn("frame", frame_key)
        oversized = checkpoint_reliably(
            df.filter("end - start > 1")
            .groupBy("frame")
            .count()
            .filter(F.col("count") > frame_size)
        )
        if not (n_to_split := oversized.agg(F.sum("count")).first()[0]):
            return reduce(DataFrame.unionByName, completed, df), n_rows
        get_hot_keys = partial(hot_keys, oversized, "frame", F.col("count"))
        df = checkpoint_reliably(
            broadcast_or_salted_join(df, oversized, "frame", get_hot_keys, "left")
        )
        completed.append(df.filter("count IS NULL").drop("count"))
        df = df.filter("count IS NOT NULL").selectExpr("word", "n", "size", halves)
        n_rows = n_rows + n_to_split


def _find_similar_words(frames: pa.Table, scheme: PartEnum) -> pa.Table:
    """Return the neighbour count and most frequent neighbour for each row that has neighbours in its frame.

    A pair is counted only in the frame that covers its first differing position.
    """
    frames = frames.sort_by([("n", "descending"), ("word", "ascending")])
    frame, size, start, end = (
        frames[name].to_numpy() for name in ("frame", "size", "start", "end")
    )
    words = Spellings.of(frames["word"])
    edges = [np.empty(0, np.intp)]
    lengths = np.diff(words.bounds) - 1
    for left, right in iter_candidate_pairs(
        scheme.signatures(words) ^ frame.view(np.uint64)[:, None]
    ):
        swap_mask = (lengths[left] < lengths[right]) | (
            (lengths[left] == lengths[right]) & (left > right)
        )
        longer = np.where(swap_mask, right, left)
        right = np.where(swap_mask, left, right)
        valid = np.flatnonzero(
            (lengths[longer] == size[longer]) & (frame[longer] == frame[right])
        )
        longer, right = longer[valid], right[valid]
        edit_pos = words.only_edit(longer, right)
        edges.append(
            (longer * len(frames) + right)[
                (start[longer] <= edit_pos) & (edit_pos < end[longer])
            ]
        )
    endpoints = np.divmod(np.unique(np.concatenate(edges)), len(frames))
    n_neighbours = np.bincount(np.concatenate(endpoints))
    best_idx = np.full(len(frames), len(frames))
    np.minimum.at(best_idx, np.concatenate(endpoints), np.concatenate(endpoints[::-1]))
    matched_idx = np.flatnonzero(n_neighbours)
    matched = frames.take(matched_idx)
    best = frames.take(best_idx[matched_idx])
    columns = [
        matched["word"],
        matched["n"],
        n_neighbours[matched_idx],
        best["word"],
        best["n"],
    ]
    return pa.table(columns, ["word", "n", "n_near", "best", "best_n"])


def _with_canonical_forms(
    vocabulary: DataFrame, settings: VariantSettings
) -> DataFrame:
    def find_neighbours(frames: pa.Table) -> pa.Table:
        return _find_similar_words(frames, settings.signatures)

    frames, n_rows = _framed(vocabulary, settings.frame_size)
    buckets = frames.groupBy(F.pmod("frame", n_rows // _WORDS_PER_TASK + 1))
    neighbours = buckets.applyInArrow(
        find_neighbours,
        "word STRING, n BIGINT, n_near BIGINT, best STRING, best_n BIGINT",
    )
    dominant = F.when(
        F.col("best_n") >= settings.dominance * F.col("n"),
        F.struct(-F.col("best_n"), "best", "best_n"),
    )
    words = neighbours.unionByName(vocabulary, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    aggregated = words.agg(
        F.zeroifnull(F.sum("n_near")).alias("n_near"), F.min(dominant).alias("top")
    )
    return aggregated.selectExpr(
        "word", "top.best AS form", "n", "n_near", "top.best_n AS form_n"
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the `root` of each `form` that is itself a variant. Pointer jumping doubles the distance on each pass."""
    edges = words.filter("form IS NOT NULL").selectExpr("word AS form", "form AS root")
    edges = checkpoint_reliably(
        edges.join(words.select("form").distinct(), "form", "left_semi")
    )
    while True:
        next_hops = edges.selectExpr("form AS root", "root AS further")
        joined = checkpoint_reliably(
            salted_join(
                edges, next_hops, "root", count_and_find_hot_keys(edges, "root"), "left"
            )
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges
        edges = joined.selectExpr("form", "coalesce(further, root) AS root")


def group_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Aggregate `word` occurrences into one row per word: `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    A word's form is its most frequent neighbour, if that meets the dominance ratio; ties go to the first in code
    point order. Its root is the end of the chain of forms, or the word itself if it has no form. Words that are
    null, too short or too rare are ignored, duplicate rows are all counted, and empty input yields empty output.
    Words may have any length and any characters, as may the texts that `extract_words` reads.
    """
    grouped = (
        occurrences.select("word")
        .filter(F.length("word") >= settings.min_length)
        .groupBy("word")
    )
    vocabulary = checkpoint_reliably(
        grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= settings.min_count)
    )
    words = checkpoint_reliably(_with_canonical_forms(vocabulary, settings))
    # A form has at most one variant per possible edit, so this join has no hot keys.
    with_roots = words.filter("form IS NOT NULL").join(
        _resolve_roots(words), "form", "left"
    )
    all_words = with_roots.unionByName(
        words.filter("form IS NULL"), allowMissingColumns=True
    )
    return all_words.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )
