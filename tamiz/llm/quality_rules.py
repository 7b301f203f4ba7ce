"""Rule-based quality filtering, with threshold rules compiled into a single projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import select_texts

REPEAT_WINDOW_WORDS = 8

_SYMBOLS = "#*$%&|<>"
_BULLETS = ("-", "*", "•", "‣", "·")

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on are as with by be at from this or have".split(),
    *"der die und den von zu das mit sich des auf für ist nicht ein eine".split(),
    *"de la le et les un une du en que qui dans pour pas est sur avec".split(),
    *"el y los se del las por con no una su para es".split(),
)


@dataclass(frozen=True)
class Rule:
    """A range check that fails if the metric named by `measure` is outside `at_least` to `at_most` (inclusive)."""

    name: str
    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


TOO_SHORT = Rule("too_short", "n_words", at_least=20)
REPEATED_PASSAGES = Rule("repeated_passages", "repeat_word_ratio", at_most=0.3)
RULES = (
    TOO_SHORT,
    Rule("odd_word_length", "mean_word_length", at_least=3, at_most=12),
    Rule("symbols", "symbol_ratio", at_most=0.25),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.02),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.5),
    Rule("bullet_list", "bullet_line_ratio", at_most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", at_most=0.3),
    REPEATED_PASSAGES,
)

# Maps each ratio to its (numerator, denominator) counts.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the positions of duplicate windows in ascending order. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, index - 1)["window"],
                F.get(sorted_windows, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return _bind_once(F.sort_array(indexed_windows), find_duplicate_starts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""
    window_size = F.lit(REPEAT_WINDOW_WORDS)

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_counts = F.transform(
            starts,
            lambda start, index: F.least(F.get(starts, index + 1) - start, window_size),
        )
        return F.aggregate(non_overlapping_counts, F.lit(0), lambda total, n: total + n)

    def count_words_in_duplicates(windows: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates,
            _bind_once(_repeated_window_starts(windows), count_covered_words),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - window_size + 1)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, window_size))
    )
    return F.when(
        F.size(words) > window_size, _bind_once(windows, count_words_in_duplicates)
    ).otherwise(0)


def _text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of the word, character and line counts for `text`."""
    whitespace = F.lit(" \t\x0b\x0c\r")

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")),
            "n_stop_words": _count_matching(
                words, lambda word: F.lower(word).isin(*stop_words)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines,
                lambda line: F.substring(F.ltrim(line, whitespace), 1, 1).isin(
                    *_BULLETS
                ),
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: _ends_in_ellipsis(F.rtrim(line, whitespace))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, whitespace) != ""
    )
    return _bind_once(
        all_words,
        lambda words: _bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate `rules` on each row of `docs`, returning `doc_id`, counts, ratios, `failed_rules` and `kept`.

    `kept` is true if no rule failed. A rule can test any count or ratio.
    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    `n_dup_lines` counts lines that duplicate an earlier one; `n_repeat_words` counts the words covered by any
    eight-word window that occurs more than once in the text.

    Null or empty text has 0 for every count and ratio. Duplicate rows and null ids are preserved. Very
    long texts are not chunked, so their words and windows must fit in one task's memory.
    """

    def evaluate_rules(counts: Column) -> Column:
        ratios = {
            name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            for name, (numerator, denominator) in _RATIOS.items()
        }

        def name_if_failed(rule: Rule) -> Column:
            value = ratios.get(rule.measure, counts[rule.measure])
            return F.when(~value.between(rule.at_least, rule.at_most), rule.name)

        failed_rules = F.array_compact(F.array(*map(name_if_failed, rules))).cast(
            "array<string>"
        )
        result = counts
        for name, value in (
            ratios | {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
        ).items():
            result = result.withField(name, value)
        return result

    result = _bind_once(_text_counts(F.col("text"), stop_words), evaluate_rules)
    return (
        select_texts(docs)
        .select("doc_id", result.alias("verdict"))
        .select("doc_id", "verdict.*")
    )
