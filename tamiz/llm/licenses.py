"""Detect license notices in documents, using fuzzy matching to tolerate misspellings.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one exactly.
A single Aho-Corasick automaton finds all seeds, and fuzzy matching runs only around those hits.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tamiz.llm.batches import map_slices, select_texts
from tamiz.llm.kernels.words import ALPHANUMERIC_TRANSLATION

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NOTICES_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, notices ARRAY<STRUCT<label: STRING, phrase: STRING, edits: INT,"
    " first_word: BIGINT, char_start: BIGINT, char_end: BIGINT>>"
)


def _normalise_text(text: str) -> str:
    return b" ".join(text.encode().translate(ALPHANUMERIC_TRANSLATION).split()).decode()


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase != _normalise_text(self.phrase) or not 0 <= self.max_edits < len(
            self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words, with more characters than edits"
            )

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into `max_edits + 1` seeds of near-equal length, as (offset, seed) pairs."""
        offsets = [
            len(self.phrase) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return (
            (start, self.phrase[start:end])
            for start, end in itertools.pairwise(offsets)
        )


COMMON_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license", 1),
)
NOTICES = (
    *COMMON_NOTICES,
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)


class _Match(NamedTuple):
    """A phrase match. The field order makes the best of several overlapping matches sort first."""

    edits: int
    start: int
    end: int


class _NoticeScanner:
    """The seed automaton and fuzzy patterns for a set of notices, built once per slice of documents."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self.automaton = ahocorasick.Automaton()
        self.patterns = {}
        for notice in notices:
            edit_limits = range(notice.max_edits + 1)
            self.patterns[notice] = [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={n}}}")
                for n in edit_limits
            ]
            for offset, seed in notice.seeds():
                self.automaton.add_word(
                    seed,
                    [*self.automaton.get(seed, []), (notice, offset + len(seed) - 1)],
                )
        self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notices in order of appearance."""
        normalised = _normalise_text(text)
        padded_text = f" {normalised} "
        candidates = {
            (notice, seed_end - offset)
            for seed_end, seeds in self.automaton.iter(padded_text)
            for notice, offset in seeds
        }
        matches_by_notice: dict[LicenseNotice, set[_Match]] = {}
        for notice, expected_start in candidates:
            matches_by_notice.setdefault(notice, set()).update(
                self._verified(notice, padded_text, expected_start)
            )
        best_matches = [
            (notice, match)
            for notice, matches in matches_by_notice.items()
            for match in _resolve_overlaps(matches)
        ]
        return (normalised.count(" ") + 1 if normalised else 0), (
            _locate_matches(best_matches, text) if best_matches else []
        )

    def _verified(
        self, notice: LicenseNotice, padded_text: str, expected_start: int
    ) -> Iterator[_Match]:
        """Yield the whole-word spans near a seed hit that are within `max_edits`, each with its edit distance."""

        def find_nearby_spaces(position: int) -> list[int]:
            window = range(
                max(position - notice.max_edits, 0),
                min(position + notice.max_edits + 1, len(padded_text)),
            )
            return [index for index in window if padded_text[index] == " "]

        patterns = self.patterns[notice]
        for leading_space in find_nearby_spaces(expected_start - 1):
            for end in find_nearby_spaces(expected_start + len(notice.phrase)):
                if end > leading_space + 1 and patterns[-1].fullmatch(
                    candidate := padded_text[leading_space + 1 : end]
                ):
                    edits = next(
                        n
                        for n, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    yield _Match(edits, leading_space + 1, end)


def _resolve_overlaps(matches: Iterable[_Match]) -> Iterator[_Match]:
    """Yield every exact match, and each fuzzy match that does not overlap a better match already selected."""
    covered_positions: set[int] = set()
    for match in sorted(matches):
        if match.edits == 0 or covered_positions.isdisjoint(
            range(match.start, match.end)
        ):
            covered_positions.update(range(match.start, match.end))
            yield match


def _locate_matches(
    matches: list[tuple[LicenseNotice, _Match]], text: str
) -> list[tuple]:
    """Map matches in the normalised text to word indices and character offsets in the original text."""
    spans = [word.span() for word in regex.finditer(_WORD_PATTERN, text)]
    normalised_starts = list(
        itertools.accumulate((end - start + 1 for start, end in spans), initial=1)
    )
    located = []
    for notice, match in sorted(
        matches, key=lambda pair: (pair[1].start, pair[0].label, pair[0].phrase)
    ):
        first_word, last_word = (
            bisect.bisect(normalised_starts, offset) - 1
            for offset in (match.start, match.end)
        )
        located.append(
            (
                notice.label,
                notice.phrase,
                match.edits,
                first_word,
                spans[first_word][0],
                spans[last_word][1],
            )
        )
    return located


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Find license notices, returning `doc_id`, `n_words` and `notices` for each row of `docs`.

    Words are sequences of ASCII letters, digits and non-ASCII characters. Differences in ASCII case or
    word separators do not count as edits, and matches align to word boundaries. Each notice includes its
    label, phrase, edit distance, zero-based first word index and character span (end exclusive).

    Null or empty texts have no words and no notices. When fuzzy matches of one phrase overlap, the one
    with the fewest edits is reported, with ties going to the earliest. Duplicate rows and null ids are
    preserved. A very long text is scanned in full by a single task, and all its notices are reported.
    """
    if not notices:
        raise ValueError("there are no notices to search for")

    def scan_batch(batch: pa.RecordBatch) -> list:
        n_words, matches = zip(
            *map(_NoticeScanner(notices).scan, batch["text"].to_pylist())
        )
        return [batch["doc_id"], n_words, matches]

    return map_slices(select_texts(docs), scan_batch, _NOTICES_SCHEMA)
