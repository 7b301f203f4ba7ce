"""Tests for spelling variant grouping. All words are synthetic or intentionally misspelt."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tamiz.llm import spelling_variants
from tamiz.llm.kernels.signatures import PartEnum, Spellings
from tamiz.llm.spelling_variants import VariantSettings, group_variants, extract_words
from tests.llm.corpus import EDGE_CASE_ROWS, edit_distance, table

WORDS = st.text("abé\U0001f9ff", max_size=6)


def brute_force_variant_groups(occurrences: list[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if n >= 3 and len(word) >= 5
    }
    letters = ["", *set("".join(counts))]
    neighbours = {}
    for word in counts:
        edits = (
            word[:pos] + letter + word[pos + n_deleted :]
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
            for letter in letters
        )
        neighbours[word] = sorted(
            {edit for edit in edits if edit in counts} - {word},
            key=lambda edit: (-counts[edit], edit),
        )
    parents = {
        word: candidates[0]
        for word, candidates in neighbours.items()
        if candidates and counts[candidates[0]] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def run_variant_grouping(spark, rows: list[tuple], **options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            group_variants(
                extract_words(table(spark, rows)), VariantSettings(**options)
            ).collect(),
        )
    )


def words_of(rows: list[tuple]) -> list[str]:
    return [
        word.encode().lower().decode()
        for _, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def test_resolves_canonical_forms_with_ties_chains_and_edge_case_rows(spark):
    counts = {
        "colour": 3,
        "coloür": 8,
        "Colouz": 8,
        "École": 3,
        "école": 5,
        "rare": 9,
        "rarer": 2,
        "seeeen": 3,
    }
    counts |= {"seeen": 6, "z" * 900: 3, "z" * 901: 7} | {
        "chain" + "s" * n: 3 * 2**n for n in range(7)
    }
    rows = [
        *((n, f"{word}, " * count) for n, (word, count) in enumerate(counts.items())),
        *EDGE_CASE_ROWS[:-1],
    ]
    actual = run_variant_grouping(spark, rows)
    assert actual == brute_force_variant_groups(words_of(rows))
    assert {
        ("colour", "colouz", "colouz", 3, 2, 8),
        ("École", None, "École", 4, 1, None),
        ("seeeen", "seeen", "seeen", 3, 1, 6),
        ("chain", "chains", "chainssssss", 3, 1, 6),
    } <= set(actual)


def test_splits_large_anagram_group_without_losing_pairs(
    spark, as_if_huge, monkeypatch
):
    def framed_spy(*args):
        frames_df, n_rows = original_framed(*args)
        assert (
            frames_df.groupBy("frame").count().filter("count > 40").isEmpty()
            and frames_df.count() == n_rows
        )
        return frames_df, n_rows

    rng = random.Random(0)
    original_framed = spelling_variants._framed
    monkeypatch.setattr(spelling_variants, "_framed", framed_spy)
    words = ["".join(rng.choices("aab", k=rng.randint(7, 8))) for _ in range(4000)]
    words += ["".join(letters) for letters in itertools.permutations("abcdef")] * 3
    rows = [(n, " ".join(words[n::5])) for n in range(5)]
    assert run_variant_grouping(
        spark, rows, frame_size=40
    ) == brute_force_variant_groups(words)


def test_empty_input_returns_no_rows(spark):
    assert run_variant_grouping(spark, []) == []


@given(
    WORDS,
    WORDS,
    st.sampled_from([PartEnum(), PartEnum(1, 3), PartEnum(2, 3), PartEnum(3, 1)]),
)
def test_words_within_multiset_distance_two_share_a_signature(left, right, scheme):
    signatures = scheme.signatures(Spellings.of(pa.array([left, right])))
    distance = (Counter(left) - Counter(right)).total() + (
        Counter(right) - Counter(left)
    ).total()
    assert distance > 2 or (signatures[0] == signatures[1]).any()


def test_signatures_rarely_collide_for_unrelated_words():
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(2000)
    ]
    signatures = PartEnum().signatures(Spellings.of(pa.array(words)))
    assert (signatures[::2] == signatures[1::2]).any(axis=1).mean() < 0.01


@given(WORDS, WORDS)
def test_verification_accepts_exactly_one_edit(left, right):
    words = Spellings.of(pa.array(sorted([left, right], key=len)))
    assert (words.only_edit(np.array([1]), np.array([0]))[0] >= 0) == (
        edit_distance(left, right) == 1
    )


def test_rejects_dominance_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="commoner"):
        VariantSettings(dominance=1)
