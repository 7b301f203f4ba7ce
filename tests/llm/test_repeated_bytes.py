import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tamiz.llm import repeated_bytes
from tamiz.llm.kernels.arrays import sizes_to_offsets
from tamiz.llm.kernels.suffixes import repeated_windows, build_suffix_array
from tamiz.llm.repeated_bytes import WindowSettings, remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_prose,
    table,
    to_sorted_tuples,
)

FRAGMENTS = st.sampled_from([b"\0", b"a", b"ab", b"aab", b"\xff"])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=40).map(b"".join), max_size=4)


def brute_force_repeated_bytes(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[pos : pos + window_size]
        for _, data in texts
        for pos in range(len(data) - window_size + 1)
    )
    expected = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window_size + 1):
            if counts[data[pos : pos + window_size]] > 1:
                removal_mask[pos : pos + window_size] = b"x" * window_size
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return to_sorted_tuples(expected)


def removed(spark, rows: list[tuple], settings: WindowSettings) -> list[tuple]:
    results = remove_repeated_bytes(table(spark, rows), settings).collect()
    assert all(row.text == row.kept.decode(errors="replace") for row in results)
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


def letters(seed: int, n_bytes: int) -> str:
    return "".join(random.Random(seed).choices("abcdefgh ", k=n_bytes))


def test_removal_matches_brute_force_on_edge_case_rows(spark):
    texts = [
        f"1{letters(1, 400)}1",
        f"2{letters(1, 400)}2",
        f"1{letters(2, 399)}1",
        f"2{letters(2, 399)}2",
    ]
    texts += [
        f"{letters(3, 500)}|{letters(3, 500)}",
        "y" * 400,
        "z" * 401,
        "ab" * 200 + "a",
        "cd" * 201,
    ]
    texts += [
        letters(4, 500),
        letters(4, 500)[:250],
        letters(4, 500)[250:],
        *(letters(5, 400) + suffix for suffix in "éè"),
    ]
    texts += [
        letters(1, 400) + letters(3, 400),
        apply_random_edits(EDGE_CASE_ROWS[-1][1], 1, 200),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = removed(spark, rows, WindowSettings())
    assert actual == brute_force_repeated_bytes(rows, 400)
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_id[n] for n in (0, 2, 5, 6, 9, 12, 14)] == [
        [(1, 401)],
        [],
        [],
        [(0, 401)],
        [],
        [(0, 401)],
        [(0, 800)],
    ]


def test_skew_and_small_chunks_preserve_results_with_bounded_array_size(
    spark, as_if_huge, monkeypatch
):
    def find_repeats_with_size_limit(data, *args):
        if len(data) > 9000:
            raise MemoryError(len(data))
        return repeated_windows(data, *args)

    rng, passage = random.Random(0), letters(0, 130)
    excerpts = (passage[rng.randrange(45) : rng.randrange(85, 130)] for _ in range(900))
    rows = [
        (n, f"{letters(n + 1, n % 70)}{excerpt}{letters(n + 1000, 9)}")
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [(n, letters(n % 3 + 5000, 700)) for n in range(1000, 1100)]
    monkeypatch.setattr(
        repeated_bytes, "repeated_windows", find_repeats_with_size_limit
    )
    assert removed(
        spark, rows, WindowSettings(32, per_piece=200, array_bytes=1500)
    ) == brute_force_repeated_bytes(rows, 32)


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, [], WindowSettings()) == []


def pack_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
        list(map(len, texts))
    )


@given(TEXTS)
def test_suffix_array_matches_naive_sort(texts):
    data, offsets = pack_texts(texts)
    suffixes = sorted(
        (text[pos:], start + pos)
        for text, start in zip(texts, offsets)
        for pos in range(len(text))
    )
    assert build_suffix_array(data, offsets).tolist() == [
        offset for _, offset in suffixes
    ]


def fibonacci_word(n: int) -> bytes:
    return b"ab"[: n + 1] if n < 2 else fibonacci_word(n - 1) + fibonacci_word(n - 2)


@pytest.mark.parametrize(
    "text",
    [fibonacci_word(16), b"a" * 999 + b"b", generate_prose(1, 400).encode() * 2],
    ids=range(3),
)
def test_suffix_array_handles_long_repetitive_texts(text):
    assert build_suffix_array(*pack_texts([text])).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@given(TEXTS, st.integers(1, 6))
def test_repeated_windows_weights_texts_by_copy_count(texts, window_size):
    copy_counts = np.arange(len(texts)) % 2 + 1
    windows = [
        (text[pos : pos + window_size], n)
        for text, n in zip(texts, copy_counts)
        for pos in range(len(text))
    ]
    counts = Counter(
        window for window, n in windows for _ in range(n) if len(window) == window_size
    )
    assert repeated_windows(*pack_texts(texts), copy_counts, window_size).tolist() == [
        counts[window] > 1 for window, _ in windows
    ]
