import random

import pytest

from tamiz.llm.decontamination import WinnowingConfig, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    extract_alphanumeric_words,
    generate_prose,
    table,
    to_sorted_tuples,
)

BENCHMARK_ITEMS = [
    *((item_id, generate_prose(500 + item_id, 40)) for item_id in (2, 10)),
    (10, generate_prose(510, 40)),
    (3, "Short, whole item!"),
    (4, "word"),
    (5, "la " * 30),
    (6, generate_prose(502, 20)),
    (7, None),
    (8, "?!"),
    (None, generate_prose(9007, 14)),
    (9, " ".join(random.Random(0).choices("ab", k=300))),
]


def make_contaminated_text(seed: int) -> str:
    rng = random.Random(seed)
    start = rng.randrange(25)
    item_words = BENCHMARK_ITEMS[seed % 2][1].upper().split()
    return f"{generate_prose(seed, rng.choice([0, 5, 300]))} {'; '.join(item_words[start : start + rng.randint(11, 16)])}"


ROWS = [
    *((seed, make_contaminated_text(seed)) for seed in range(80)),
    *(
        (100 + seed, " ".join(random.Random(seed).choices("ab", k=60)))
        for seed in range(1, 20)
    ),
    (200, "a short whole item, and short whole"),
    (201, "la " * 12),
    (202, "la " * 500),
    (203, "short whole item" + " pad" * 57),
    (204, "short whole item" + " pad" * 58),
    *EDGE_CASE_ROWS,
]


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = extract_alphanumeric_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    expected = []
    for doc_id, text in rows:
        words = extract_alphanumeric_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        sorted_ids = sorted(map(str, item_ids - {None}))
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return to_sorted_tuples(expected)


def run_decontamination(spark, rows, items, *options) -> list[tuple]:
    result_df = find_contamination(
        table(spark, rows), table(spark, items, "item_id text"), *options
    )
    return to_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [(ROWS, BENCHMARK_ITEMS), (EDGE_CASE_ROWS, []), ([], BENCHMARK_ITEMS)],
)
def test_contamination_matches_brute_force(spark, rows, items):
    assert run_decontamination(spark, rows, items) == brute_force_contamination(
        rows, items
    )


def test_coarser_fingerprints_and_salted_joins_preserve_results(spark, as_if_huge):
    assert run_decontamination(
        spark, ROWS, BENCHMARK_ITEMS, WinnowingConfig(gram=3)
    ) == brute_force_contamination(ROWS, BENCHMARK_ITEMS)


def test_merges_overlapping_hits_into_one_passage(spark):
    docs_df = table(
        spark, [(1, f"one two {BENCHMARK_ITEMS[0][1]} three short whole item")]
    )
    (row,) = find_contamination(
        docs_df, table(spark, BENCHMARK_ITEMS, "item_id text")
    ).collect()
    assert list(map(tuple, row.passages)) == [(2, 42), (43, 46)]
    assert row.item_ids == ["2", "3", "6"]
