import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tamiz.llm import near_duplicates
from tamiz.llm.components import connected_components
from tamiz.llm.kernels.arrays import sizes_to_offsets
from tamiz.llm.kernels.similarity import SimilarityConfig, parities
from tamiz.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_prose,
    split_on_whitespace,
    table,
    to_sorted_tuples,
)


def get_shingles(text: str | None) -> set:
    words = split_on_whitespace(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    rows: list[tuple], threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = itertools.combinations(candidates, 2)
    component_ids = reference_connected_components(
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return to_sorted_tuples(
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    )


def run_near_duplicate_detection(docs_df, **options) -> list[tuple]:
    return to_sorted_tuples(
        find_near_duplicates(docs_df, **options),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def make_near_duplicate_texts() -> list[str]:
    """Generate near duplicates of varying similarity, exact duplicates, shared quotations and a chain of overlaps."""
    original = generate_prose(1, 120)
    quotation = generate_prose(2, 80)
    chain_words = generate_prose(3, 400).split()
    texts = [apply_random_edits(original, seed, seed % 6) for seed in range(90)]
    texts += [
        f"{quotation} {generate_prose(100 + seed, seed % 30)}" for seed in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_prose(200 + seed, 60) for seed in range(20)] + [
        "one two",
        "ONE\ttwo",
        "one two three",
    ]
    return random.Random(0).sample(texts, len(texts))


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = [
        *enumerate(make_near_duplicate_texts()[:60]),
        *EDGE_CASE_ROWS,
        (77, apply_random_edits(EDGE_CASE_ROWS[-1][1], 1, 100)),
    ]
    assert run_near_duplicate_detection(
        table(spark, rows)
    ) == brute_force_near_duplicates(rows)


def test_buckets_exceeding_block_size_preserve_all_matches(spark, as_if_huge):
    rows = list(enumerate(make_near_duplicate_texts()))
    assert run_near_duplicate_detection(
        table(spark, rows), block_size=6
    ) == brute_force_near_duplicates(rows)


def test_templated_texts_shuffle_few_shingle_sets_across_blocks_and_preserve_matches(
    spark, monkeypatch
):
    def count_and_compare(tiles, similarity):
        row_counts.append(tiles.count())
        return original_compare(tiles, similarity)

    rng = random.Random(0)
    original_compare = near_duplicates._compared
    row_counts = []
    monkeypatch.setattr(near_duplicates, "_compared", count_and_compare)
    rows = [
        (
            doc_id,
            " ".join(
                f"w{pos}" + rng.choice("abc") * (pos % 10 == 5) for pos in range(200)
            ),
        )
        for doc_id in range(1000)
    ]
    groups = run_near_duplicate_detection(table(spark, rows), block_size=32)
    assert groups == brute_force_near_duplicates(rows) and not all(
        is_kept for *_, is_kept in groups
    )
    _, n_within_block, n_cross_block = row_counts
    assert n_within_block < 10 * len(rows) and n_cross_block < len(rows) / 3


@pytest.mark.parametrize("percent", [50, 80])
def test_bitmap_filter_has_full_recall_and_few_false_positives_across_widths(percent):
    rng = np.random.default_rng(0)
    shared_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 200)
    shingle_sets = [
        {
            *shared_hashes[: rng.integers(1, 200)],
            *rng.integers(0, 2**63, rng.integers(60)),
        }
        for _ in range(150)
    ]
    bitmaps = [parities(np.array(list(shingles))) for shingles in shingle_sets]
    sizes = np.array(list(map(len, shingle_sets)))
    candidate_pairs = {
        (i, j)
        for i, candidates in SimilarityConfig(percent).screen(*[bitmaps, sizes] * 2)
        for j in candidates
    }
    pairs = itertools.product(enumerate(shingle_sets), repeat=2)
    similar_pairs = {
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )


def test_empty_input_returns_no_groups(spark):
    assert run_near_duplicate_detection(table(spark, [])) == []


def compute_component_labels(texts: list[str], threshold_percent: int) -> np.ndarray:
    shingle_sets = SimilarityConfig(threshold_percent).shingle_sets(pa.array(texts))
    return SimilarityConfig(threshold_percent).link(
        np.concatenate(shingle_sets), sizes_to_offsets(list(map(len, shingle_sets)))
    )


@pytest.mark.parametrize(("n_shared", "is_linked"), [(170, True), (169, False)])
def test_similarity_threshold_is_inclusive(n_shared, is_linked):
    words = [f"w{n}" for n in range(204)]
    first_label, second_label = compute_component_labels(
        [" ".join(words), " ".join(words[: n_shared + 4])], 85
    )
    assert (first_label == second_label) == is_linked


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(percent=10)


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
    ]
    expected = [
        (node, component_id)
        for node, component_id in reference_connected_components(edges).items()
        if node != component_id
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    assert to_sorted_tuples(
        connected_components(edges_df), "node", "component"
    ) == to_sorted_tuples(expected)
