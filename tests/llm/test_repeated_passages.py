import itertools
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tamiz.cluster import materialize, get_shared_dir
from tamiz.llm import checkpoints, crowd_alignment
from tamiz.llm.kernels import excerpts
from tamiz.llm.kernels.chaining import (
    align,
    chain_anchors,
    find_unbridgeable_gaps,
    is_in_candidate_passage,
    may_extend,
    find_exact_match_anchors,
)
from tamiz.llm.kernels.entries import HAS_EARLIER, SHARED, SOUGHT, VARIED, Entries
from tamiz.llm.kernels.stretches import (
    CODE_DTYPE,
    FINGERPRINT_DTYPE,
    SEGMENTS_PER_PARTITION,
    Block,
    Marks,
    SpanConfig,
)
from tamiz.llm.repeated_passages import SeedSettings, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edit_distance,
    apply_random_edits,
    generate_prose,
    split_on_whitespace,
    table,
)


def make_unique_words(prefix: str, n_words: int) -> str:
    """Generate words unique to a prefix, so that an inserted passage has exact match boundaries."""
    return " ".join(f"{prefix}{n}" for n in range(n_words))


PASSAGE = make_unique_words("p", 50)
LONG = generate_prose(1, 600)
SCATTERED = make_unique_words("s", 70).split()
ROWS = [
    (1, f"{make_unique_words('a', 20)} {PASSAGE} {make_unique_words('b', 20)}"),
    (2, f"{make_unique_words('c', 5)} {PASSAGE.upper()}\n{make_unique_words('d', 5)}"),
    (3, f"{PASSAGE} {make_unique_words('e', 40)} {PASSAGE}"),
    (
        4,
        f"{make_unique_words('f', 30)} {make_unique_words('p', 49)} {make_unique_words('g', 30)}",
    ),
    (5, LONG),
    (6, LONG),
    (
        7,
        f"{make_unique_words('h', 30)} {apply_random_edits(LONG, 1, 15)} {make_unique_words('i', 30)}",
    ),
    (8, f"{make_unique_words('j', 60)} {make_unique_words('j', 60)}"),
    (9, f"{make_unique_words('k', 10)} {'spam ' * 80}{make_unique_words('l', 10)}"),
    (10, f"{make_unique_words('m', 10)} {'spam ' * 60}{make_unique_words('n', 10)}"),
    (
        11,
        " ".join(
            [*LONG.split()[:100], make_unique_words("o", 40), *LONG.split()[140:240]]
        ),
    ),
    # Every seed of this passage appears before its first full occurrence, but only in matches below the minimum length.
    *(
        (20 + part, " ".join(SCATTERED[10 * part : 10 * part + 40]))
        for part in range(4)
    ),
    (30, " ".join([make_unique_words("q", 10), *SCATTERED])),
    (31, " ".join([*SCATTERED, make_unique_words("r", 10)])),
    *((100 + n, f"{make_unique_words(f'u{n}x', 25)} {PASSAGE}") for n in range(40)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def result(spark) -> list:
    return remove_repeats(table(spark, ROWS)).collect()


@pytest.fixture(scope="module")
def texts(result) -> dict:
    return {row.doc_id: row.text for row in result}


def test_keeps_first_occurrence_and_removes_later_duplicates(texts):
    assert texts[1] == ROWS[0][1]
    assert texts[2] == f"{make_unique_words('c', 5)}\n{make_unique_words('d', 5)}"
    assert texts[3] == make_unique_words("e", 40)
    assert (texts[5], texts[6]) == (LONG, "")
    assert all(texts[100 + n] == make_unique_words(f"u{n}x", 25) for n in range(40))


def test_keeps_short_matches_and_repeats_within_a_document(texts):
    assert all(
        texts[doc_id] == dict(ROWS)[doc_id] for doc_id in (4, 8, 9, 20, 21, 22, 23, 30)
    )


def test_removes_near_duplicate_passage_including_edited_words(result, texts):
    (passage,) = next(row.passages for row in result if row.doc_id == 7)
    assert passage.source_id == 5 and 10 <= passage.edits <= 15
    assert (
        texts[7].startswith(make_unique_words("h", 30))
        and texts[7].endswith(make_unique_words("i", 30))
        and len(texts[7].split()) < 75
    )


def test_keeps_unique_words_between_passages_from_same_source(texts):
    assert texts[11] == make_unique_words("o", 40)


def test_removes_periodic_and_scattered_passages(texts):
    assert texts[10] == f"{make_unique_words('m', 10)} {make_unique_words('n', 10)}"
    assert texts[31] == make_unique_words("r", 10)


def test_output_documents_share_no_long_ngrams(result):
    documents = [
        split_on_whitespace(text)
        for _, text in {(row.doc_id, row.text) for row in result}
    ]
    ngram_counts = Counter(
        ngram
        for words in documents
        for ngram in {" ".join(words[n : n + 50]) for n in range(len(words) - 49)}
    )
    assert max(ngram_counts.values()) == 1


def test_preserves_edge_case_rows_and_extra_columns(result):
    assert Counter(EDGE_CASE_ROWS) <= Counter(
        (row.doc_id, row.text) for row in result if not row.passages
    )
    assert len(result) == len(ROWS) and {row.row_key for row in result} == {"extra"}


def test_shuffle_and_salted_joins_produce_same_result(spark, result, as_if_huge):
    assert sorted(
        map(repr, remove_repeats(table(spark, ROWS[::-1])).collect())
    ) == sorted(map(repr, result))


def brute_force_aligned_words(text: list[str], source: list[str]) -> set[int]:
    """Return the word positions in `text` that align with `source`, using every shared 5-gram as an anchor."""
    position_pairs = itertools.product(range(len(text) - 4), range(len(source) - 4))
    anchors = [
        (x, y) for x, y in position_pairs if text[x : x + 5] == source[y : y + 5]
    ]
    matches = (
        match
        for chain in chain_anchors(anchors)
        for match in align(text, source, chain, 50)
    )
    return {pos for match in matches for pos in range(match.start, match.end)}


def get_removed_word_positions(
    spark, rows: list[tuple], seed_settings: SeedSettings = SeedSettings()
) -> dict[int, set[int]]:
    output_rows = (
        remove_repeats(table(spark, rows), seed_settings)
        .select("doc_id", "passages")
        .collect()
    )
    return {
        row.doc_id: {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        for row in output_rows
    }


def make_edited_copies() -> list[tuple[str, str]]:
    """Build (source, copy) pairs that share a passage of 50 to 100 words, with 5 to 15% of those words edited."""
    pairs = []
    for n, (n_words, edit_percent, _) in enumerate(
        itertools.product((50, 55, 60, 75, 100), (5, 10, 15), range(20))
    ):
        passage = make_unique_words(f"v{n}x", n_words)
        copy = apply_random_edits(passage, n, round(n_words * edit_percent / 100))
        padding = [make_unique_words(f"{prefix}{n}x", 30) for prefix in "abcd"]
        pairs.append(
            (
                f"{padding[0]} {passage} {padding[1]}",
                f"{padding[2]} {copy} {padding[3]}",
            )
        )
    return pairs


def find_missed_copies(
    spark, pairs: list[tuple[str, str]], earlier: list[str]
) -> list[int]:
    """Return indices of copies whose removed words differ from brute force. Assert that all sources stay intact."""
    removed = get_removed_word_positions(
        spark,
        list(enumerate([*earlier, *itertools.chain(*pairs)], start=-len(earlier))),
    )
    expected = [
        brute_force_aligned_words(copy.split(), source.split())
        for source, copy in pairs
    ]
    assert sum(map(bool, expected)) > len(pairs) / 2 and not any(
        removed[2 * n] for n in range(len(pairs))
    )
    return [
        n for n, positions in enumerate(expected) if removed[2 * n + 1] != positions
    ]


def test_short_near_duplicate_removal_matches_brute_force(spark):
    assert find_missed_copies(spark, make_edited_copies(), earlier=[]) == []


def best_local_alignment(text: list[str], source: list[str]) -> range:
    """Return the word positions in `text` of the best Smith-Waterman alignment (match +1, edit -4)."""
    best = (0, 0, 0)
    prev_row = [(0, 0)] * (len(source) + 1)
    for end, word in enumerate(text, start=1):
        row = [(0, end)]
        for (diagonal, above), source_word in zip(itertools.pairwise(prev_row), source):
            steps = (
                (diagonal, 1 if word == source_word else -4),
                (above, -4),
                (row[-1], -4),
            )
            row.append(
                max(
                    (0, end),
                    *((score + delta, start) for (score, start), delta in steps),
                )
            )
        best, prev_row = max(best, (*max(row), -end)), row
    return range(best[1], -best[2])


def test_recall_and_precision_against_smith_waterman(spark):
    pairs = make_edited_copies()
    removed = get_removed_word_positions(
        spark, list(enumerate(itertools.chain(*pairs)))
    )
    aligned = {
        2 * n + 1: best_local_alignment(copy.split(), source.split())
        for n, (source, copy) in enumerate(pairs)
    }
    passages = {
        doc_id: set(positions)
        for doc_id, positions in aligned.items()
        if len(positions) >= 50
    }
    n_detected = sum(
        len(removed[doc_id] & positions) >= 0.9 * len(positions)
        for doc_id, positions in passages.items()
    )
    n_true_positives = sum(
        len(removed[doc_id] & positions) for doc_id, positions in passages.items()
    )
    assert len(passages) > 200 and n_detected >= 0.95 * len(passages)
    assert n_true_positives >= 0.9 * sum(map(len, removed.values()))


def test_detects_passage_with_five_matching_words_between_edits(spark):
    source = make_unique_words("w", 59).split()
    copy = [f"other{n}" if n % 6 == 5 else word for n, word in enumerate(source)]
    assert get_removed_word_positions(
        spark, [(None, " ".join(source)), (1, " ".join(copy))]
    ) == {None: set(), 1: set(range(59))}


def test_removes_near_duplicate_when_seeds_first_occur_in_quotes(spark):
    copy = [*SCATTERED[:35], "changed", *SCATTERED[36:], make_unique_words("r", 10)]
    rows = [
        *(row for row in ROWS if row[0] in (20, 21, 22, 23, 30)),
        (31, " ".join(copy)),
    ]
    assert {
        doc_id: positions
        for doc_id, positions in get_removed_word_positions(spark, rows).items()
        if positions
    } == {31: set(range(70))}


def test_finds_sources_when_earlier_documents_quote_all_fragments(spark):
    pairs = make_edited_copies()[::5]
    quoting_docs = []
    for n, (source, _) in enumerate(pairs):
        words = source.split()
        quotes = (
            f"{' '.join(words[pos : pos + 20])} {make_unique_words(f'e{n}x{pos}x', 20)}"
            for pos in range(0, len(words), 15)
        )
        quoting_docs.append(" ".join(quotes))
    assert find_missed_copies(spark, pairs, earlier=quoting_docs) == []


def make_templated_text(doc_id: int, body: list[str]) -> str:
    """Wrap `body` in a shared header and footer, surrounded by words unique to the document."""
    return " ".join(
        [
            make_unique_words(f"a{doc_id}x", doc_id % 70),
            make_unique_words("dear", 25),
            *body,
            make_unique_words("yours", 25),
            make_unique_words(f"z{doc_id}x", 20),
        ]
    )


@pytest.fixture
def pairs_met(monkeypatch) -> list[int]:
    """Record the candidate pair count of each tile search: query rows times source rows, summed over tiles."""
    counts = []
    original_search = crowd_alignment._searched

    def search_spy(tiles_df, *args):
        roles_df = tiles_df.selectExpr(
            "tile", "int(size(sought) > 0) AS seeks", "int(holds) AS holds"
        )
        counts.append(
            sum(
                row[1] * row[2]
                for row in roles_df.groupBy("tile").sum("seeks", "holds").collect()
            )
        )
        return original_search(tiles_df, *args)

    monkeypatch.setattr(crowd_alignment, "_searched", search_spy)
    return counts


def test_candidate_pairs_scale_linearly_with_templated_documents(spark, pairs_met):
    for n_docs in (400, 800):
        rows = [
            (n, make_templated_text(n, make_unique_words(f"f{n}x", 7 + n % 8).split()))
            for n in range(n_docs)
        ]
        assert not any(
            get_removed_word_positions(spark, rows, SeedSettings(block_size=8)).values()
        )
    n_pairs_small, n_pairs_large = pairs_met
    assert n_pairs_large < 2.2 * n_pairs_small


def test_templated_documents_with_common_words_skip_group_wide_search(
    spark, pairs_met, monkeypatch
):
    rng = random.Random(0)
    monkeypatch.setattr(crowd_alignment, "_MEMBERS_PER_BUCKET", 100)
    rows = [
        (n, make_templated_text(n, [f"common{rng.randrange(400)}" for _ in range(25)]))
        for n in range(400)
    ]
    assert not any(
        get_removed_word_positions(spark, rows, SeedSettings(block_size=8)).values()
    )
    assert len(pairs_met) == 1


def test_tile_of_repetitive_texts_avoids_pairwise_prefiltering(monkeypatch):
    def may_extend_spy(texts, *args):
        batch_sizes.append(len(texts))
        return may_extend(texts, *args)

    span_config = SpanConfig(50)
    ranks = np.arange(200)
    batch_sizes = []
    repetitive_texts = [
        2 * np.repeat([1, 10 + 2 * n, 2, 11 + 2 * n, 3], 15) for n in [*ranks[:-1], 130]
    ]
    rows = np.vstack(
        [
            excerpts.extract_excerpts(words, np.array([0]), span_config)
            for words in repetitive_texts
        ]
    )
    monkeypatch.setattr(excerpts, "may_extend", may_extend_spy)
    passages = excerpts.ExcerptSearch(
        rows, 0 * ranks, (ranks, 0 * ranks), span_config
    ).passages(ranks, ranks >= 0)
    assert [
        (row, source, match.end - match.start) for row, source, match in passages
    ] == [(199, 130, 75)]
    assert sum(batch_sizes) < len(rows)


def test_bigram_and_trigram_filters_have_no_false_negatives():
    def get_shared_ngram_mask(length: int) -> np.ndarray:
        source_ngrams = {tuple(source[i : i + length]) for i in range(len(source))}
        return np.array(
            [tuple(text[i : i + length]) in source_ngrams for i in range(len(text))]
        )

    rng = random.Random(0)
    source = list(range(120))
    n_passages = 0
    for _ in range(400):
        text, start = list(source), rng.randrange(70)
        for pos in reversed(range(start, start + rng.randrange(45), rng.randint(1, 5))):
            text[pos : pos + 1] = rng.choice([[-1], [-1], [-1], [], [pos, -1]])
        seeds = np.flatnonzero(get_shared_ngram_mask(5)[:-4])
        is_candidate = is_in_candidate_passage(get_shared_ngram_mask(2)[:-1, None], 50)
        gaps = seeds[:-1][find_unbridgeable_gaps(seeds, get_shared_ngram_mask(3))]
        for match in (
            match
            for chain in chain_anchors(find_exact_match_anchors(text, source))
            for match in align(text, source, chain, 50)
        ):
            n_passages += 1
            assert is_candidate[match.start : match.end - 4].all()
            assert not any(match.start <= gap < match.end - 5 for gap in gaps)
    assert n_passages > 300


def test_finds_source_in_another_block_of_a_large_group(spark):
    rng = random.Random(0)
    bodies = [[f"common{rng.randrange(40)}" for _ in range(13)] for _ in range(150)]
    bodies += [
        ["changed" if n % 4 == 0 else word for n, word in enumerate(words)]
        for words in bodies[:30]
    ]
    documents = [make_templated_text(n, body) for n, body in enumerate(bodies)]
    removed = get_removed_word_positions(
        spark, list(enumerate(documents)), SeedSettings(block_size=4)
    )
    expected = {n: set(range(n % 70, n % 70 + 63)) for n in range(150, 180)}
    assert {
        doc_id: positions for doc_id, positions in removed.items() if positions
    } == expected


def test_detects_edited_periodic_text_and_words_between_removed_spans(spark):
    repeated_words = ["spam"] * 30
    words = make_unique_words("t", 120).split()
    rows = [
        (1, " ".join([*repeated_words, "one", *repeated_words])),
        (
            2,
            " ".join(
                [
                    make_unique_words("a", 7),
                    *repeated_words[3:],
                    "two",
                    *repeated_words[2:],
                ]
            ),
        ),
        (3, " ".join(words[:55])),
        (4, " ".join(words[65:])),
        (
            5,
            " ".join(
                f"other{n}" if n % 6 == 5 else word
                for n, word in enumerate(words[30:89])
            ),
        ),
        (6, " ".join(words)),
    ]
    removed = get_removed_word_positions(spark, rows)
    assert {
        doc_id: positions for doc_id, positions in removed.items() if positions
    } == {2: set(range(7, 63)), 6: set(range(120))}


def test_removes_transitive_near_duplicate_dissimilar_to_original(spark):
    original = make_unique_words("o", 77).split()
    first_copy = [
        f"first{n}" if n % 6 == 2 and 5 < n < 70 else word
        for n, word in enumerate(original)
    ]
    second_copy = [
        f"second{n}" if n % 6 == 5 else word for n, word in enumerate(first_copy)
    ]
    removed = get_removed_word_positions(
        spark,
        [
            (n, " ".join(words))
            for n, words in enumerate([original, first_copy, second_copy])
        ],
    )
    assert removed == {0: set(), 1: set(range(77)), 2: set(range(77))}


def test_detects_passage_at_end_of_million_word_document(spark):
    words = make_unique_words("m", 1_000_000).split()
    copy = [f"other{n}" if n % 6 == 5 else word for n, word in enumerate(words[-599:])]
    assert get_removed_word_positions(
        spark, [(1, " ".join(copy)), (2, " ".join(words))]
    ) == {1: set(), 2: set(range(999_401, 10**6))}


def test_checkpoint_disk_usage_is_bounded(spark, monkeypatch):
    def get_checkpoint_bytes() -> int:
        return sum(
            path.stat().st_size
            for path in set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files
        )

    def materialize_spy(df):
        materialized_df = materialize(df)
        sizes.append(get_checkpoint_bytes())
        return materialized_df

    get_shared_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    sizes = []
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    monkeypatch.setattr(checkpoints, "materialize", materialize_spy)
    rows = [(n, make_unique_words(f"d{n}x", 10_000)) for n in range(20)]
    assert get_removed_word_positions(
        spark, [*rows, (20, make_unique_words("d0x", 60))]
    )[20] == set(range(60))
    single_copy_bytes = sizes[0]
    assert (
        max(sizes) < 2.5 * single_copy_bytes
        and get_checkpoint_bytes() < 0.5 * single_copy_bytes
    )


def test_million_repeated_seeds_produce_bounded_segment_partitions():
    codes = np.random.default_rng(0).integers(2**16, size=10**6).astype(CODE_DTYPE)
    block = Block(
        np.array([0, len(codes)]), codes, np.zeros(len(codes), bool), SpanConfig(50)
    )
    tracemalloc.start()
    partitions, sizes = zip(
        *block.marks(block.starts, np.full(len(block.starts), HAS_EARLIER)).in_parts()
    )
    centres, _, _ = Marks(
        np.frombuffer(partitions[1], FINGERPRINT_DTYPE), block.spans
    ).stretches()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(centres) == sizes[1]
        and max(sizes) < 1.1 * SEGMENTS_PER_PARTITION
        and sum(sizes) > 200 * len(codes)
    )
    assert peak_bytes < 150 * len(codes)


@given(
    st.lists(
        st.tuples(*(st.integers(0, max_value) for max_value in (5, 3, 1, 1))),
        min_size=1,
    ),
    st.integers(1, 3),
)
def test_single_pass_and_partitioned_entry_merges_match(rows, docs_per_partition):
    doc_ids, keys, flags, tags = np.array(
        sorted(rows, key=lambda row: row[0]), np.uint8
    ).T
    entries, expected = Entries(keys, flags, tags), []
    for key in np.unique(keys):
        key_doc_ids, key_flags, key_tags = (
            column[keys == key] for column in (doc_ids, flags, tags)
        )
        is_later = key_doc_ids > key_doc_ids[0]
        conditions = (
            key_flags.any(),
            len(set(key_tags)) > 1,
            is_later.any(),
            key_flags[is_later].any(),
        )
        expected.append(
            (
                key,
                sum(
                    itertools.compress(
                        (SOUGHT, VARIED, SHARED, HAS_EARLIER), conditions
                    )
                ),
                key_tags[0],
            )
        )
    partition_masks = (
        doc_ids // docs_per_partition == partition_id
        for partition_id in np.unique(doc_ids // docs_per_partition)
    )
    partitions = [
        entries.take(mask).merged(doc_ids[mask])[0] for mask in partition_masks
    ]
    partition_ids = np.repeat(
        np.arange(len(partitions)), [len(partition.keys) for partition in partitions]
    )
    for merged, _ in (
        entries.merged(doc_ids),
        Entries(*map(np.concatenate, zip(*partitions))).merged(partition_ids),
    ):
        assert list(zip(*merged)) == expected


def screened(
    text: list[int], source: list[int], anchors: list[tuple[int, int]]
) -> np.ndarray:
    span_config = SpanConfig(50)
    padded = (
        np.pad(words, span_config.reach, constant_values=pad_value)
        for words, pad_value in ((text, -1), (source, -2))
    )
    windows = (
        words[np.add.outer(positions, np.arange(2 * span_config.reach + 5))]
        for words, positions in zip(padded, zip(*anchors))
    )
    return may_extend(*windows, span_config.drift, span_config.min_words)


def test_prefilter_accepts_every_seed_in_a_matching_passage():
    rng, n_seeds = random.Random(0), 0
    for _ in range(400):
        source = list(range(rng.randrange(50, 220)))
        text = source.copy()
        for edit in range(rng.randrange(1, len(source) // 6)):
            pos, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choices(
                [0, 1, 2, 6, 12], [10, 25, 3, 1, 1], k=2
            )
            text[pos : pos + n_deleted] = range(
                1000 + 20 * edit, 1000 + 20 * edit + n_inserted
            )
        anchors = find_exact_match_anchors(text, source)
        matches = [
            match
            for chain in chain_anchors(anchors)
            for match in align(text, source, chain, 50)
        ]
        if matched_anchors := [
            anchor
            for anchor in anchors
            if any(match.start <= anchor[0] <= match.end - 5 for match in matches)
        ]:
            n_seeds += len(matched_anchors)
            assert screened(text, source, matched_anchors).all()
    assert n_seeds > 2000


def test_prefilter_rejects_short_matches_and_templated_text():
    source = list(range(63))
    for text in (source[:49], [*source[:25], *range(100, 113), *source[38:]]):
        assert not screened(text, source, find_exact_match_anchors(text, source)).any()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).count() == 0


@given(
    st.dictionaries(st.integers(0, 400), st.integers(0, 400), min_size=1, max_size=8)
)
def test_first_chain_is_highest_scoring_subsequence(source_positions):
    def score_chain(chain) -> float:
        if any(left[1] >= right[1] for left, right in itertools.pairwise(chain)):
            return float("-inf")
        return 150 * len(chain) - (sum(chain[-1]) - sum(chain[0]))

    anchors = sorted(source_positions.items())
    chains = list(chain_anchors(anchors))
    subsequences = (
        chain
        for size in range(len(anchors))
        for chain in itertools.combinations(anchors, size + 1)
    )
    assert score_chain(chains[0]) == max(map(score_chain, subsequences))
    assert sorted(itertools.chain(*chains)) == anchors


@pytest.mark.parametrize("seed", range(8))
def test_alignment_edit_count_is_at_least_edit_distance(seed):
    source = make_unique_words("w", 200).split()
    text = apply_random_edits(" ".join(source), seed, 3 * seed).split()
    anchors = [
        (pos, source.index(word)) for pos, word in enumerate(text) if word in source
    ][::15]
    alignments = align(text, source, anchors, 50)
    assert alignments
    for start, end, source_start, source_end, edits in alignments:
        assert (
            edit_distance(text[start:end], source[source_start:source_end])
            <= edits
            <= (end - start) / 5
        )
