import random

import pytest

from tamiz.llm.licenses import NOTICES, LicenseNotice, find_notices
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    extract_alphanumeric_words,
    edit_distance,
    generate_prose,
    table,
    to_sorted_tuples,
)


def add_typos(phrase: str, rng: random.Random) -> str:
    """Create a synthetic corrupted notice by applying up to four random character edits."""
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(phrase))
        phrase = (
            phrase[:pos]
            + rng.choice(["", "x", "é", " ", phrase[pos] + "q"])
            + phrase[pos + 1 :]
        )
    return phrase


def min_edit_distance(text: str, notice: LicenseNotice) -> int | None:
    words = extract_alphanumeric_words(text)
    ngrams = (
        " ".join(words[start:end])
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
    )
    candidates = [
        ngram
        for ngram in ngrams
        if abs(len(ngram) - len(notice.phrase)) <= notice.max_edits
    ]
    min_distance = min(
        (edit_distance(ngram, notice.phrase) for ngram in candidates), default=None
    )
    return (
        min_distance
        if min_distance is not None and min_distance <= notice.max_edits
        else None
    )


def test_seed_based_search_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_prose(n, n % 3)} {add_typos(rng.choice(NOTICES).phrase, rng)} {generate_prose(n, n % 2)}",
        )
        for n in range(300)
    ]
    expected = {
        (doc_id, notice.phrase, min_edit_distance(text, notice))
        for doc_id, text in rows
        for notice in NOTICES
    }
    notices_df = find_notices(table(spark, rows)).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert to_sorted_tuples(
        notices_df, "doc_id", "phrase", "edits"
    ) == to_sorted_tuples(match for match in expected if match[2] is not None)


def test_span_offsets_refer_to_original_text(spark):
    text = "Ñandú 漢: see the GNU  General\nPublik Licence; (CC-BY) cc by, but not: submit licenses, acc bye."
    (row,) = find_notices(table(spark, [(1, text)])).collect()
    assert [
        (n.label, n.edits, n.first_word, text[n.char_start : n.char_end])
        for n in row.notices
    ] == [
        ("gpl", 2, 4, "GNU  General\nPublik Licence"),
        ("cc-by", 0, 8, "CC-BY"),
        ("cc-by", 0, 10, "cc by"),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_have_word_counts_and_no_notices(spark, rows):
    expected = to_sorted_tuples(
        (doc_id, len(extract_alphanumeric_words(text)), []) for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(
            find_notices(table(spark, rows)), "doc_id", "n_words", "notices"
        )
        == expected
    )


def test_rejects_unnormalized_phrase():
    with pytest.raises(ValueError, match="lower-case words"):
        LicenseNotice("cc-by", "CC-BY")
