import hashlib
import re

import numpy as np
import pytest

from tamiz.llm.fill_in_middle import (
    FimConfig,
    SentinelTokens,
    apply_fim,
    invert_fim,
    find_unit_boundaries,
)
from tamiz.llm.kernels.roaring import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    RoaringSet,
    RunContainer,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, table, to_sorted_tuples

UNIT_PATTERNS = {
    "character": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
TEXTS = [
    "a<M>b",
    "<P",
    "S><",
    "<<SS>>M><",
    "\n\n",
    "漢字\U0001f9ff " * 30_000,
    f"{'plain ' * 20_000}{'é' * 70_000}\n",
]
ROWS = [
    *enumerate(TEXTS * 8),
    *((100 + n, generate_prose(n, n).replace(". ", ".\n")) for n in range(60)),
    *EDGE_CASE_ROWS,
]


def reference_infill(doc_id: int | None, text: str, config: FimConfig) -> tuple:
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = dict(
        zip(
            "psm", zip(config.sentinels, (units[:start], units[end:], units[start:end]))
        )
    )
    mode = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        mode,
        start,
        end - start,
        "".join(parts[p][0] + "".join(parts[p][1]) for p in mode),
        text,
    )


@pytest.mark.parametrize(
    "infilling",
    [
        FimConfig(),
        FimConfig("word", 60, 50, seed=7),
        FimConfig("line", sentinels=SentinelTokens("«a»", "«z»", "«…»")),
    ],
    ids=UNIT_PATTERNS,
)
def test_fim_matches_reference_and_round_trips(spark, infilling):
    result_df = apply_fim(table(spark, ROWS), infilling)
    actual = to_sorted_tuples(
        result_df, *result_df.columns, invert_fim(sentinels=infilling.sentinels)
    )
    assert actual == to_sorted_tuples(
        reference_infill(doc_id, text or "", infilling) for doc_id, text in ROWS
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_empty_input_returns_no_rows(spark):
    assert apply_fim(table(spark, [])).count() == 0


def test_select_returns_every_member_for_all_container_types():
    rng = np.random.default_rng(0)
    chunk_masks = [
        rng.random(CONTAINER_SPAN) < density for density in (0.01, 0, 0.5, 0.99, 1)
    ]
    is_member = np.concatenate([*chunk_masks, [False, True]])
    roaring_set = RoaringSet(is_member)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        ArrayContainer,
    ]
    assert list(map(type, roaring_set.containers)) == expected_types
    assert (
        list(map(roaring_set.select, range(len(roaring_set))))
        == np.flatnonzero(is_member).tolist()
    )
    with pytest.raises(IndexError):
        roaring_set.select(len(roaring_set))


@pytest.mark.parametrize(
    ("text", "unit", "kind"),
    [
        ("ascii " * 999, "character", RunContainer),
        ("漢" * 9000, "character", BitmapContainer),
        ("a\nb ", "line", ArrayContainer),
    ],
    ids=["ascii", "dense", "lines"],
)
def test_unit_boundaries_use_expected_container_type(text, unit, kind):
    assert list(map(type, find_unit_boundaries(text.encode(), unit).containers)) == [
        kind
    ]


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("|p|", "|s|", "|m|"), ("", "<S>", "<M>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="forge"):
        FimConfig(sentinels=SentinelTokens(*sentinels))
