import random
from collections import Counter

import pytest

from tamiz.llm.quality_rules import Rule, apply_rules
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, table, to_sorted_tuples


def reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_repetitive_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice(["a", "a", "a", "<é>"]) + rng.choice([" ", "\n", "\r\n", " \n\n"])
        for _ in range(seed)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, *((seed, make_repetitive_text(seed)) for seed in range(80))],
        [],
    ],
)
def test_counts_match_reference(spark, rows):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert to_sorted_tuples(
        apply_rules(table(spark, rows)), *columns
    ) == to_sorted_tuples(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )


def test_each_rule_flags_its_violation_and_clean_prose_passes(spark):
    lines = [generate_prose(seed, 6) for seed in range(12)]
    texts = {
        "": generate_prose(1, 200),
        "too_short": "the " + generate_prose(1, 18),
        "odd_word_length": generate_prose(1, 30) + " " + "x" * 400,
        "symbols": generate_prose(1, 60) + " #$%&" * 5,
        "few_stop_words": " ".join(f"word{n}" for n in range(40)),
        "repeated_lines": "\n".join(f"{line}\nOne\nTwo" for line in lines),
        "bullet_list": "\n".join(f" • {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
        "repeated_passages": f"{generate_prose(1, 20)} {generate_prose(2, 20)} {generate_prose(1, 20)}",
    }
    results = (
        apply_rules(table(spark, list(enumerate(texts.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in results] == [
        (name, not name) for name in texts
    ]


def test_bounds_are_inclusive_and_empty_rule_list_keeps_all_rows(spark):
    docs_df = table(spark, [(n, "a " * n) for n in (1, 2, 3, 4)])
    assert to_sorted_tuples(
        apply_rules(docs_df, [Rule("size", "n_words", 2, 3)]).where("kept"), "doc_id"
    ) == [(2,), (3,)]
    assert apply_rules(docs_df, [], stop_words=[]).where("kept").count() == 4


def test_plan_is_projection_without_python_udfs_or_shuffle(spark, small_dir, capsys):
    apply_rules(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "Exchange", "Generate")
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
