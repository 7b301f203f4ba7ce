import itertools
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tamiz.cluster import create_small_dataframe
from tamiz.functions import classes, text
from tamiz.operators.terms import term_frequencies
from tamiz.sources.tables import Tables
from tests import brute_force

# Synthetic fragments that cover edge cases in text cleaning and tokenization.
FRAGMENTS = [
    *"<>/_'¿!²2ñÑİΣa-\\$",
    *text.WHITE_SPACE,
    "\u200b",
    "\u0301",
    "\u180e",
    "𝐀",
    "😀",
    "\0",
]
FRAGMENTS += [*text.NEGATIONS, "NO", "JAMÁS", "<br>", "caja", "CON", " ", " ", " "]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
    min_size=150,
    max_size=150,
)


def evaluate_expressions(spark, texts, *expressions) -> list[tuple]:
    return [
        tuple(row)
        for row in create_small_dataframe(spark, zip(texts), "text STRING")
        .select(*expressions)
        .collect()
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_text_functions_match_python_reference(spark, texts):
    cases = [
        (text.clean("text"), brute_force.clean),
        (text.clean(text.clean("text")), brute_force.clean),
        (
            text.word_count(text.clean("text")),
            lambda value: len(brute_force.clean(value).split()),
        ),
        (text.is_blank("text"), lambda value: not value.strip()),
        (text.classic_text("text"), brute_force.classic),
        (
            text.tokenize_classic("text"),
            lambda value: [
                word for word in brute_force.classic(value).split() if word[1:]
            ],
        ),
        (
            text.tokenize_for_topics("text", ["con", "sin"]),
            lambda value: brute_force.extract_topic_words(value, ["con", "sin"]),
        ),
        (text.normalise_neural_text("text"), lambda value: value.lower().strip()),
        (text.neural_tokens("text"), brute_force.tokens),
    ]
    expected = [
        tuple(reference_fn(value) for _, reference_fn in cases) for value in texts
    ]
    assert (
        evaluate_expressions(spark, texts, *(expression for expression, _ in cases))
        == expected
    )


@pytest.mark.parametrize(
    ("typed", "classic"),
    [
        (
            "No funciona, NUNCA llegó; ni no no sin",
            "_no funciona _nunca llegó _ni _no _no _sin",
        ),
        ("ñno jamás. ano2 no2 2no", "ñno _jamás ano no no"),
        ("<br>No</br > x<y z>no", "br _no br x y z _no"),
        ("İNO NADA² nada² _no no_", "i _no nada nada _no no_"),
        ("𝐀no 😀no", "no _no"),
        ("  ", ""),
        (None, None),
    ],
)
def test_negations_are_marked_only_as_whole_words(spark, typed, classic):
    assert evaluate_expressions(spark, [typed], text.classic_text("text")) == [
        (classic,)
    ]


def test_bigrams_are_built_after_single_letters_are_dropped(spark):
    texts_df = create_small_dataframe(
        spark, zip(["bien y barato", "mal", "", None]), "text STRING"
    )
    rows = (
        texts_df.select(text.tokenize_classic("text").alias("words"))
        .select(text.build_unigrams_and_bigrams("words"))
        .collect()
    )
    assert [row[0] for row in rows] == [
        ["bien", "barato", "bien barato"],
        ["mal"],
        [],
        [],
    ]


def test_large_texts_are_processed_in_linear_time_without_truncation(spark):
    unique_words_expr = "transform(sequence(1, 100000), n -> translate(string(n + 10), '0123456789', 'abcdefghij'))"
    texts_expr = f"array('>' || repeat('<', 1000000), repeat(' ', 1000000) || 'fin', array_join({unique_words_expr}, ' '))"
    large_texts_df = spark.range(3).selectExpr(f"{texts_expr}[id] AS text")
    start_time = time.monotonic()
    words_df = large_texts_df.select(
        text.tokenize_classic(text.clean("text")).alias("words")
    )
    assert term_frequencies(words_df).agg(F.sum("tf")).first()[0] == 1 + 199_999
    assert (
        large_texts_df.agg(F.sum(F.size(text.neural_tokens("text")))).first()[0]
        == 1 + 100_000
    )
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("lowest", [0, 1])
def test_both_rating_scales_map_to_the_same_classes(spark, lowest):
    class_name = classes.class_name(classes.rating_to_class_id("id", lowest))
    result_df = spark.range(lowest - 1, lowest + 6).select(
        class_name, classes.class_name_to_id(class_name)
    )
    negative = ("NEGATIVO", 0)
    neutral = ("NEUTRO", 1)
    positive = ("POSITIVO", 2)
    unknown = (None, None)
    assert list(map(tuple, result_df.collect())) == [
        unknown,
        negative,
        negative,
        neutral,
        positive,
        positive,
        unknown,
    ]


def test_argmax_ties_pick_lowest_class_and_confidence_threshold_is_strict(spark):
    df = create_small_dataframe(
        spark,
        zip([[0.2, 0.4, 0.4], [0.59996, 0.4, 0.00004], [0.1, 0.3, 0.6]]),
        "p ARRAY<DOUBLE>",
    )
    result_df = df.select(
        classes.argmax("p"),
        classes.is_low_confidence("p"),
        classes.to_probability_map("p")["NEGATIVO"],
    )
    assert list(map(tuple, result_df.collect())) == [
        (1, True, 0.2),
        (0, True, 0.6),
        (2, False, 0.1),
    ]


def test_large_stop_word_list_is_applied(spark, data_with):
    words = [
        "".join(letters) for letters in itertools.product("abcdefghijklmnop", repeat=4)
    ][:60_000]
    stop_words = Tables(
        spark, data_with(stop_words=[(word,) for word in [*words, "it's"]])
    ).stop_words()
    tokens_expr = text.tokenize_for_topics(
        F.lit(f"{words[0]} rueda {words[-1]}"), stop_words
    )
    assert spark.range(1).select(tokens_expr).first()[0] == ["rueda"]
