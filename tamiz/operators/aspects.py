"""Aspect-based sentiment analysis using the clauses that mention each aspect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import text
from tamiz.functions.classes import build_class_array, argmax, class_column_names

# Keywords that identify each aspect in a clause.
ASPECT_CUES = {
    "precio": ("precio", "caro", "barato", "dinero", "euros"),
    "envío": ("envío", "envio", "entrega", "paquete", "pedido", "llegó"),
    "calidad": ("calidad", "material", "acabado", "funciona"),
}

_SENTENCE_END_PATTERN = "[.!?;]"
_CONTRAST_PATTERN = "(?<![^ ])(?:pero|aunque)(?![^ ])"


def extract_aspect_clauses(
    reviews: DataFrame, key_col: str, cues: Mapping[str, Sequence[str]] = ASPECT_CUES
) -> DataFrame:
    """Return the key, `clause_no`, `aspects` and `words` for each clause of `text` that mentions an aspect.

    Clauses are split at sentence boundaries and at the contrastive conjunctions "pero" and "aunque".
    """
    sentences = F.split(text.clean("text"), _SENTENCE_END_PATTERN)
    clauses = F.flatten(
        F.transform(
            sentences,
            lambda sentence: F.split(text.classic_text(sentence), _CONTRAST_PATTERN),
        )
    )
    words = F.split("clause", " ")
    aspect_matches = (
        F.when(F.arrays_overlap(words, F.lit(list(keywords))), aspect)
        for aspect, keywords in cues.items()
    )
    clauses_df = reviews.select(
        key_col, F.posexplode(clauses).alias("clause_no", "clause")
    ).select(
        key_col,
        "clause_no",
        F.array_compact(F.array(*aspect_matches)).alias("aspects"),
        F.filter(words, lambda word: F.length(word) > 1).alias("words"),
    )
    return clauses_df.filter(F.size("aspects") > 0)


def aggregate_by_aspect(scored_clauses: DataFrame, key_col: str) -> DataFrame:
    """Average clause `probabilities` per review and aspect, and predict the most probable class."""
    mentions = scored_clauses.select(
        key_col, F.explode("aspects").alias("aspect"), "probabilities"
    )
    means = mentions.groupBy(key_col, "aspect").agg(
        F.count("*").cast("int").alias("n_clauses"),
        build_class_array(lambda c: f"avg(probabilities[{c}])").alias("means"),
    )
    probability_cols = (
        F.col("means")[c].alias(name) for c, name in enumerate(class_column_names("p"))
    )
    return means.select(
        key_col,
        "aspect",
        "n_clauses",
        argmax("means").alias("predicted_id"),
        *probability_cols,
    )
