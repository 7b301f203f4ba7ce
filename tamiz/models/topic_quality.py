"""Helpers for evaluating and naming topics: example reviews, coherence, perplexity and name transfer after a refit."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import run_concurrently
from tamiz.functions.text import build_unigrams_and_bigrams
from tamiz.kernels.lda import (
    iter_bow_chunks,
    completion_log_likelihood,
    exp_dirichlet_expectation,
)
from tamiz.models.topics import (
    MIXTURE_STEPS,
    PROVISIONAL_NAME,
    TopicModel,
    with_topic_words,
)
from tamiz.operators.ranking import top_per_group
from tamiz.operators.shards import busy_shard_count, shards_of
from tamiz.sources.tables import topic_key


def find_representative_reviews(
    model: TopicModel, train_df: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` distinct texts for each topic, ranked by topic share."""
    distinct_texts = train_df.groupBy("text_raw").agg(
        F.min("review_id").alias("review_id")
    )
    mixtures = (
        model.mix(distinct_texts)
        .filter("known_terms > 0")
        .withColumnRenamed("known_terms", "n_terms")
    )
    shares = mixtures.selectExpr(
        "* EXCEPT (topic_probs)", "posexplode(topic_probs) AS (topic_id, topic_share)"
    )
    ranked_df = top_per_group(
        shares, "topic_id", [F.desc("topic_share"), "review_id"], k, "example_rank"
    )
    return ranked_df.select(
        "topic_id", "example_rank", "review_id", "topic_share", "text_raw", "n_terms"
    )


def compute_coherences(
    term_lists: Sequence[list[str]], reviews: DataFrame
) -> list[float]:
    """Compute Cv coherence (Röder et al., 2015) for each term list, using each review's `words` as a window.

    Reviews are counted by the subset of each list they contain. Ten terms have 1,024 subsets
    regardless of corpus size, and all co-occurrence frequencies can be derived from those counts.
    """
    if not term_lists:
        return []
    all_terms = F.lit(sorted({term for terms in term_lists for term in terms}))
    subsets = F.array(
        *(F.array_intersect(F.lit(terms), "present") for terms in term_lists)
    )
    subset_counts = (
        reviews.select(
            F.array_intersect(build_unigrams_and_bigrams("words"), all_terms).alias(
                "present"
            )
        )
        .select(F.posexplode(subsets).alias("position", "subset"))
        .groupBy("position", "subset")
        .agg(F.count("*").alias("n_reviews"))
        .collect()
    )
    scores = []
    for position, terms in enumerate(term_lists):
        rows = [row for row in subset_counts if row.position == position]
        indicators = np.array(
            [[term in row.subset for term in terms] for row in rows], float
        ).reshape(-1, len(terms))
        review_counts = np.array([row.n_reviews for row in rows])
        scores.append(
            _cv_coherence(
                (indicators.T * review_counts)
                @ indicators
                / max(review_counts.sum(), 1)
            )
        )
    return scores


def _cv_coherence(joint_probs: np.ndarray) -> float:
    marginals = joint_probs.diagonal()
    is_valid = (joint_probs > 0) & (joint_probs < 1)
    npmi = np.where(joint_probs > 0, 1.0, -1.0)
    npmi[is_valid] = np.log(
        joint_probs[is_valid] / np.outer(marginals, marginals)[is_valid]
    ) / -np.log(joint_probs[is_valid])
    np.fill_diagonal(npmi, 1)
    topic_vector = npmi.sum(axis=0)
    if not topic_vector.any():
        return 0.0
    return float(
        np.mean(npmi @ topic_vector / np.linalg.norm(npmi, axis=1))
        / np.linalg.norm(topic_vector)
    )


def compute_perplexities(
    models: Sequence[TopicModel], held_out_df: DataFrame
) -> list[float | None]:
    """Compute each model's perplexity by document completion (Wallach et al., 2009); lower is better.

    A review's topic mixture is inferred from half the vocabulary and evaluated on the other half, so
    models with more topics cannot benefit from overfitting the scored terms. The models must share a
    vocabulary. A perplexity is None if no review has a term to score.
    """
    model_params = [
        (exp_dirichlet_expectation(model.pseudo_counts), model.term_weights)
        for model in models
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((len(model_params), 2))
        for batch in batches:
            for chunk in iter_bow_chunks(batch["term_ids"], batch["counts"]):
                totals += [
                    completion_log_likelihood(*params, chunk, MIXTURE_STEPS)
                    for params in model_params
                ]
        return totals.ravel()

    bow_df = models[0].vocabulary.bags(
        with_topic_words(held_out_df, models[0].stop_words)
    )
    with shards_of(
        bow_df, busy_shard_count(bow_df.sparkSession, held_out_df.count())
    ) as shards:
        totals = shards.sum(score_batches).reshape(-1, 2)
    return [
        float(np.exp(-log_likelihood / n_terms)) if n_terms else None
        for n_terms, log_likelihood in totals
    ]


class TopicCountReport(NamedTuple):
    """Held-out evaluation metrics for a model with a given number of topics."""

    n_topics: int
    perplexity: float | None
    mean_coherence: float
    distinct_term_share: float
    is_best: bool


def compare_topic_counts(
    models: Sequence[TopicModel], held_out_df: DataFrame
) -> list[TopicCountReport]:
    """Evaluate the models from one `fit_many` call. Return an empty list if the vocabulary is empty."""
    if not models[0].vocabulary.terms:
        return []
    top_terms = [model.leading_terms() for model in models]
    term_lists = [terms for model_terms in top_terms for terms in model_terms]
    perplexities, coherences = run_concurrently(
        held_out_df.sparkSession,
        lambda: compute_perplexities(models, held_out_df),
        lambda: compute_coherences(
            term_lists, with_topic_words(held_out_df, models[0].stop_words)
        ),
    )
    coherences = np.split(coherences, np.cumsum([model.n_topics for model in models]))
    best_index = None if None in perplexities else perplexities.index(min(perplexities))
    return [
        TopicCountReport(
            n_topics=model.n_topics,
            perplexity=perplexities[i],
            mean_coherence=float(coherences[i].mean()),
            distinct_term_share=len(set().union(*top_terms[i]))
            / sum(map(len, top_terms[i])),
            is_best=i == best_index,
        )
        for i, model in enumerate(models)
    ]


class TopicNameMatch(NamedTuple):
    """A refitted topic, its match in the old model, and its proposed name."""

    topic_id: int
    old_topic_id: int | None
    similarity: float
    topic_name: str
    needs_review: bool
    terms: list[str]


def transfer_topic_names(
    old: TopicModel, new: TopicModel, min_similarity: float = 0.7
) -> list[TopicNameMatch]:
    """Greedily match new topics to old ones, transferring a name only if the match reaches `min_similarity`.

    Similarity is the overlapping probability mass of two topics' term distributions, from 0 to 1.
    """
    if not new.vocabulary.terms:
        return []
    new_ids, old_ids = new.vocabulary.shared_ids(old.vocabulary)
    similarity = np.minimum(
        new.term_weights[:, None, new_ids], old.term_weights[None, :, old_ids]
    ).sum(axis=2)
    new_to_old: dict[int, int] = {}
    for topic, old_topic in sorted(
        np.ndindex(similarity.shape), key=lambda pair: -similarity[pair]
    ):
        if topic not in new_to_old and old_topic not in new_to_old.values():
            new_to_old[topic] = old_topic

    matches = []
    for topic, terms in enumerate(new.leading_terms()):
        matched_topic = new_to_old.get(topic)
        score = (
            0.0 if matched_topic is None else float(similarity[topic, matched_topic])
        )
        name = (
            score >= min_similarity and old.topic_names.get(topic_key(matched_topic))
        ) or PROVISIONAL_NAME
        matches.append(
            TopicNameMatch(
                topic, matched_topic, score, name, name == PROVISIONAL_NAME, terms
            )
        )
    return matches
