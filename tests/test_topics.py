import json
import math
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tamiz.models import topic_quality
from tamiz.models.store import ModelStore
from tamiz.models.topics import TopicModel
from tamiz.plans import topics
from tamiz.plans.inputs import Inputs
from tests import awkward_data, brute_force
from tests.awkward_data import STOP_WORDS
from tests.comparing import run_reference_sql, collect_rows

TOPIC_LABELS = {
    -1: "no determinable (texto insuficiente)",
    0: "Envío",
    1: "Tallas y 'telas'",
}
TOPIC_LABELS |= {topic: f"Tema {topic}" for topic in (2, 3, 4)}


@pytest.fixture(scope="module")
def model(spark, awkward_dir) -> TopicModel:
    return Inputs(spark, awkward_dir).topic_model()


@pytest.fixture(scope="module")
def train(awkward_dir) -> list[dict]:
    return [
        row
        for row in collect_rows(run_reference_sql("prepared", awkward_dir))
        if row["split"] == "train"
    ]


@pytest.fixture
def three_themes_dir(data_with) -> str:
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(awkward_data.TOPIC_KEYWORDS[i % 3], 12)) for i in range(600)
    ]
    return data_with(
        reviews_raw=[
            (i, text, 2, "train" if i % 5 else "validation", None, None)
            for i, text in enumerate(texts)
        ]
    )


def test_fit_recovers_synthetic_topics(spark, three_themes_dir):
    fitted_model = TopicModel.fit(Inputs(spark, three_themes_dir).train, [], n_topics=3)
    assert sorted(map(sorted, fitted_model.leading_terms(4))) == sorted(
        map(sorted, awkward_data.TOPIC_KEYWORDS)
    )


def test_true_topic_count_is_selected(spark, three_themes_dir):
    rows = topics.topic_count_choice(
        spark, three_themes_dir, topic_counts=(1, 2, 3, 12)
    ).collect()
    assert [row.n_topics for row in rows if row.is_best] == [3]
    assert rows[2].mean_coherence > rows[0].mean_coherence
    assert rows[2].distinct_term_share == 1 > rows[3].distinct_term_share


def test_no_topic_count_is_selected_without_validation_data(spark, data_with):
    train_only_dir = data_with(
        reviews_raw=[row for row in awkward_data.reviews() if row[3] == "train"]
    )
    rows = topics.topic_count_choice(spark, train_only_dir).collect()
    assert [(row.perplexity, row.is_best) for row in rows] == [(None, False)] * 3


def test_top_terms_are_ranked_and_saved(spark, awkward_dir, out):
    rows = sorted(topics.train_topic_model(spark, awkward_dir, out).collect())
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(5) for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row.topic_id, -row.weight, row.term))
    saved_terms = json.loads(
        next(Path(out).glob("topics/*/topic_terms.json")).read_text("utf-8")
    )
    assert sum(saved_terms.values(), []) == [row.term for row in rows]


def test_fit_ignores_row_order_and_held_out_reviews(spark, model, data_with):
    train_only_dir = data_with(
        reviews_raw=[
            row for row in reversed(awkward_data.reviews()) if row[3] == "train"
        ]
    )
    np.testing.assert_allclose(
        Inputs(spark, train_only_dir).topic_model().pseudo_counts,
        model.pseudo_counts,
        rtol=1e-6,
    )


def test_topic_assignment(spark, awkward_dir, model):
    texts_by_id = {
        row["submission_id"]: row["text"]
        for row in brute_force.table(awkward_dir, "submissions")
    }
    rows = topics.topic_assignment(spark, awkward_dir).collect()
    assert sorted(row.submission_id for row in rows) == sorted(texts_by_id)
    distributions_by_text = defaultdict(set)
    for row in rows:
        term_counts = brute_force.count_topic_terms(
            texts_by_id[row.submission_id], STOP_WORDS
        )
        distributions_by_text[texts_by_id[row.submission_id]].add(
            tuple(row.topic_probs)
        )
        assert row.known_terms == sum(
            term_counts[term] for term in model.vocabulary.terms
        )
        assert row.tema_nombre == TOPIC_LABELS[row.tema_id]
        if not term_counts:
            assert (row.tema_id, row.topic_probs) == (-1, [])
        elif not row.known_terms:
            assert (row.tema_id, row.topic_probs) == (0, [0.2] * 5)
        else:
            assert (row.tema_id, sum(row.topic_probs)) == (
                np.argmax(row.topic_probs),
                pytest.approx(1),
            )
    assert all(
        len(distributions) == 1 for distributions in distributions_by_text.values()
    )


def test_topic_names_edited_in_the_saved_file_take_effect(spark, model, out):
    store = ModelStore(spark, out)
    Path(out, store.save(model).version, "topic_names.json").write_text(
        '{"topic_0": "Reparto rápido"}', "utf-8"
    )
    oov_df = spark.createDataFrame([("palabras inéditas",)], "text_raw STRING")
    assert (
        store.latest(TopicModel, TopicModel.name)
        .model.assign(oov_df)
        .first()
        .tema_nombre
        == "Reparto rápido"
    )


def test_example_reviews_are_top_distinct_texts_by_topic_probability(
    spark, awkward_dir, model
):
    scored_rows = model.mix(Inputs(spark, awkward_dir).train).collect()
    rows_by_text = {
        row.text_raw: row
        for row in sorted(scored_rows, key=lambda row: -row.review_id)
        if row.known_terms
    }
    expected = [
        (
            topic,
            rank,
            row.review_id,
            row.topic_probs[topic],
            row.text_raw,
            row.known_terms,
        )
        for topic in range(5)
        for rank, row in enumerate(
            sorted(
                rows_by_text.values(),
                key=lambda row: (-row.topic_probs[topic], row.review_id),
            )[:10],
            1,
        )
    ]
    assert (
        sorted(map(tuple, topics.topic_example_reviews(spark, awkward_dir).collect()))
        == expected
    )


def test_coherence(spark, awkward_dir, train):
    reviews = [
        brute_force.count_topic_terms(row["text_raw"], STOP_WORDS) for row in train
    ]

    def doc_fraction(*terms: str) -> float:
        return sum(all(term in review for term in terms) for review in reviews) / len(
            reviews
        )

    def npmi(a: str, b: str) -> float:
        return (
            math.log(doc_fraction(a, b) / doc_fraction(a) / doc_fraction(b))
            / -math.log(doc_fraction(a, b))
            if doc_fraction(a, b)
            else -1
        )

    rows = topics.topic_coherence(spark, awkward_dir).collect()
    assert [row.topic_id for row in rows] == list(range(5))
    assert {(len(row.terms), row.n_reviews) for row in rows} == {(10, len(train))}
    for row in rows:
        vectors = np.array([[npmi(a, b) for b in row.terms] for a in row.terms])
        cosines = [
            vector @ sum(vectors) / math.hypot(*vector) / math.hypot(*sum(vectors))
            for vector in vectors
        ]
        assert row.coherence == pytest.approx(np.mean(cosines))


def test_topic_names_are_transferred_when_refit_permutes_topic_ids(model):
    old_model = model.named({f"topic_{topic}": f"nombre {topic}" for topic in range(4)})
    permuted_counts = model.pseudo_counts[[3, 0, 4, 1, 2]]
    permuted_counts[4] = permuted_counts[4][::-1]
    matches = topic_quality.transfer_topic_names(
        old_model, replace(model, pseudo_counts=permuted_counts)
    )
    assert [row.old_topic_id for row in matches] == [3, 0, 4, 1, 2]
    assert [row.needs_review for row in matches] == [False, False, True, False, True]
    assert [row.topic_name for row in matches if not row.needs_review] == [
        "nombre 3",
        "nombre 0",
        "nombre 1",
    ]


def test_refit_on_deliveries_with_same_topics_preserves_assigned_names(
    spark, corpus_dir, out
):
    assigned_names = {
        row["topic_key"]: row["topic_name"]
        for row in brute_force.table(corpus_dir, "topic_names")
    }
    rows = topics.topic_names_after_refit(spark, corpus_dir, out).collect()
    saved_names = (
        ModelStore(spark, out).latest(TopicModel, TopicModel.name).model.topic_names
    )
    assert [row.old_topic_id for row in rows] == list(range(5))
    for row in rows:
        name = assigned_names.get(f"topic_{row.topic_id}")
        assert row.needs_review == (name is None)
        assert (
            row.topic_name
            == saved_names[f"topic_{row.topic_id}"]
            == (name or "Revisar tras inspección")
        )


def test_refit_on_different_topics_flags_all_names_for_review(spark, model, small_dir):
    old_model = model.named({f"topic_{topic}": f"nombre {topic}" for topic in range(5)})
    assert all(
        row.needs_review
        for row in topic_quality.transfer_topic_names(
            old_model, old_model.refit(Inputs(spark, small_dir).train)
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        topics.train_topic_model,
        topics.topic_example_reviews,
        topics.topic_coherence,
        topics.topic_count_choice,
        topics.topic_names_after_refit,
    ],
)
def test_empty_vocabulary_yields_no_topics(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_fallback_topics_are_assigned_when_vocabulary_is_empty(spark, data_with):
    assert {
        row.tema_id
        for row in topics.topic_assignment(spark, data_with(reviews_raw=[])).collect()
    } == {-1, 0}
