"""Topic modeling jobs: fit models on reviews and support manual evaluation and naming of the topics."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.cluster import create_small_dataframe, run_concurrently
from tamiz.models import topic_quality
from tamiz.models.topics import TopicModel, with_topic_words
from tamiz.plans.inputs import Inputs, model_store
from tamiz.settings import TOPICS
from tamiz.sources.tables import topic_key

_TOPIC_COUNT_SCHEMA = "n_topics INT, perplexity DOUBLE, mean_coherence DOUBLE, distinct_term_share DOUBLE, is_best BOOLEAN"
_TOPIC_NAME_MATCH_SCHEMA = "topic_id INT, old_topic_id INT, similarity DOUBLE, topic_name STRING, needs_review BOOLEAN, terms ARRAY<STRING>"


def train_topic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the topic model, and return each topic's top terms for manual naming.

    `weight` is the term's probability within its topic. The saved `topic_names.json` holds provisional names.
    """
    model = (
        model_store(spark, output_dir).save(Inputs(spark, data_dir).topic_model()).model
    )
    return (
        model.table(spark)
        .filter(f"term_rank <= {TOPICS.leading_terms}")
        .drop("occurrences")
    )


def topic_term_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the topic model, and export the probability of every term in every topic."""
    model = (
        model_store(spark, output_dir).save(Inputs(spark, data_dir).topic_model()).model
    )
    return model.table(spark).drop("term_rank")


def topic_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each submission's topic distribution, dominant topic and that topic's name from `topic_names`.

    Uses the latest topic model in `output_dir`, fitting one only if none exists. Texts without
    content words are assigned topic -1.
    """
    inputs = Inputs(spark, data_dir)
    store = model_store(spark, output_dir)
    saved_model = store.load_or_fit(TopicModel, TopicModel.name, inputs.topic_model)
    assigned_df = store.named_topics(saved_model, inputs.tables).assign(
        inputs.submissions(), "text"
    )
    return assigned_df.select(
        "submission_id", "known_terms", "tema_id", "tema_nombre", "topic_probs"
    )


def topic_example_reviews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the most representative training reviews for each topic.

    Useful for naming a topic when its terms alone are ambiguous. Reviews are deduplicated by text.
    """
    inputs = Inputs(spark, data_dir)
    return topic_quality.find_representative_reviews(
        inputs.topic_model(), inputs.train, k
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Cv coherence of each topic's top terms on the training reviews.

    The maximum score is 1. A low score means the terms rarely co-occur in a review, so the topic may not be
    worth naming.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.topic_model()
    top_terms = [terms for terms in model.leading_terms() if terms]
    scores = topic_quality.compute_coherences(
        top_terms, with_topic_words(inputs.train, model.stop_words)
    )
    rows = [
        (topic_id, top_terms[topic_id], score, model.vocabulary.n_reviews)
        for topic_id, score in enumerate(scores)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "topic_id INT, terms ARRAY<STRING>, coherence DOUBLE, n_reviews BIGINT",
    )


def topic_count_choice(
    spark: SparkSession, data_dir: str, topic_counts: tuple[int, ...] = (3, 5, 8)
) -> DataFrame:
    """Fit one model per topic count and compare the models on the validation set.

    The best model has the lowest perplexity. `mean_coherence` and `distinct_term_share`, the ratio of
    distinct top terms to all top terms, indicate whether additional topics are still informative.
    """
    inputs = Inputs(spark, data_dir)
    models = TopicModel.fit_many(inputs.train, inputs.tables.stop_words(), topic_counts)
    return create_small_dataframe(
        spark,
        topic_quality.compare_topic_counts(models, inputs.validation),
        _TOPIC_COUNT_SCHEMA,
    )


def topic_names_after_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit and save the topic model after merging deliveries, transferring names to the matching new topics.

    The previous model is the latest in `output_dir`, falling back to one fitted on the pre-delivery
    corpus. A topic without a similar, named predecessor gets a provisional name and is flagged `needs_review`.
    Subsequent scoring uses the new topics and their names.
    """
    inputs = Inputs(spark, data_dir)
    store = model_store(spark, output_dir)
    fit_previous = inputs.before_deliveries().topic_model
    previous, merged_inputs = run_concurrently(
        spark,
        lambda: store.load_or_fit(TopicModel, TopicModel.name, fit_previous),
        inputs.after_deliveries,
    )
    new_model = previous.model.refit(merged_inputs.train)
    matches = topic_quality.transfer_topic_names(
        store.named_topics(previous, inputs.tables), new_model
    )
    names = {topic_key(row.topic_id): row.topic_name for row in matches}
    manual_names = inputs.tables.topic_names(new_model.n_topics)
    store.release_topics(
        store.save(
            new_model.named(names),
            lambda _, path: store.publish_names(path, names, manual_names),
        )
    )
    return create_small_dataframe(spark, matches, _TOPIC_NAME_MATCH_SCHEMA)
