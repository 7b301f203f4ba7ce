"""Business reports. Each aggregates first to avoid skew, so a hot product, category or day is reduced
to one row before any join, ranking or window.

`classified` always means submissions with their `probabilities` and `predicted_id`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.cluster import create_small_dataframe
from tamiz.functions.classes import count_by_class
from tamiz.functions.metrics import safe_divide
from tamiz.functions.utc import to_utc_date
from tamiz.operators.corpus import category_or_empty
from tamiz.operators.lookup import Lookup
from tamiz.operators.ranking import top_per_group
from tamiz.operators.terms import distinct_terms


def _sentiment_aggregates() -> list[Column]:
    """Build aggregates over `predicted_id`: total reviews, reviews per class and the negative share."""
    negative_share = F.expr(
        safe_divide("count_if(predicted_id = 0)", "count(predicted_id)")
    ).alias("negative_share")
    return [
        F.count("predicted_id").alias("n_reviews"),
        *count_by_class("predicted_id"),
        negative_share,
    ]


def sentiment_by_product(classified: DataFrame, prepared: DataFrame) -> DataFrame:
    """Aggregate predicted sentiment and star ratings per product, joined with its statistics in the labelled corpus."""
    submission_stats = classified.groupBy("product_id").agg(
        *_sentiment_aggregates(),
        F.avg(F.array_max("probabilities")).alias("mean_confidence"),
        F.expr("avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars"),
    )
    corpus_stats = prepared.groupBy("product_id").agg(
        F.count("*").alias("corpus_reviews"),
        F.expr("avg(int(sentiment_id = 0)) AS corpus_negative_share"),
    )
    return submission_stats.join(corpus_stats, "product_id", "left").fillna(
        0, "corpus_reviews"
    )


def most_negative_per_category(classified: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products per category by number of negative submissions."""
    products = (
        classified.groupBy(category_or_empty(), "product_id")
        .agg(*_sentiment_aggregates())
        .filter("n_negativo > 0")
    )
    order_by = [F.desc("n_negativo"), "n_reviews", "product_id"]
    return top_per_group(
        products, "product_category", order_by, k, "product_rank"
    ).select(
        "product_category",
        "product_rank",
        "product_id",
        "n_reviews",
        "n_negativo",
        "negative_share",
    )


def daily_trend(classified: DataFrame, prior_days: int) -> DataFrame:
    """Aggregate sentiment per category and submission date, with a trailing window of `prior_days` for comparison."""
    daily_stats = classified.groupBy(
        category_or_empty(), to_utc_date("submitted_at").alias("submitted_day")
    ).agg(*_sentiment_aggregates())
    prior_window = (
        Window.partitionBy("product_category")
        .orderBy(F.unix_date("submitted_day"))
        .rangeBetween(-prior_days, -1)
    )
    n_reviews = F.sum("n_reviews").over(prior_window)
    n_negative = F.sum("n_negativo").over(prior_window)
    prior_cols = {
        "prior_reviews": F.coalesce(n_reviews, F.lit(0)),
        "prior_negative_share": n_negative / n_reviews,
    }
    return daily_stats.withColumns(prior_cols)


def sentiment_by_topic(
    classified: DataFrame, assignments: DataFrame, topic_ids: Iterable[int]
) -> DataFrame:
    """Aggregate sentiment per topic, using each submission's `tema_id` in `assignments`. Includes empty topics."""
    joined = classified.join(
        assignments.select("submission_id", "tema_id").hint("merge"), "submission_id"
    )
    all_topics = create_small_dataframe(
        classified.sparkSession, zip(topic_ids), "tema_id INT"
    )
    return (
        joined.unionByName(all_topics, allowMissingColumns=True)
        .groupBy("tema_id")
        .agg(*_sentiment_aggregates())
    )


def complaint_terms(reviews: DataFrame, k: int) -> DataFrame:
    """Return the top `k` terms in `words` per category, by share of negative reviews minus share of other reviews."""
    reviews = reviews.select(
        category_or_empty(), F.expr("sentiment_id = 0 AS negative"), "words"
    )

    def count_by_sentiment(df: DataFrame, suffix: str, *keys: str) -> DataFrame:
        counts = (
            f"count_if(negative) AS negative_{suffix}",
            f"count_if(NOT negative) AS other_{suffix}",
        )
        return df.groupBy("product_category", *keys).agg(*map(F.expr, counts))

    totals = Lookup.of(
        count_by_sentiment(reviews, "total").filter(
            "negative_total > 0 AND other_total > 0"
        ),
        "product_category",
    )
    term_counts = count_by_sentiment(distinct_terms(reviews), "reviews", "term").filter(
        "negative_reviews > 0"
    )
    # All share gaps in a category have the same denominator, so sorting by the numerator gives the exact order.
    numerator = "negative_reviews::DECIMAL(18) * other_total - other_reviews::DECIMAL(18) * negative_total"
    share_gaps = (
        totals.join(term_counts, "inner")
        .withColumn("numerator", F.expr(numerator))
        .filter("numerator > 0")
    )
    return top_per_group(
        share_gaps, "product_category", [F.desc("numerator"), "term"], k, "term_rank"
    ).selectExpr(
        "product_category",
        "term_rank",
        "term",
        "negative_reviews",
        "other_reviews",
        "negative_reviews / negative_total - other_reviews / other_total AS share_gap",
    )
