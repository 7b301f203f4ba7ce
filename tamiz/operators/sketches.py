"""Approximate statistics in a single scan. Tasks shuffle fixed-size sketches instead of texts or terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.functions import text
from tamiz.functions.reshape import struct_array_sql
from tamiz.settings import CLASS_NAMES, OVERALL_SPLIT

# 2^14 registers give distinct counts with a standard error of 0.8%.
_HLL_BITS = 14
# A quantile sketch of this size has a rank error below 0.2%.
_QUANTILE_SKETCH_SIZE = 2000
# Sketches are first merged in this many groups, so no single task has to merge one from every scan task.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimated_audit(prepared: DataFrame) -> DataFrame:
    """Return the row count and estimates of distinct texts and word-count percentiles, per split and overall."""
    text_stats = prepared.select(
        "split",
        text.hash64("text_raw").alias("digest"),
        text.word_count("text_raw").alias("words"),
    )
    sketches = text_stats.groupBy("split", _merge_group()).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("digest", _HLL_BITS).alias("texts"),
        F.expr(f"kll_sketch_agg_bigint(words, {_QUANTILE_SKETCH_SIZE}) AS lengths"),
        F.max("words").alias("words_max"),
    )
    default_row = prepared.sparkSession.sql(
        f"SELECT '{OVERALL_SPLIT}' AS split, 0L AS n_rows"
    )
    merged = (
        sketches.withColumn(
            "split", F.expr(f"explode(array(split, '{OVERALL_SPLIT}'))")
        )
        .unionByName(default_row, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(texts, true)) AS distinct_texts"),
            F.expr(
                f"kll_merge_agg_bigint(lengths, {_QUANTILE_SKETCH_SIZE}) AS lengths"
            ),
            F.max("words_max").alias("words_max"),
        )
    )
    percentiles = (
        f"if(words_max IS NULL, NULL, int(kll_sketch_get_quantile_bigint(lengths, {p / 100}D))) AS p{p}_words"
        for p in (50, 75, 95)
    )
    return merged.selectExpr(
        "split", "n_rows", "distinct_texts", *percentiles, "words_max"
    )


def estimated_vocabulary_size(reviews: DataFrame) -> DataFrame:
    """Count exact occurrences and approximate distinct terms in `words`, per `sentiment_label` and n-gram length."""
    # Hash bigrams directly from their two words to avoid concatenating strings.
    hashes = reviews.selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    ).selectExpr(
        "sentiment_label",
        "if(position >= 0, xxhash64(word), NULL) AS hash_1",
        "if(position >= 1, xxhash64(words[position - 1], word), NULL) AS hash_2",
    )
    ngram_stats_sql = struct_array_sql(
        {
            "n_words": n,
            "occurrences": f"count(hash_{n})",
            "sketch": f"hll_sketch_agg(hash_{n}, {_HLL_BITS})",
        }
        for n in (1, 2)
    )
    sketches = (
        hashes.groupBy("sentiment_label", _merge_group())
        .agg(F.expr(ngram_stats_sql).alias("per_length"))
        .select("sentiment_label", F.inline("per_length"))
    )
    default_rows = reviews.sparkSession.sql(
        f"SELECT explode(array{CLASS_NAMES}) AS sentiment_label, explode(array(1, 2)) AS n_words, 0L AS occurrences"
    )
    return (
        sketches.unionByName(default_rows, allowMissingColumns=True)
        .withColumn(
            "sentiment_label",
            F.expr(f"explode(array(sentiment_label, '{OVERALL_SPLIT}'))"),
        )
        .groupBy("sentiment_label", "n_words")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS distinct_terms"
            ),
        )
    )


def frequent_terms(
    reviews: DataFrame, min_support: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Return the terms in `words` that make up at least `min_support` of all occurrences, with estimated counts.

    There are no false negatives, and no term below `min_support - tolerance` is reported. Each merge group's
    frequent-items sketch has a count error below `tolerance / 2` times that group's total term count, for both
    reported and omitted terms, so the same bound holds for the sum across groups.
    """
    top_k = round(4 / tolerance)
    group_sketches = materialize(
        reviews.select(
            F.explode(text.build_unigrams_and_bigrams("words")).alias("term")
        )
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("terms"),
            F.expr(f"approx_top_k(term, {top_k}, {round(3.5 * top_k)}) AS frequent"),
        )
    )
    total = group_sketches.agg(F.sum("terms")).first()[0] or 0
    return (
        group_sketches.selectExpr("inline(frequent) AS (term, count)")
        .groupBy("term")
        .agg(
            F.sum("count").alias("estimated_count"),
            F.lit(total).cast("long").alias("total_terms"),
        )
        .filter(F.col("estimated_count") >= total * (min_support - tolerance / 2))
    )
