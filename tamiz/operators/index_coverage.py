"""Measure how much input the neural models lose to out-of-vocabulary tokens and sequence truncation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.functions.metrics import safe_divide
from tamiz.functions.reshape import struct_array_sql
from tamiz.functions.text import neural_tokens
from tamiz.functions.utc import utc_month
from tamiz.operators.ranking import top_per_group
from tamiz.settings import SequenceSettings


def sequence_losses(
    prepared: DataFrame, word_index: DataFrame, configs: Sequence[SequenceSettings]
) -> DataFrame:
    """Count out-of-vocabulary tokens, truncated tokens and padding per configuration and split.

    `word_index` maps each `word` to its `idx`, up to the largest vocabulary limit, which bounds its size.
    """
    tokens = (
        prepared.select("split", neural_tokens("text_raw").alias("tokens"))
        .selectExpr(
            "split",
            "size(tokens) AS length",
            "posexplode_outer(tokens) AS (position, word)",
        )
        .join(F.broadcast(word_index), "word", "left")
        .withColumn("is_first", F.expr("coalesce(position, 0) = 0"))
    )
    rows = (
        {
            "max_vocab_size": config.max_vocab_size,
            "max_length": config.max_length,
            "split": "split",
            "n_reviews": "count_if(is_first)",
            "n_tokens": "count(word)",
            "unknown_tokens": f"count(word) - count_if(idx < {config.max_vocab_size})",
            "cut_reviews": f"count_if(position = {config.max_length})",
            "cut_tokens": f"count_if(position >= {config.max_length})",
            "padding_slots": f"sum(if(is_first, greatest({config.max_length} - length, 0), 0))",
        }
        for config in configs
    )
    return (
        tokens.groupBy("split")
        .agg(F.expr(struct_array_sql(rows)).alias("choices"))
        .select(F.inline("choices"))
    )


def monthly_drift(
    submissions: DataFrame, seen_words: DataFrame, vocabulary: DataFrame, k: int
) -> DataFrame:
    """Count tokens missing from `vocabulary` and from `seen_words` per month received, with the top `k` unseen words.

    Both tables are unique on `word`. The vocabulary limit bounds `vocabulary`, while `seen_words` can be any size.
    """
    word_counts = (
        submissions.select(
            utc_month("received_at").alias("month_start"),
            F.posexplode_outer(neural_tokens("text")),
        )
        .groupBy("month_start", F.col("col").alias("word"))
        .agg(
            F.count("col").alias("tokens"),
            F.expr("count_if(coalesce(pos, 0) = 0) AS submissions"),
        )
        .join(
            F.broadcast(vocabulary.selectExpr("word", "true AS in_use")), "word", "left"
        )
        .join(seen_words.selectExpr("word", "true AS seen"), "word", "left")
    )
    word_counts = materialize(word_counts)
    monthly_totals = word_counts.groupBy("month_start").agg(
        F.sum("submissions").alias("n_submissions"),
        F.sum("tokens").alias("n_tokens"),
        F.expr("sum(if(in_use, 0, tokens)) AS unknown_tokens"),
        F.expr("sum(if(seen, 0, tokens)) AS unseen_tokens"),
    )
    top_unseen = (
        top_per_group(
            word_counts.filter("seen IS NULL AND tokens > 0"),
            "month_start",
            [F.desc("tokens"), "word"],
            k,
            "rank",
        )
        .groupBy("month_start")
        .agg(F.expr("sort_array(collect_list(struct(rank, word))).word AS top_unseen"))
    )
    return monthly_totals.join(top_unseen, "month_start", "left").selectExpr(
        "* EXCEPT (top_unseen)",
        f"{safe_divide('unknown_tokens', 'n_tokens')} AS unknown_share",
        "coalesce(top_unseen, array()) AS top_unseen",
    )
