"""Data quality metrics for raw reviews, prepared reviews and delivered files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions import text
from tamiz.functions.classes import class_name, rating_to_class_id, class_column_names
from tamiz.functions.metrics import safe_divide
from tamiz.functions.reshape import Record, inline_records_sql, struct_array_sql
from tamiz.settings import CLASS_IDS, CLASS_NAMES, OVERALL_SPLIT, SPLITS


def _duplicate_aggregates(split: str) -> Record:
    """Build SQL aggregates for one text's row count, class counts and label range, within a split or overall."""
    in_split = "true" if split == OVERALL_SPLIT else f"split = '{split}'"
    return {
        "split": f"'{split}'",
        "copies": f"count_if({in_split})",
        **{
            name: f"count_if({in_split} AND sentiment_id = {c})"
            for c, name in enumerate(class_column_names("n"))
        },
        "least_label": f"min(if({in_split}, label_original, NULL))",
        "greatest_label": f"max(if({in_split}, label_original, NULL))",
    }


def _distinct_texts(prepared: DataFrame) -> DataFrame:
    """Return one row per distinct text and split it appears in, plus one overall row per text."""
    lengths = (
        text.word_count("text_raw").alias("words"),
        F.length("text_raw").alias("chars"),
    )
    per_split = F.expr(
        struct_array_sql(map(_duplicate_aggregates, (*SPLITS, OVERALL_SPLIT)))
    )
    texts = prepared.groupBy(text.digest("text_raw"), *lengths).agg(
        per_split.alias("per_split")
    )
    return texts.select("words", "chars", F.inline("per_split")).filter("copies > 0")


def audit(prepared: DataFrame) -> DataFrame:
    """Profile row counts, missing and duplicate texts, class balance, lengths and labels, per split and overall.

    The only large shuffle has one row per distinct text (its hash and counts), because duplicates are
    aggregated map-side. Percentiles are exact and computed from the frequency of each distinct length.
    """
    percentiles = "percentile(words, array(0.5, 0.75, 0.95), copies)"
    agg_exprs = (
        "sum(copies) AS n_rows",
        "sum(if(chars IS NULL, copies, 0)) AS null_texts",
        "sum(if(chars = 0, copies, 0)) AS empty_texts",
        "sum(greatest(copies - 1, 0)) AS duplicates",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in class_column_names("n")),
        "sum(words * copies) / sum(copies) FILTER (WHERE words IS NOT NULL) AS words_mean",
        f"{percentiles}[0] AS words_median",
        # Exact values are multiples of 0.01; rounding first keeps 41.999999 from being truncated to 41.
        f"int(round({percentiles}[1], 2)) AS p75_words",
        f"int(round({percentiles}[2], 2)) AS p95_words",
        "max(words) AS words_max",
        "sum(chars * copies) / sum(copies) FILTER (WHERE chars IS NOT NULL) AS chars_mean",
        "max(chars) AS chars_max",
        "concat(min(least_label), '-', max(greatest_label)) AS label_range",
    )
    overall_placeholder = prepared.sparkSession.sql(
        f"SELECT '{OVERALL_SPLIT}' AS split, 0L AS copies"
    )
    texts = _distinct_texts(prepared).unionByName(
        overall_placeholder, allowMissingColumns=True
    )
    return texts.groupBy("split").agg(*map(F.expr, agg_exprs))


def null_profile(df: DataFrame) -> DataFrame:
    """Count null and blank values per column, plus a `total` row, in a single scan."""
    nulls = [F.count_if(F.isnull(name)) for name in df.columns]
    blanks = [
        F.count_if(text.is_blank(name) if dtype == "string" else F.lit(False))
        for name, dtype in df.dtypes
    ]
    rows = [*zip(df.columns, nulls, blanks), ("total", sum(nulls), sum(blanks))]
    profile = F.array(
        *(
            F.struct(F.lit(name), F.count("*"), n_nulls, n_blank)
            for name, n_nulls, n_blank in rows
        )
    )
    return (
        df.agg(profile.alias("rows"))
        .select(F.inline("rows"))
        .toDF("column_name", "n_rows", "n_nulls", "n_blank")
    )


def rating_distribution(df: DataFrame, rating_col: str, lowest: int) -> DataFrame:
    """Return the count and share of each non-null rating, with its class if the rating is in range."""
    counts = (
        df.filter(F.isnotnull(rating_col))
        .groupBy(F.col(rating_col).alias("label"))
        .agg(F.count("*").alias("n_reviews"))
    )
    share = F.col("n_reviews") / counts.select(F.sum("n_reviews")).scalar()
    sentiment = rating_to_class_id("label", lowest)
    return counts.withColumns(
        {
            "share": share,
            "sentiment_id": sentiment,
            "sentiment_label": class_name(sentiment),
        }
    )


def class_balance(
    prepared: DataFrame, target_counts: Mapping[tuple[str, int], int]
) -> DataFrame:
    """Return the row count, share of the split and shortfall against `target_counts` for every split and class."""

    def build_stratum_record(split: str, c: int) -> Record:
        n_reviews = f"count_if(split = '{split}' AND sentiment_id = {c})"
        n_target = target_counts.get((split, c), 0)
        return {
            "split": f"'{split}'",
            "sentiment_id": c,
            "sentiment_label": f"'{CLASS_NAMES[c]}'",
            "n_reviews": n_reviews,
            "share": safe_divide(n_reviews, f"count_if(split = '{split}')"),
            "n_wanted": f"bigint({n_target})",
            "shortfall": f"greatest({n_target} - {n_reviews}, 0)",
        }

    return prepared.selectExpr(
        inline_records_sql(
            build_stratum_record(split, c) for split in SPLITS for c in CLASS_IDS
        )
    )


def find_duplicate_texts(prepared: DataFrame) -> DataFrame:
    """Return one row per duplicated text, with its count per split and its number of distinct classes."""
    groups = prepared.groupBy("text_raw").agg(
        F.min("review_id").alias("first_review_id"),
        F.count("text_raw").alias("copies"),
        *(F.expr(f"count_if(split = '{split}') AS n_{split}") for split in SPLITS),
        F.expr("bit_count(bit_or(shiftleft(1, sentiment_id))) AS n_classes"),
    )
    return groups.filter("copies > 1").selectExpr(
        "first_review_id",
        "* EXCEPT (first_review_id)",
        "n_train > 0 AND n_test > 0 AS leaked",
    )


def length_histogram(prepared: DataFrame) -> DataFrame:
    """Count reviews per split and word count, with the cumulative share within each split."""
    lengths = prepared.withColumns(
        {"n_words": text.word_count("text_raw"), "chars": F.length("text_raw")}
    )
    bins = lengths.groupBy("split", "n_words").agg(
        F.count("chars").alias("n_reviews"),
        F.avg("chars").alias("chars_mean"),
        F.max("chars").alias("chars_max"),
    )
    split_window = Window.partitionBy("split")
    running_total = F.sum("n_reviews").over(split_window.orderBy("n_words"))
    return bins.filter("n_reviews > 0").withColumn(
        "cumulative_share", running_total / F.sum("n_reviews").over(split_window)
    )


def delivery_quality(
    parsed: DataFrame, existing: DataFrame, lowest_label: int = 0
) -> DataFrame:
    """Count valid and invalid lines, invalid labels, blank texts and reviews in `existing`, per delivered file."""
    is_valid = F.isnull("reason")
    line_counts = {
        "n_lines": F.count("*"),
        "good_lines": F.count_if(is_valid),
        "bad_lines": F.count_if(~is_valid),
        "bad_labels": F.count_if(
            is_valid & rating_to_class_id("label", lowest_label).isNull()
        ),
        "blank_texts": F.count_if(
            is_valid & (F.coalesce(text.clean("text"), F.lit("")) == "")
        ),
    }
    # Pre-aggregate invalid lines and each review's duplicates to one row per file to avoid a skewed join key.
    per_review = parsed.groupBy(
        "file_name", F.when(is_valid, F.col("review_id")).alias("review_id")
    ).agg(*(count.alias(name) for name, count in line_counts.items()))
    return (
        per_review.join(
            existing.selectExpr("review_id", "true AS known"), "review_id", "left"
        )
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in line_counts),
            F.count("review_id").alias("distinct_reviews"),
            F.count("known").alias("known_reviews"),
        )
    )
