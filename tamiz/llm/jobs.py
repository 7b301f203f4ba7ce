"""Jobs that run each corpus operator on the tables in a data directory and return a per-document report.

The tables are `documents` (doc_id, text), `pages` (page_id, url, html), `benchmark` (item_id, text)
and `labels` (doc_id, quality), each stored as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm import (
    decontamination,
    fill_in_middle,
    licenses,
    lm_scoring,
    near_duplicates,
    piece_encoding,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    site_templates,
    spelling_variants,
    token_counts,
)
from tamiz.llm.kernels.pieces import PieceModel
from tamiz.llm.kernels.similarity import SimilarityConfig
from tamiz.llm.kernels.subwords import SubwordVocabulary
from tamiz.llm.kernels.transducers import CountingTransducer
from tamiz.llm.tokenizer_files import resolve_tokenizer_file
from tamiz.sources.tables import repartition_if_needed


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_spread(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table and repartition it if needed, ahead of expensive per-row processing."""
    return repartition_if_needed(
        read_table(spark, data_dir, table_name), f"{data_dir}/{table_name}.parquet"
    )


def _held_out(n_folds: int) -> Column:
    """Flag rows in the holdout fold, which is excluded from training. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model used to encode documents."""
    return PieceModel(resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    `n_base`, `first_word`, `last_word` and `base_labels` cover exact matches of the four common
    licenses; `labels` covers all notices, including fuzzy matches. `score` is the best match's
    similarity (1 - edits / phrase length), or 0 if there is no match.
    """

    def join_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    notices = F.col("notices")
    common_phrases = [notice.phrase for notice in licenses.COMMON_NOTICES]
    base_notices = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(common_phrases),
    )
    similarities = F.transform(
        notices, lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    return licenses.find_notices(read_spread(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["first_word"]).alias("first_word"),
        F.array_max(base_notices["first_word"]).alias("last_word"),
        join_labels(base_notices).alias("base_labels"),
        join_labels(notices).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        notices,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality rules each document fails. `base_failed` flags too-short or repetitive documents."""
    base_rules = F.array(
        F.lit(quality_rules.TOO_SHORT.name), F.lit(quality_rules.REPEATED_PASSAGES.name)
    )
    return quality_rules.apply_rules(read_spread(spark, data_dir)).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_lengths(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """The bytes and the byte-level BPE tokens of each document, and whether it has more than `max_tokens`."""
    transducer = CountingTransducer(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    counts_df = token_counts.count_tokens(read_spread(spark, data_dir), transducer)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under unigram (`base_score`) and self-attention (`score`) models.

    Both models predict the same words and are trained on all documents except a one-seventh holdout.
    """
    docs = read_spread(spark, data_dir)
    is_training = ~_held_out(7)
    subword_vocab = SubwordVocabulary(
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return lm_scoring.fit_and_score_words(docs, subword_vocab, is_training).select(
        "doc_id",
        _held_out(7),
        *"n_tokens n_known train_tokens base_score score n_subwords perplexity".split(),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a hash of the matched item ids."""
    overlap_df = decontamination.find_contamination(
        read_spread(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and list their source ids."""
    docs = read_spread(spark, data_dir).select(
        "doc_id", "text", F.length("text").alias("chars_before")
    )
    return repeated_passages.remove_repeats(docs).select(
        "doc_id",
        "text",
        (F.size("passages") > 0).alias("has_repeats"),
        F.size("passages").cast("long").alias("n_passages"),
        F.zeroifnull(F.col("chars_before") - F.length("text"))
        .cast("long")
        .alias("n_removed_chars"),
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_ids"),
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return near_duplicates.find_near_duplicates(
        read_spread(spark, data_dir), SimilarityConfig(percent)
    ).drop("row_key")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return piece_encoding.encode(
        read_spread(spark, data_dir), load_piece_model(tokenizer_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_held_out(4))
    scored_df = quality_classifier.classify(read_spread(spark, data_dir), train_labels)
    return scored_df.select("doc_id", _held_out(4), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and count its site template (boilerplate) blocks."""
    extracted_df = site_templates.extract_main_text(
        read_spread(spark, data_dir, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent word it may be a misspelling of, and to its group's root."""
    return spelling_variants.group_variants(
        spelling_variants.extract_words(read_spread(spark, data_dir))
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with hashes of the transformed and restored text."""
    return fill_in_middle.apply_fim(read_spread(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.invert_fim(), 256).alias("restored_sha256"),
    )


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by duplicated 400-byte substrings, and hash the remaining bytes."""
    return repeated_bytes.remove_repeated_bytes(read_spread(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
