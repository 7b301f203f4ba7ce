"""Jobs that expose each step from raw text to model input, for inspection and for other tools."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import materialize, resolve_output_dir
from tamiz.functions import text
from tamiz.models import embedding
from tamiz.models.tfidf import with_words
from tamiz.models.topics import TopicVocabulary, total_count, with_topic_words
from tamiz.models.word_index import (
    UNKNOWN_WORD,
    SavedIndex,
    WordIndex,
    build_full_index,
    count_reviews_per_word,
    word_counts,
)
from tamiz.operators import index_coverage, sketches, terms
from tamiz.operators.ranking import number_rows
from tamiz.plans.inputs import INDEX_FOLDER, Inputs
from tamiz.settings import (
    CLASSIC_PRUNING,
    LONG_SEQUENCES,
    SHORT_SEQUENCES,
    TOPIC_PRUNING,
    PruningSettings,
    SequenceSettings,
)
from tamiz.sources import tokenizer_json, word_vectors
from tamiz.sources.tables import Tables
from tamiz.sources.versions import Versions, publish_table, read_table

log = logging.getLogger(__name__)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and normalise whitespace in every raw review, then add word and character counts."""
    raw_df = Tables(spark, data_dir).read_spread("reviews_raw")
    cleaned_df = raw_df.select("review_id", text.clean("text").alias("text_raw"))
    return cleaned_df.withColumns(
        {"n_words": text.word_count("text_raw"), "n_chars": F.length("text_raw")}
    )


def classic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the reviews for Naive Bayes: lowercase Spanish letters, with negations marked."""
    return Inputs(spark, data_dir).prepared.select(
        "review_id", text.classic_text("text_raw").alias("text_classic")
    )


def topic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's content words for the topic model, and flag reviews that have none."""
    inputs = Inputs(spark, data_dir)
    return with_topic_words(inputs.prepared, inputs.tables.stop_words()).selectExpr(
        "review_id",
        "if(text_raw IS NULL, NULL, array_join(words, ' ')) AS text_lda",
        "size(words) = 0 AS is_empty",
    )


def neural_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and tokenize the reviews for the neural models."""
    return Inputs(spark, data_dir).prepared.select(
        "review_id",
        text.normalise_neural_text("text_raw").alias("text_neural"),
        text.neural_tokens("text_raw").alias("tokens"),
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every unigram and bigram in the train split, overall and per class, before pruning.

    `occurrences` is the total term frequency; `doc_freq` and the class columns count reviews.
    """
    term_stats_df = terms.term_statistics(
        with_words(Inputs(spark, data_dir).train), by_class=True
    )
    return term_stats_df.selectExpr(
        "term", "if(contains(term, ' '), 2, 1) AS n_words", "* EXCEPT (term)"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct train unigrams and bigrams, per class and overall, to help size a training job."""
    return sketches.estimated_vocabulary_size(with_words(Inputs(spark, data_dir).train))


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the TF-IDF vocabulary, pruned by document frequency and numbered in code point order.

    A term must appear in at least 2 train reviews and at most 95% of them. With N train reviews, `idf` is
    ln((1 + N) / (1 + doc_freq)) + 1.
    """
    indexed_df = number_rows(
        Inputs(spark, data_dir).tfidf().vocabulary(), ["term"], "term_id"
    )
    vocabulary_df = indexed_df.select("term", "term_id", "doc_freq", "idf")
    return publish_table(
        vocabulary_df, f"{resolve_output_dir(spark, output_dir)}/tfidf_vocabulary"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors for all splits, with one row per review and term.

    The weight before normalisation is (1 + ln tf) * idf. Out-of-vocabulary terms are ignored.
    """
    inputs = Inputs(spark, data_dir)
    weights_df = inputs.tfidf().weigh(
        with_words(inputs.prepared.select("review_id", "text_raw"))
    )
    return weights_df.selectExpr("review_id", "term", "tf", "weight_0 AS weight")


def topic_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the topic vocabulary: the most frequent content words and bigrams in the train split.

    A term must appear in at least 5 train reviews and at most 90% of them; the 5,000 most frequent are kept.
    """
    inputs = Inputs(spark, data_dir)
    vocabulary = TopicVocabulary.fit(
        with_topic_words(inputs.train, inputs.tables.stop_words())
    )
    vocabulary_df = spark.createDataFrame(vocabulary.table)
    return publish_table(
        vocabulary_df, f"{resolve_output_dir(spark, output_dir)}/topic_vocabulary"
    )


def topic_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the reviews of all splits to sparse bag-of-words counts for the topic model.

    `term_ids` holds ids from `topic_vocabulary` in ascending order, and `counts` is a parallel array.
    """
    inputs = Inputs(spark, data_dir)
    reviews_df = with_topic_words(inputs.prepared, inputs.tables.stop_words())
    vocabulary = TopicVocabulary.fit(reviews_df.filter("split = 'train'"))
    return vocabulary.bags(reviews_df).withColumn("n_terms", total_count("counts"))


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per preprocessing branch, the train vocabulary size and how many terms each pruning rule removes."""
    inputs = Inputs(spark, data_dir)
    train_df = inputs.train
    n_reviews = inputs.train.count()

    def compute_doc_freqs(reviews_df: DataFrame) -> DataFrame:
        return (
            terms.distinct_terms(reviews_df)
            .groupBy("term")
            .agg(F.count("*").alias("doc_freq"))
        )

    # The word index is pruned by size only, and two of its ids are reserved.
    neural_pruning = PruningSettings(
        min_reviews=1, max_percent=100, max_terms=LONG_SEQUENCES.max_vocab_size - 2
    )
    branches = {
        "classic": (compute_doc_freqs(with_words(train_df)), CLASSIC_PRUNING),
        "topic": (
            compute_doc_freqs(with_topic_words(train_df, inputs.tables.stop_words())),
            TOPIC_PRUNING,
        ),
        "neural": (word_counts(train_df).selectExpr("1 AS doc_freq"), neural_pruning),
    }
    report_dfs = (
        terms.pruning_report(term_stats_df, pruning, n_reviews).selectExpr(
            f"'{branch}' AS branch", "*"
        )
        for branch, (term_stats_df, pruning) in branches.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)


def token_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index every train word by descending frequency, and save the index with its sequence settings.

    Id 0 is padding and id 1 is the out-of-vocabulary token. Ties are broken by the earliest review containing
    the word. Only words marked `in_use` keep their own id in sequences.
    """
    index_df = build_full_index(
        word_counts(Inputs(spark, data_dir).train), LONG_SEQUENCES
    )
    with Versions(
        spark, f"{resolve_output_dir(spark, output_dir)}/{INDEX_FOLDER}"
    ).publish() as version_dir:
        SavedIndex.save(index_df, LONG_SEQUENCES, version_dir)
    return read_table(spark, index_df.schema, f"{version_dir}/words")


def import_tokenizer_json(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str,
    output_dir: str | None = None,
    max_length: int = SHORT_SEQUENCES.max_length,
) -> DataFrame:
    """Import and save the word index of a `tokenizer.json`, and encode the submissions by it.

    Nothing is fitted, and texts are read as sent. `unseen_tokens` are those that the file does not list.
    A file that is cut off, lacks its index or cuts texts by other rules is refused. To score with the saved
    index, pass this job's `output_dir` to `gru_predictions` as `index_dir`.
    """
    tokenizer = tokenizer_json.read(spark, tokenizer_file)
    with Versions(
        spark, f"{resolve_output_dir(spark, output_dir)}/{INDEX_FOLDER}"
    ).publish() as version_dir:
        index = SavedIndex.save(
            tokenizer.words,
            SequenceSettings(tokenizer.max_vocab_size, max_length),
            version_dir,
        )
        return index.encode(
            Inputs(spark, data_dir).submissions(), "submission_id", "text"
        )


def tokenizer_json_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the whole word index as `tokenizer.json`, import that file, and encode the submissions by it.

    The file lists every train word with its counts, and has the short sequences' vocabulary limit.
    """
    train_df = Inputs(spark, data_dir).train
    output_root = resolve_output_dir(spark, output_dir)
    index_df = materialize(
        build_full_index(word_counts(train_df), SHORT_SEQUENCES).join(
            count_reviews_per_word(train_df), "word", "left"
        )
    )
    with Versions(spark, f"{output_root}/tokenizer").publish() as version_dir:
        export_path = f"{version_dir}/tokenizer.json"
        tokenizer_json.write(
            index_df,
            export_path,
            SHORT_SEQUENCES.max_vocab_size,
            UNKNOWN_WORD,
            train_df.count(),
        )
    return import_tokenizer_json(spark, data_dir, export_path, output_root)


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every review as a fixed-length sequence of word ids, with out-of-vocabulary words marked.

    Sequences are truncated or zero-padded at the end; `n_tokens` is the original length.
    """
    inputs = Inputs(spark, data_dir)
    padded_ids = inputs.word_index().encode_padded("tokens").alias("ids")
    reviews_df = inputs.prepared.withColumn("tokens", text.neural_tokens("text_raw"))
    return reviews_df.select(
        "review_id",
        "split",
        "sentiment_id",
        padded_ids,
        F.size("tokens").alias("n_tokens"),
    )


def sequence_settings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many tokens are lost under the short and long sequence settings.

    `unknown_tokens` fall outside the vocabulary limit, and `cut_tokens` are lost to truncation.
    `padding_slots` measures the padding overhead of a longer sequence.
    """
    inputs = Inputs(spark, data_dir)
    index_df = inputs.word_index().table(spark)
    return index_coverage.sequence_losses(
        inputs.prepared, index_df, [SHORT_SEQUENCES, LONG_SEQUENCES]
    )


def parse_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the word-vector file into a typed table with one row per word, and log the malformed line count.

    A valid line is a word followed by 300 finite numbers. Repeated words are deduplicated by keeping the last
    occurrence.
    """
    parsed_df = materialize(
        word_vectors.parse_vector_lines(
            Tables(spark, data_dir).read_spread("word_vector_lines")
        )
    )
    if n_malformed := word_vectors.count_malformed_lines(parsed_df):
        log.warning("skipped %d damaged lines of the word-vector file", n_malformed)
    return word_vectors.get_latest_vectors(parsed_df)


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every word id to its pretrained vector, or to a zero vector if the file has none.

    Matching is exact and case-sensitive. Only the lines for indexed words are parsed.
    """
    inputs = Inputs(spark, data_dir)
    return embedding.build_embedding_table(
        inputs.word_index(), inputs.tables.read_spread("word_vector_lines")
    )


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pretrained vector coverage of the word index and of all token occurrences in the train split."""
    inputs = Inputs(spark, data_dir)
    word_counts_df = materialize(word_counts(inputs.train))
    index = WordIndex.of(word_counts_df, LONG_SEQUENCES)
    return embedding.compute_coverage(
        index, word_counts_df, inputs.tables.read_spread("word_vector_lines")
    )


def pooled_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each review's pretrained word vectors to build the challenger model's features."""
    inputs = Inputs(spark, data_dir)
    pooled = embedding.mean_pool(
        text.neural_tokens("text_raw"), *inputs.indexed_vectors()
    )
    return inputs.prepared.select("review_id", pooled.alias("pooled")).select(
        "review_id", "pooled.*"
    )
