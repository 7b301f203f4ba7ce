"""Word index for the neural models, with ids assigned by descending frequency in the training data.

Id 0 is padding and id 1 is the out-of-vocabulary (OOV) token for unseen or rare words.
"""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import InvalidInput
from tamiz.functions.text import neural_tokens
from tamiz.kernels.batches import PADDING_ID, UNKNOWN_ID, tokens_to_ids
from tamiz.operators.broadcasts import measure_size_bytes
from tamiz.operators.lookup import Lookup
from tamiz.operators.ranking import number_rows
from tamiz.settings import SequenceSettings
from tamiz.sources import files
from tamiz.sources.versions import read_table

UNKNOWN_WORD = "<OOV>"
# Every task holds the active vocabulary in memory, along with an embedding for each word.
MAX_WORDS_IN_USE = 2_000_000


def word_counts(train_df: DataFrame) -> DataFrame:
    """Return each distinct `word` with its count `cnt` and first occurrence `first_seen`."""
    # Pack the review id and position into one decimal, because min over a struct would require a sort.
    occurrence_key = F.expr("CAST(review_id AS DECIMAL(19)) * 2147483648 + position")
    tokens = train_df.select(
        "review_id", F.posexplode(neural_tokens("text_raw")).alias("position", "word")
    )
    return tokens.groupBy("word").agg(
        F.count("*").alias("cnt"), F.min(occurrence_key).alias("first_seen")
    )


def count_reviews_per_word(train_df: DataFrame) -> DataFrame:
    """Return each distinct `word` with its document frequency `n_reviews`."""
    tokens = train_df.select(
        F.explode(F.array_distinct(neural_tokens("text_raw"))).alias("word")
    )
    return tokens.groupBy("word").agg(F.count("*").alias("n_reviews"))


def _frequency_order() -> list[Column]:
    return [F.desc("cnt"), F.col("first_seen")]


def build_full_index(counts: DataFrame, settings: SequenceSettings) -> DataFrame:
    """Assign an `idx` to every word in `counts` and flag those within the vocabulary limit as `in_use`."""
    ranked_df = number_rows(counts, _frequency_order(), "idx", start=UNKNOWN_ID + 1)
    oov_df = counts.sparkSession.sql(
        f"SELECT '{UNKNOWN_WORD}' AS word, {UNKNOWN_ID} AS idx, 0L AS cnt"
    )
    index_df = ranked_df.selectExpr("word", "int(idx) AS idx", "cnt").unionByName(
        oov_df
    )
    return index_df.withColumn("in_use", F.col("idx") < settings.max_vocab_size)


@dataclass(frozen=True)
class WordIndex:
    """The truncated index that a model needs: the words with ids 1 to `max_vocab_size`."""

    words: pa.Array
    settings: SequenceSettings

    @classmethod
    def of(cls, counts: DataFrame, settings: SequenceSettings) -> "WordIndex":
        """Build an index of the most frequent words from `count_words`, without a full sort."""
        top_words = (
            counts.orderBy(*_frequency_order())
            .limit(settings.max_vocab_size - 1)
            .select("word")
            .toArrow()
        )
        return cls(pa.array([UNKNOWN_WORD, *top_words["word"].to_pylist()]), settings)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return `word` and `idx` for at most `max_vocab_size` words."""
        ids = pa.array(range(UNKNOWN_ID, UNKNOWN_ID + len(self.words)), pa.int32())
        return spark.createDataFrame(pa.table({"word": self.words, "idx": ids}))

    def encode(self, tokens: Column | str) -> Column:
        """Encode the first `max_length` tokens as ids. Padding is omitted because it would triple the size.

        The lookup runs inside each task to avoid exploding the tokens and shuffling to
        regroup them.
        """
        vocabulary = self.words[: self.settings.max_vocab_size - 1]

        @F.arrow_udf("array<int>")
        def token_ids(batch: pa.Array) -> pa.Array:
            return tokens_to_ids(batch, vocabulary)

        return token_ids(F.slice(tokens, 1, self.settings.max_length))

    def encode_padded(self, tokens: Column | str) -> Column:
        """Encode tokens as exactly `max_length` ids, truncating or padding at the end."""
        max_length = self.settings.max_length
        return F.slice(
            F.concat(
                self.encode(tokens), F.array_repeat(F.lit(PADDING_ID), max_length)
            ),
            1,
            max_length,
        )


@dataclass(frozen=True)
class SavedIndex:
    """A full index, fitted or imported, stored in a directory as a `word` and `idx` table plus its settings."""

    words: DataFrame
    settings: SequenceSettings

    @classmethod
    def save(
        cls, words: DataFrame, settings: SequenceSettings, index_dir: str
    ) -> "SavedIndex":
        """Write the words, including any extra columns, and the settings to a new directory, then load the index."""
        words.write.parquet(f"{index_dir}/words")
        files.write_json(
            words.sparkSession, f"{index_dir}/sequences.json", asdict(settings)
        )
        return cls.load(words.sparkSession, index_dir)

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> "SavedIndex":
        """Load a saved index."""
        settings = SequenceSettings(
            **files.read_json(spark, f"{index_dir}/sequences.json")
        )
        return cls(
            read_table(spark, "word STRING, idx INT", f"{index_dir}/words"), settings
        )

    def head(self) -> WordIndex:
        """Collect the words within the vocabulary limit into a `WordIndex`."""
        vocabulary = self.words.filter(
            F.col("idx") <= min(self.settings.max_vocab_size, MAX_WORDS_IN_USE + 1)
        ).toArrow()
        if len(vocabulary) > MAX_WORDS_IN_USE:
            raise InvalidInput(
                f"a vocabulary limit may leave at most {MAX_WORDS_IN_USE:,} words in use"
            )
        return WordIndex(
            vocabulary.sort_by("idx")["word"].combine_chunks(), self.settings
        )

    def encode(self, reviews: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Return padded `ids`, `n_tokens` and `unseen_tokens` for each review. `key_col` must be unique.

        Both counts cover the untruncated text. `unseen_tokens` counts tokens missing from the full index,
        so an indexed word beyond the vocabulary limit is encoded as OOV but not counted as unseen.
        """

        def explode_tokens(df: DataFrame) -> DataFrame:
            return df.select(
                key_col,
                F.posexplode_outer(neural_tokens(text_col)).alias("position", "word"),
            )

        texts = reviews.select(key_col, text_col)
        joined_df = Lookup(self.words, "word", measure_size_bytes(self.words)).join(
            texts, expand=explode_tokens
        )
        counts = joined_df.groupBy(key_col).agg(
            F.expr("int(count(word)) AS n_tokens"),
            F.expr("int(count(word) - count(idx)) AS unseen_tokens"),
        )
        ids = self.head().encode_padded(neural_tokens(text_col)).alias("ids")
        return texts.join(counts.hint("merge"), key_col).select(
            key_col, ids, "n_tokens", "unseen_tokens"
        )
