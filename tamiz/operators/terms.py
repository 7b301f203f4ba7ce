"""Term counts for reviews. Inputs have a `words` array column; terms are unigrams and bigrams."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.cluster import materialize, compute_num_partitions
from tamiz.functions.classes import class_column_names
from tamiz.functions.text import build_unigrams_and_bigrams
from tamiz.kernels.term_blocks import Block, blocks_in
from tamiz.operators.lookup import Lookup
from tamiz.settings import PruningSettings

# A task holds one block in memory at a time, at about 150 bytes per word.
_WORDS_PER_BLOCK = 2_000_000
# Per-term results from a task's blocks are combined map-side, before the shuffle.
_BLOCKS_PER_TASK = 4

Schema = StructType | str


def distinct_terms(reviews: DataFrame) -> DataFrame:
    """Return one row per review and distinct `term`."""
    return reviews.withColumn(
        "term", F.explode(F.array_distinct(build_unigrams_and_bigrams("words")))
    ).drop("words")


def term_frequencies(reviews: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per review and distinct `term`, with its term frequency `tf`.

    Frequencies are the run lengths of each review's sorted terms, which avoids a shuffle. With
    `keep_empty`, a review with no terms produces one row with a null term.
    """
    passthrough_cols = [name for name in reviews.columns if name != "words"]
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return (
        reviews.select(
            *passthrough_cols,
            F.sort_array(build_unigrams_and_bigrams("words")).alias("terms"),
        )
        .selectExpr(
            "*",
            "filter(sequence(0, size(terms)), i -> NOT get(terms, i - 1) <=> get(terms, i)) AS edges",
        )
        .selectExpr(
            "*", f"{explode_fn}(slice(edges, 2, size(edges))) AS (run, run_end)"
        )
        .selectExpr(
            *passthrough_cols,
            "terms[run_end - 1] AS term",
            "run_end - edges[run] AS tf",
        )
    )


def term_statistics(reviews: DataFrame, by_class: bool = False) -> DataFrame:
    """Return each term's `occurrences` and `doc_freq`, optionally with document frequencies per class."""
    class_conditions = (
        {name: f"sentiment_id = {c}" for c, name in enumerate(class_column_names("n"))}
        if by_class
        else {}
    )
    conditions = {"doc_freq": "true"} | class_conditions
    flagged = reviews.selectExpr("words", *flags(conditions))
    return _count_terms(
        flagged, partial(blocks_in, size=_WORDS_PER_BLOCK), list(conditions)
    )


def flags(conditions: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that turn each named condition into a non-null boolean column."""
    return [
        f"({condition}) IS TRUE AS {name}" for name, condition in conditions.items()
    ]


def _count_terms(
    rows: DataFrame,
    to_blocks: Callable[[Iterator], Iterable[Block]],
    names: Sequence[str],
) -> DataFrame:
    """Count terms per block, then sum. Each block emits one row per term, so frequent terms do not cause skew."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in to_blocks(batches):
            counts = {name: block.doc_freq(block.column(name)) for name in names}
            yield pa.record_batch(
                {"term": block.terms(), "occurrences": block.occurrences()} | counts
            )

    block_counts = rows.mapInArrow(
        count_per_block,
        ", ".join(["term STRING, occurrences BIGINT", *(f"{n} BIGINT" for n in names)]),
    )
    return block_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in block_counts.columns[1:])
    )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    return (
        Block.from_bytes(packed.as_buffer())
        for batch in batches
        for packed in batch["packed"]
    )


@dataclass(frozen=True)
class ReviewBlocks:
    """Reviews materialized for repeated passes over their terms, as rows of `block`, `packed` reviews and `n_terms`.

    A pass shuffles or joins one row per block and term, never one per review and term.
    """

    rows: DataFrame

    @classmethod
    def of(cls, reviews: DataFrame) -> "ReviewBlocks":
        """Serialize the reviews, with all their columns, into blocks without a shuffle."""
        block_size = _WORDS_PER_BLOCK

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks_in(batches, block_size):
                yield pa.record_batch(
                    {"packed": [block.to_bytes()], "n_terms": [block.n_terms]}
                )

        packed = reviews.mapInArrow(pack_blocks, "packed BINARY, n_terms BIGINT")
        return cls(
            materialize(packed.withColumn("block", F.monotonically_increasing_id()))
        )

    def counts(self, names: Sequence[str]) -> DataFrame:
        """Return each term's `occurrences` and, per `flags` column in `names`, how many flagged reviews contain it."""
        return _count_terms(self.rows, _unpack_blocks, names)

    def with_entries(
        self,
        table: Lookup,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        schema: Schema,
        derive_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply `block_fn` to each block and the entries of `table` matching its terms, each with its `slot` index.

        `derive_columns` adds columns after the entries are repartitioned by block, so those columns are never shuffled.
        """

        def process_block(packed: pa.Table, block_entries: pa.Table) -> pa.Table:
            return block_fn(*_unpack_blocks(packed.to_batches()), block_entries)

        spark = self.rows.sparkSession
        n_blocks, n_terms = self.rows.selectExpr(
            "count(*)", "coalesce(sum(n_terms), 0)"
        ).first()
        n_tasks = max(
            compute_num_partitions(spark, n_blocks, _BLOCKS_PER_TASK),
            2 * spark.sparkContext.defaultParallelism,
        )
        matched = table.join(
            self.rows, "inner", expand=_explode_block_terms, n_keys=n_terms
        )
        cogroup_inputs = self.rows, matched.drop(
            *filter(None, [table.key, table.frequency])
        )
        blocks, entries = (df.repartition(n_tasks, "block") for df in cogroup_inputs)
        return (
            blocks.groupBy("block")
            .cogroup(derive_columns(entries).groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _explode_block_terms(blocks: DataFrame) -> DataFrame:
    """Explode `ReviewBlocks` rows into one row per `block` and distinct `term`; `slot` is its index in the block."""

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(batch["block"], _unpack_blocks([batch])):
                indices = {
                    "block": pa.repeat(block_id, block.n_terms),
                    "slot": np.arange(block.n_terms, dtype=np.int32),
                }
                yield pa.record_batch(indices | {"term": block.terms()})

    return blocks.mapInArrow(list_terms, "block BIGINT, slot INT, term STRING")


def pruning_report(
    term_stats: DataFrame, pruning: PruningSettings, n_reviews: int
) -> DataFrame:
    """Return one row counting the terms seen, removed by each successive pruning rule, and retained."""
    counts = term_stats.selectExpr(
        "count(*) AS n_seen",
        f"count_if(doc_freq < {pruning.min_reviews}) AS n_rare",
        f"count_if(doc_freq >= {pruning.min_reviews} AND doc_freq > {pruning.max_reviews(n_reviews)}) AS n_common",
    )
    n_eligible = F.expr("n_seen - n_rare - n_common")
    n_kept = (
        n_eligible
        if pruning.max_terms is None
        else F.least(n_eligible, F.lit(pruning.max_terms))
    )
    return counts.withColumns({"n_over_limit": n_eligible - n_kept, "n_kept": n_kept})


def find_out_of_vocabulary_terms(
    train: DataFrame, other_reviews: DataFrame, pruning: PruningSettings
) -> DataFrame:
    """Return the terms in `other_reviews` that are missing from a vocabulary fitted on `train`.

    Each term has a `reason` and the document frequencies `train_reviews` and `n_others`. Both inputs are
    counted in one aggregation, so even a term that is in every review is combined map-side before the shuffle.
    """
    combined = train.selectExpr("words", "true AS in_train").union(
        other_reviews.selectExpr("words", "false")
    )
    count_exprs = F.count_if("in_train").alias("train_reviews"), F.count_if(
        ~F.col("in_train")
    ).alias("n_others")
    reason = (
        F.when(F.col("train_reviews") == 0, "unseen")
        .when(F.col("train_reviews") < pruning.min_reviews, "rare")
        .when(F.col("train_reviews") > pruning.max_reviews(train.count()), "common")
    )
    term_counts = (
        distinct_terms(combined)
        .groupBy("term")
        .agg(*count_exprs)
        .withColumn("reason", reason)
    )
    return term_counts.filter("n_others > 0 AND reason IS NOT NULL").select(
        "term", "reason", "train_reviews", "n_others"
    )
