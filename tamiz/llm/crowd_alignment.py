"""Align the members of candidate groups (`crowd`), which share the ends of a span, without enumerating all pairs.

Each group is hash-partitioned into blocks, and its leader is replicated to every block. A task aligns each query (a
member with unmatched seeds) against the earlier members of its block until its seeds are covered, which resolves
any number of duplicates in linear time.

Unresolved queries are then compared with the rest of their group in tiles of bounded size. If there are too many for
one tile, each is first aligned with its best-case source: its own words, minus the words and trigrams that occur in
no earlier member. Queries that fail this check are pruned, so templated documents also take linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import compute_num_partitions
from tamiz.llm.batches import ROW_KEY_TYPE, arrow_schema, to_record_batch, map_slices
from tamiz.llm.checkpoints import checkpoint_reliably, interim, broadcast_or_salted_join
from tamiz.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    is_first_occurrence,
    find_run_starts,
    ragged_indices,
)
from tamiz.llm.kernels.excerpts import (
    WIDE_CODE_DTYPE,
    ExcerptSearch,
    extract_excerpts,
    features,
    may_have_source,
)
from tamiz.llm.kernels.stretches import SpanConfig
from tamiz.llm.kernels.words import WHITESPACE_TRANSLATION, Words, mix
from tamiz.operators.broadcasts import broadcast_if_small
from tamiz.operators.skew import hot_keys

PASSAGES_TYPE = "ARRAY<STRUCT<start: INT, end: INT, source_id: BIGINT, source_start: INT, edits: INT>>"

_BLOCKS_PER_TASK = 8
# The first-seen features of a long document are collected in sections of this many words.
_SECTION_WORDS = 2000
# A group's features are hash-partitioned into one bucket per this many members.
_MEMBERS_PER_BUCKET = 2048


def _join_excerpts(
    assignments: DataFrame, texts: DataFrame, spans: SpanConfig
) -> DataFrame:
    def extract_batch_excerpts(batch: pa.RecordBatch) -> list:
        words, (cells, bounds) = Words.of(
            batch["text"], WHITESPACE_TRANSLATION
        ), from_list_array(batch["cells"])
        documents = zip(
            np.split(words.hashes(), words.bounds[1:-1]), np.split(cells, bounds[1:-1])
        )
        excerpts = np.concatenate(
            [
                extract_excerpts(hashes, doc_cells, spans)
                for hashes, doc_cells in documents
            ]
        )
        ranks = np.repeat(batch["rank"].to_numpy(), np.diff(bounds))
        return [
            ranks,
            cells,
            to_binary_array(excerpts, spans.width * np.arange(len(cells) + 1)),
        ]

    cells_by_doc = checkpoint_reliably(
        assignments.groupBy("row_key", "rank").agg(F.collect_set("cell").alias("cells"))
    )
    member_texts = texts.join(broadcast_if_small(cells_by_doc), "row_key")
    excerpts = map_slices(
        member_texts, extract_batch_excerpts, "rank BIGINT, cell INT, excerpt BINARY"
    )
    return assignments.join(excerpts.dropDuplicates(["rank", "cell"]), ["rank", "cell"])


def _excerpts_to_matrix(excerpts: pa.Array, spans: SpanConfig) -> np.ndarray:
    return from_binary_array(excerpts, WIDE_CODE_DTYPE)[0].reshape(-1, spans.width)


def _searched(tiles: DataFrame, n_tasks: int, spans: SpanConfig) -> DataFrame:
    """Align the queries in each `tile` with its source rows (`holds`).

    Return each query's matched `passages` and its still unmatched seeds (`sought`).
    """
    schema = f"crowd BIGINT, rank BIGINT, cell INT, row_key {ROW_KEY_TYPE}, passages {PASSAGES_TYPE}, sought ARRAY<INT>"
    output_schema = arrow_schema(schema)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        (rows,) = (
            bucket.sort_by([("rank", "ascending"), ("cell", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        seed_positions, bounds = from_list_array(rows["sought"])
        query_seeds = ragged_indices(np.diff(bounds))[0], seed_positions
        search = ExcerptSearch(
            _excerpts_to_matrix(rows["excerpt"], spans),
            rows["tile"].to_numpy(),
            query_seeds,
            spans,
        )
        offsets = (rows["cell"].to_numpy() - spans.margin).tolist()
        doc_ids = rows["row_key"].field(0).to_pylist()
        passages: list[list[tuple]] = [[] for _ in offsets]
        for row, source, match in search.passages(
            rows["rank"].to_numpy(), rows["holds"].to_numpy(False)
        ):
            extent = offsets[row] + match.start, offsets[row] + match.end
            passages[row].append(
                (
                    *extent,
                    doc_ids[source],
                    offsets[source] + match.source_start,
                    match.edits,
                )
            )
        unmatched_seeds = to_list_array(
            search.is_open.nonzero()[1].astype(np.int32),
            sizes_to_offsets(search.is_open.sum(axis=1)),
        )
        result = to_record_batch(
            [*rows.select(output_schema.names[:4]).columns, passages, unmatched_seeds],
            output_schema,
        )
        return pa.table(result.filter(np.diff(bounds) > 0))

    # Alignment is CPU-heavy even on small inputs, so the partition count must not depend on data size.
    bucketed = tiles.withColumn("lot", F.pmod("tile", n_tasks))
    partitioned = bucketed.repartition(
        compute_num_partitions(tiles.sparkSession, n_tasks, 1), "lot"
    )
    return checkpoint_reliably(
        partitioned.groupBy("lot").applyInArrow(search_bucket, schema)
    )


def _filter_alignment_candidates(
    queries: DataFrame, members: DataFrame, spans: SpanConfig
) -> DataFrame:
    """Keep the `queries` that could align with a source containing every feature of their group's earlier `members`."""
    features_ddl = "crowd BIGINT, rank BIGINT, section BIGINT, new ARRAY<BIGINT>"
    features_schema = arrow_schema(features_ddl)

    def deduplicate_and_bucket_features(batch: pa.RecordBatch) -> list:
        values = features(_excerpts_to_matrix(batch["excerpt"], spans))
        group_hashes = mix(batch["crowd"].to_numpy().view(np.uint64)).view(np.int64)
        rows, positions = np.nonzero(
            is_first_occurrence(values ^ group_hashes[:, None]) & (values != 0)
        )
        buckets = (values[rows, positions] >> 1) % batch["n_buckets"].to_numpy()[rows]
        order = np.lexsort((buckets, rows))
        starts = find_run_starts(rows, buckets[order])
        feature_lists = to_list_array(
            values[rows, positions[order]], np.append(starts, len(rows))
        )
        return [
            *batch.select(features_schema.names[:3]).take(rows[starts]).columns,
            feature_lists,
            buckets[order[starts]],
        ]

    def keep_first_occurrences(bucket: pa.Table) -> pa.Table:
        (sorted_batch,) = (
            bucket.sort_by([("rank", "ascending"), ("section", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        values, bounds = from_list_array(sorted_batch["new"])
        first_indices = np.flatnonzero(is_first_occurrence(values))
        new_features = to_list_array(
            values[first_indices], first_indices.searchsorted(bounds)
        )
        return pa.table(
            to_record_batch(
                [*sorted_batch.select(features_schema.names[:3]).columns, new_features],
                features_schema,
            )
        )

    def filter_candidates(batch: pa.RecordBatch) -> list:
        new_features, bounds = from_list_array(batch["new"])
        rows = zip(
            _excerpts_to_matrix(batch["excerpt"], spans),
            batch["sought"].to_pylist(),
            np.split(new_features, bounds[1:-1]),
        )
        return (
            batch.select(query_cols)
            .filter([may_have_source(*row, spans) for row in rows])
            .columns
        )

    section = F.floor(F.col("cell") / _SECTION_WORDS).alias("section")
    query_cols = queries.columns
    n_buckets = F.ceil(F.col("n_members") / _MEMBERS_PER_BUCKET).alias("n_buckets")
    sorted_members = members.select(
        "crowd", "rank", section, n_buckets, "excerpt"
    ).sortWithinPartitions(features_schema.names[:3])
    bucketed_features = map_slices(
        sorted_members,
        deduplicate_and_bucket_features,
        f"{features_ddl}, bucket BIGINT",
        "excerpt",
    )
    first_occurrences = bucketed_features.groupBy("crowd", "bucket").applyInArrow(
        keep_first_occurrences, features_ddl
    )
    section_features = first_occurrences.groupBy("crowd", "rank", "section").agg(
        F.flatten(F.collect_list("new")).alias("new")
    )
    queries_with_features = queries.select("*", section).join(
        section_features, ["crowd", "rank", "section"], "left"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
    return map_slices(queries_with_features, filter_candidates, schema, "excerpt")


def _join_group_sizes(
    rows: DataFrame, group_sizes: DataFrame, how: str = "inner"
) -> DataFrame:
    return broadcast_or_salted_join(
        rows,
        group_sizes,
        "crowd",
        lambda: hot_keys(group_sizes, "crowd", F.col("n_members")),
        how,
    )


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("row_key", "cell"), n_partitions)


def _all_partition_ids(n_partitions: Column) -> Column:
    return F.sequence(F.lit(0), n_partitions - 1)


def _search_tiles(
    queries: DataFrame,
    members: DataFrame,
    group_sizes: DataFrame,
    spans: SpanConfig,
    tile_size: int,
) -> DataFrame:
    """Search each group in tiles, one per pair of query partition (`party`) and member partition (`part`)."""
    group_counts = checkpoint_reliably(
        queries.groupBy("crowd")
        .agg(F.count("*").alias("n_strays"))
        .join(group_sizes, "crowd")
    )
    n_query_partitions, n_source_partitions = (
        F.ceil(F.col(count_col) / tile_size) for count_col in ("n_strays", "n_members")
    )
    query_rows = _join_group_sizes(queries, group_counts).withColumns(
        {"party": _hash_partition_id(n_query_partitions), "holds": F.lit(False)}
    )
    source_rows = _join_group_sizes(members, group_counts).withColumns(
        {"part": _hash_partition_id(n_source_partitions), "sought": F.array()}
    )
    tiles = query_rows.withColumn(
        "part", F.explode(_all_partition_ids(n_source_partitions))
    ).unionByName(
        source_rows.withColumn(
            "party", F.explode(_all_partition_ids(n_query_partitions))
        )
    )
    n_tiles = group_counts.agg(F.sum(n_query_partitions * n_source_partitions)).first()[
        0
    ]
    return _searched(
        tiles.withColumn("tile", F.xxhash64("crowd", "party", "part")), n_tiles, spans
    )


def find_edited_passages(
    assignments: DataFrame, texts: DataFrame, spans: SpanConfig, block_size: int
) -> DataFrame:
    """Return `row_key` and `passages`, covering every query seed that lies in a passage matching an earlier member.

    `assignments` is the checkpointed output of `shared_stretches.assign_candidate_groups`, and `texts` has
    `row_key` and `text`.
    """
    with interim() as temp_checkpoint:
        members = temp_checkpoint(_join_excerpts(assignments, texts, spans)).withColumn(
            "holds", F.lit(True)
        )
        return _search_group_passages(members, assignments, spans, block_size)


def _search_group_passages(
    members: DataFrame, assignments: DataFrame, spans: SpanConfig, block_size: int
) -> DataFrame:
    """Search within blocks, then in tiles for any unresolved queries, and return the checkpointed results."""
    group_sizes = assignments.groupBy("crowd").agg(F.count("*").alias("n_members"))
    group_sizes = checkpoint_reliably(
        group_sizes.filter(F.col("n_members") > block_size)
    )
    n_blocks = F.ceil(F.coalesce("n_members", F.lit(1)) / block_size)
    rows_per_task = _BLOCKS_PER_TASK * block_size
    block_ids = F.when(F.col("leads"), _all_partition_ids(n_blocks)).otherwise(
        F.array(_hash_partition_id(n_blocks))
    )
    block_members = _join_group_sizes(members, group_sizes, "left").withColumn(
        "block", F.explode(block_ids)
    )
    matches = _searched(
        block_members.withColumn("tile", F.xxhash64("crowd", "block")),
        assignments.count() // rows_per_task + 1,
        spans,
    )

    unresolved = checkpoint_reliably(
        _join_group_sizes(matches.filter("size(sought) > 0"), group_sizes).select(
            "crowd", "rank", "cell", "sought"
        )
    )
    if not unresolved.isEmpty():
        queries = members.drop("sought").join(
            broadcast_if_small(unresolved), ["crowd", "rank", "cell"]
        )
        # Only prune groups whose queries exceed one partition; the others shuffle each member just once anyway.
        hot_groups = (
            unresolved.groupBy("crowd").count().filter(F.col("count") > rows_per_task)
        )
        hot_groups = checkpoint_reliably(
            group_sizes.join(hot_groups, "crowd", "left_semi")
        )
        if not hot_groups.isEmpty():
            regular_queries = (
                _join_group_sizes(queries, hot_groups, "left")
                .filter("n_members IS NULL")
                .drop("n_members")
            )
            hot_queries = _join_group_sizes(queries, hot_groups).drop("n_members")
            queries = checkpoint_reliably(
                regular_queries.unionByName(
                    _filter_alignment_candidates(
                        hot_queries, _join_group_sizes(members, hot_groups), spans
                    )
                )
            )
        if not queries.isEmpty():
            matches = matches.union(
                _search_tiles(queries, members, group_sizes, spans, rows_per_task)
            )
    return matches.select("row_key", "passages")
