"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Deduplicate documents with identical shingle sets, so exact copies add no further work.
2. Use an inverted index on sketch values to assign overlapping documents to candidate groups.
3. Within each group, filter candidates with union sketches and verify edges with full shingle sets.
4. Compute the connected components of the edges.

Candidate pairs are never materialized. Each task gets a bounded block and returns at most one edge per document.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.batches import ROW_KEY_TYPE, map_slices, row_key, select_texts
from tamiz.llm.checkpoints import checkpoint_reliably, broadcast_or_salted_join
from tamiz.llm.components import connected_components
from tamiz.llm.kernels.arrays import from_list_array
from tamiz.llm.kernels.similarity import SimilarityConfig, parities
from tamiz.operators.broadcasts import broadcast_if_small
from tamiz.operators.skew import count_and_find_hot_keys, hot_keys, salted_join

BLOCK_SIZE = 256

# A document uses one block slot per this many shingles, which bounds task memory.
_SHINGLES_PER_SLOT = 2048
# A bitmap is up to 16x smaller than its set, so a task can prefilter a superblock (`district`) of 16 blocks.
_BLOCKS_PER_SUPERBLOCK = 16
# A document's role in a tile (a task's unit of work): block member, group representative or probe.
_RESIDENT, _HUB, _VISITOR = range(3)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = similarity.shingle_sets(batch["text"])
        sketches = [values[: similarity.sketch_size] for values in shingle_sets]
        return [
            batch["row_key"],
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            sketches,
        ]

    return map_slices(
        texts,
        sketch_batch,
        f"row_key {ROW_KEY_TYPE}, size BIGINT, set_digest BINARY, values ARRAY<BIGINT>",
    )


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute each candidate's full shingle set, which is cheaper than storing the sets of all documents."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = similarity.shingle_sets(batch["text"])
        return [
            batch["node"],
            batch["doc_id"],
            list(map(len, shingle_sets)),
            shingle_sets,
        ]

    candidates = checkpoint_reliably(candidates.select("row_key", "node"))
    schema = "node BIGINT, doc_id BIGINT, size BIGINT, values ARRAY<BIGINT>"
    shingle_sets = checkpoint_reliably(
        map_slices(
            texts.join(broadcast_if_small(candidates), "row_key"), shingle_batch, schema
        )
    )
    has_duplicate_rows = shingle_sets.count() > candidates.count()
    return (
        checkpoint_reliably(shingle_sets.dropDuplicates(["node"]))
        if has_duplicate_rows
        else shingle_sets
    )


def _build_candidate_groups(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Return `node` and `leader` rows such that any two sets sharing `min_overlap` of their `values` share a leader.

    Uses prefix filtering: such sets must co-occur in the posting list of one of their rarest values,
    meaning all but the `min_overlap - 1` most frequent. This excludes widely quoted passages. Posting
    lists with the same minimum node are merged, with that node as leader. `max_shared` is an upper
    bound on a node's overlap with any set it first co-occurs with in that group, and `typicality` is
    high when even the node's rarest values are frequent.
    """
    postings = sets.select("node", "size", F.explode("values").alias("value"))
    value_stats = postings.groupBy("value").agg(
        F.count("*").alias("holders"), F.min("node").alias("leader")
    )
    value_stats = checkpoint_reliably(value_stats.filter("holders > 1"))
    shared_values = (
        salted_join(
            postings,
            value_stats,
            "value",
            hot_keys(value_stats, "value", F.col("holders")),
        )
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "value", "leader"))).alias(
                "shared"
            )
        )
    )
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    prefix_postings = shared_values.select(
        "node", "size", F.size("shared").alias("n_shared"), F.posexplode(prefix)
    )
    return prefix_postings.groupBy(
        "node", "size", F.col("col.leader").alias("leader")
    ).agg(
        F.max(F.col("n_shared") - F.col("pos")).alias("max_shared"),
        F.sum("col.holders").alias("typicality"),
    )


def _slot_count() -> Column:
    return F.ceil(F.col("size") / _SHINGLES_PER_SLOT)


def _with_group_totals(members: DataFrame, key: str) -> DataFrame:
    """Add the row count (`n_members`) and total slot count (`places`) of each `key` group."""
    totals = checkpoint_reliably(
        members.groupBy(key).agg(
            F.count("*").alias("n_members"), F.sum(_slot_count()).alias("places")
        )
    )
    return broadcast_or_salted_join(
        members, totals, key, lambda: hot_keys(totals, key, F.col("n_members"))
    )


def _compared(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster the sets in each `tile`, returning each one's minimum connected id and whether it connects to the hub."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("role", "descending"), ("node", "ascending")])
        roles = tile["role"].to_numpy()
        doc_ids = tile["doc_id"].to_numpy()
        labels = similarity.link(
            *from_list_array(tile["values"].combine_chunks()), np.sum(roles == _VISITOR)
        )
        min_doc_ids = np.full(len(tile), doc_ids.max())
        np.minimum.at(min_doc_ids, labels, doc_ids)
        result_columns = {
            "linked_id": min_doc_ids[labels],
            "at_hub": np.isin(labels, labels[roles == _HUB]),
        }
        return pa.table(
            {name: tile[name] for name in ("tile", "node", "doc_id")} | result_columns
        )

    schema = "tile BIGINT, node BIGINT, doc_id BIGINT, linked_id BIGINT, at_hub BOOLEAN"
    # Each tile is expensive, so repartition to spread the work even if a single task produced them all.
    return checkpoint_reliably(
        tiles.repartition("tile").groupBy("tile").applyInArrow(cluster_tile, schema)
    )


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Split each candidate group by set size into blocks of about `block_size` slots, grouped into superblocks."""
    banded = members.withColumn("band", F.struct("leader", "size"))
    bands = banded.groupBy("band").agg(F.sum(_slot_count()).alias("places"))
    slot_offset = F.sum("places").over(
        Window.partitionBy("band.leader").orderBy("band.size")
    ) - F.col("places")
    bands = checkpoint_reliably(bands.withColumn("before", slot_offset))
    block_index = F.floor(
        (F.col("before") + F.pmod(F.xxhash64("node"), "places")) / block_size
    )
    with_offsets = broadcast_or_salted_join(
        banded, bands, "band", lambda: hot_keys(bands, "band", F.col("places"))
    )
    superblock_id = F.xxhash64(
        "leader", F.floor(block_index / _BLOCKS_PER_SUPERBLOCK)
    ).alias("district")
    return with_offsets.select(
        *members.columns,
        F.xxhash64("leader", block_index).alias("block"),
        superblock_id,
    )


def _prefilter_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Use parity bitmaps to select the rows that need a full-set comparison.

    Returns each probe paired with every other block that may contain a match, plus those candidate matches.
    """

    def compute_bitmaps(batch: pa.RecordBatch) -> list:
        values, offsets = from_list_array(batch["values"])
        return [
            batch["node"],
            batch["size"],
            list(map(parities, np.split(values, offsets[1:-1]))),
        ]

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        nodes, roles, blocks, sizes = (
            tile[name].to_numpy() for name in ("node", "role", "block", "size")
        )
        probe_rows = np.flatnonzero(roles == _VISITOR)
        member_rows = np.flatnonzero(roles == _RESIDENT)
        sides = (
            (tile["parities"].take(side).to_pylist(), sizes[side])
            for side in (probe_rows, member_rows)
        )
        probe_blocks = []
        is_candidate = np.zeros(len(tile), bool)
        for probe, hits in similarity.screen(*itertools.chain(*sides)):
            candidate_rows = member_rows[hits][
                blocks[member_rows[hits]] != blocks[probe_rows[probe]]
            ]
            is_candidate[candidate_rows] = True
            probe_blocks += [
                (probe_rows[probe], block)
                for block in np.unique(blocks[candidate_rows])
            ]
        rows, target_blocks = (
            np.array(
                [
                    *probe_blocks,
                    *zip(np.flatnonzero(is_candidate), blocks[is_candidate]),
                ],
                np.int64,
            )
            .reshape(-1, 2)
            .T
        )
        return pa.table(
            {
                "node": nodes[rows],
                "role": roles[rows],
                "block": target_blocks,
                "size": sizes[rows],
            }
        )

    tiles = checkpoint_reliably(tiles)
    bitmaps = checkpoint_reliably(
        map_slices(
            shingle_sets,
            compute_bitmaps,
            "node BIGINT, size BIGINT, parities BINARY",
            "values",
        )
    )
    with_bitmaps = broadcast_or_salted_join(
        tiles, bitmaps, "node", lambda: count_and_find_hot_keys(tiles, "node")
    ).repartition("tile")
    candidates = with_bitmaps.groupBy("tile").applyInArrow(
        prefilter_tile, "node BIGINT, role INT, block BIGINT, size BIGINT"
    )
    return checkpoint_reliably(candidates.distinct())


def _find_large_group_edges(
    large_groups: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Find the edges within candidate groups that are too large for one block.

    The groups are first refined using full shingle sets. Each block is then compared internally and
    against the group's most typical member, its hub, which connects any number of near-duplicates in
    linear time. Documents not connected to the hub probe the superblocks that could contain a match,
    using compact bitmaps. Full sets are shuffled again only where the bitmaps cannot rule out an edge.
    """
    shingle_sets = checkpoint_reliably(
        shingle_sets.join(
            broadcast_if_small(large_groups.select("node")), "node", "left_semi"
        )
    )
    members = _build_candidate_groups(shingle_sets, _min_overlap(similarity))
    max_match_size = F.floor(
        F.col("max_shared") * (100 + similarity.percent) / similarity.percent
    ) - F.col("size")
    members = checkpoint_reliably(
        _assign_blocks(
            checkpoint_reliably(members.withColumn("reach", max_match_size)), block_size
        )
    )
    blocks = members.groupBy("leader", "district", "block").agg(
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        F.max(F.struct("typicality", "node")).alias("most_typical"),
    )
    blocks = checkpoint_reliably(
        blocks.withColumn(
            "hub", F.max("most_typical").over(Window.partitionBy("leader"))["node"]
        )
    )

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        assignments = checkpoint_reliably(assignments)
        return _compared(
            broadcast_or_salted_join(
                assignments,
                shingle_sets,
                "node",
                lambda: count_and_find_hot_keys(assignments, "node"),
            ),
            similarity,
        )

    block_edges = compare_tiles(
        _assign_tile_role(members, "block", "node", _RESIDENT).union(
            _assign_tile_role(blocks, "block", "hub", _HUB)
        )
    )
    unmatched = broadcast_if_small(
        block_edges.filter("NOT at_hub").selectExpr("tile AS block", "node")
    )
    superblock_probes = _join_candidate_superblocks(
        members.join(unmatched, ["block", "node"], "left_semi"), blocks
    )
    if superblock_probes.isEmpty():
        return block_edges
    candidates = _prefilter_tiles(
        _build_probe_tiles(
            superblock_probes, members, "district", block_size * _BLOCKS_PER_SUPERBLOCK
        ),
        shingle_sets,
        similarity,
    )
    if candidates.isEmpty():
        return block_edges
    block_probes, block_members = (
        candidates.filter(F.col("role") == role) for role in (_VISITOR, _RESIDENT)
    )
    return block_edges.union(
        compare_tiles(
            _build_probe_tiles(block_probes, block_members, "block", block_size)
        )
    )


def _join_candidate_superblocks(unmatched: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each unmatched node to the superblocks in its group that pass the size filter and have other blocks."""
    superblocks = blocks.groupBy("leader", "district").agg(
        F.min("min_size").alias("min_size"),
        F.max("max_reach").alias("max_reach"),
        F.collect_list("block").alias("all"),
    )
    probes = broadcast_or_salted_join(
        unmatched.drop("district"),
        superblocks,
        "leader",
        lambda: count_and_find_hot_keys(unmatched, "leader"),
    )
    return checkpoint_reliably(
        probes.filter(
            "all != array(block) AND min_size <= reach AND size <= max_reach"
        ).drop("all")
    )


def _build_probe_tiles(
    probes: DataFrame, members: DataFrame, place: str, capacity: int
) -> DataFrame:
    """Bucket each block's or superblock's probes into tiles of about `capacity` slots, replicating its members to each.

    `place` names the block or superblock column to group by.
    """
    bucket = F.pmod(F.xxhash64("node"), F.ceil(F.col("places") / capacity))
    tiled_probes = _with_group_totals(probes, place).withColumn(
        "tile", F.xxhash64(place, bucket)
    )
    tiled_members = members.join(
        broadcast_if_small(
            checkpoint_reliably(tiled_probes.select(place, "tile").distinct())
        ),
        place,
    )
    return _assign_tile_role(tiled_probes, "tile", "node", _VISITOR, "block").union(
        _assign_tile_role(tiled_members, "tile", "node", _RESIDENT, "block")
    )


def _assign_tile_role(
    rows: DataFrame, tile: str, node: str, role: int, *extra_cols: str
) -> DataFrame:
    return rows.select(
        F.col(tile).alias("tile"),
        F.col(node).alias("node"),
        F.lit(role).alias("role"),
        *extra_cols,
    )


def _min_overlap(similarity: SimilarityConfig) -> Column:
    return F.ceil(F.col("size") * similarity.percent / 100)


def _find_duplicate_edges(
    texts: DataFrame,
    distinct_sketches: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return enough verified edges between distinct sets to preserve the similarity graph's connected components."""
    min_overlap = F.least(
        _min_overlap(similarity), F.lit(similarity.least_sketch_overlap())
    )
    members = checkpoint_reliably(
        _build_candidate_groups(distinct_sketches, min_overlap).select(
            "leader", "node", "size"
        )
    )
    members = checkpoint_reliably(
        _with_group_totals(members, "leader").filter("n_members > 1")
    )
    shingle_sets = _compute_shingle_sets(
        texts,
        distinct_sketches.join(
            broadcast_if_small(members.select("node")), "node", "left_semi"
        ),
        similarity,
    )
    is_large_group = F.col("places") > block_size
    assignments = broadcast_if_small(
        _assign_tile_role(members.filter(~is_large_group), "leader", "node", _RESIDENT)
    )
    edges = _compared(shingle_sets.join(assignments, "node"), similarity)
    if not members.filter(is_large_group).isEmpty():
        edges = edges.union(
            _find_large_group_edges(
                members.filter(is_large_group), shingle_sets, similarity, block_size
            )
        )
    return edges.select("doc_id", "linked_id")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Words are split on ASCII whitespace, ignoring ASCII case; a text shorter than a shingle forms a
    single shingle. `component_id` is the smallest id in a document's connected component, and the
    document with that id is kept. The similarity threshold is inclusive. `block_size` bounds the
    work per task and never affects the result.

    Null texts and texts without words match nothing. Rows with a null id also match nothing, and are
    kept with a null component. Rows that share an id count as one document with several texts, and
    duplicate rows get identical results. A very long text is shingled in full and uses more block slots.
    """
    texts = select_texts(docs, row_key())
    sketches = checkpoint_reliably(_compute_sketches(texts, similarity))
    is_matchable = F.expr("size > 0 AND row_key.doc_id IS NOT NULL")
    by_digest = sketches.filter(is_matchable).groupBy("set_digest", "size")
    distinct_sketches = by_digest.agg(
        F.min("row_key").alias("row_key"),
        F.first("values").alias("values"),
        F.count("*").alias("n"),
    )
    distinct_sketches = checkpoint_reliably(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    components = connected_components(
        _find_duplicate_edges(texts, distinct_sketches, similarity, block_size)
    ).toDF("first_id", "component")
    digest_components = distinct_sketches.selectExpr(
        "set_digest", "row_key.doc_id AS first_id"
    )
    digest_components = digest_components.join(
        broadcast_if_small(components), "first_id", "left"
    )
    hot_digests = hot_keys(distinct_sketches, "set_digest", F.col("n"))
    rows = sketches.drop("values")
    with_components = salted_join(
        rows.filter(is_matchable), digest_components, "set_digest", hot_digests
    )
    component_id = F.coalesce("component", "first_id", "row_key.doc_id")
    return with_components.unionByName(
        rows.filter(~is_matchable), allowMissingColumns=True
    ).select(
        "row_key.doc_id",
        "row_key",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("row_key.doc_id")).alias("kept"),
    )
