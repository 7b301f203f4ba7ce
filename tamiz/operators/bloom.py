"""Sharded Bloom filters for approximate membership tests on sets of any size."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.broadcasts import fits_broadcast

MEMBERS_PER_SHARD = 2_000_000

# Together these give a false positive rate of about 1 in 1,700.
_BITS_PER_MEMBER = 16
_NUM_HASHES = 8
_BATCHES_PER_PACKET = 100


def _bit_positions(hashes: np.ndarray, n_bits: int) -> Iterator[np.ndarray]:
    """Derive bit positions from the two halves of each hash by double hashing (Kirsch and Mitzenmacher, 2006)."""
    return (
        ((hashes & 0xFFFFFFFF) + i * (hashes >> 32 | 1)) % n_bits
        for i in range(_NUM_HASHES)
    )


def _filter_dimensions(n_members: int) -> tuple[int, int]:
    """Return the number of shards and the number of bits in each shard's filter."""
    n_shards = max(math.ceil(n_members / MEMBERS_PER_SHARD), 1)
    return n_shards, _BITS_PER_MEMBER * (n_members // n_shards + 64)


def _build_filters(members: DataFrame, n_shards: int, n_bits: int) -> DataFrame:
    """Build a Bloom filter over `digest` for each non-empty `shard`, stored as packed `bits`."""

    def group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_PACKET):
            hashes = np.unique(pa.Table.from_batches(chunk)["digest"].to_numpy())
            hashes = hashes[np.argsort(hashes % n_shards)]
            shards, offsets = np.unique(hashes % n_shards, return_index=True)
            shard_hashes = pa.ListArray.from_arrays(
                np.append(offsets, len(hashes)), hashes
            )
            yield pa.record_batch({"shard": shards, "hashes": shard_hashes})

    def build_shard_filter(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(n_bits, bool)
        for batch in batches:
            for positions in _bit_positions(
                batch["hashes"].flatten().to_numpy(), n_bits
            ):
                bits[positions] = True
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]}
        )

    sharded = members.select("digest").mapInArrow(
        group_by_shard, "shard BIGINT, hashes ARRAY<BIGINT>"
    )
    return sharded.groupBy("shard").applyInArrow(
        build_shard_filter, "shard BIGINT, bits BINARY"
    )


def screen(
    candidates: DataFrame, members: DataFrame, n_members: int, output: str
) -> DataFrame:
    """Flag the `candidates` whose `digest`, a non-null 64-bit hash, may be in `members`.

    There are no false negatives. `n_members` need only be an upper bound, and sizes the filters so that
    each fits in one task. Candidates should be distinct. Members are not shuffled row by row: each task
    deduplicates its hashes and sends them to each shard as an array.
    """
    n_shards, n_bits = _filter_dimensions(n_members)

    def probe_shard(shard_candidates: pa.Table, shard_filter: pa.Table) -> pa.Table:
        packed_bits = (
            shard_filter["bits"][0].as_py() if len(shard_filter) else bytes(n_bits // 8)
        )
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        hits = np.all(
            [
                bits[positions]
                for positions in _bit_positions(
                    shard_candidates["digest"].to_numpy(), n_bits
                )
            ],
            axis=0,
        )
        return shard_candidates.drop_columns("shard").append_column(
            output, pa.array(hits)
        )

    filters = _build_filters(members, n_shards, n_bits)
    candidates_by_shard = candidates.withColumn(
        "shard", F.pmod("digest", n_shards)
    ).groupBy("shard")
    schema = f"{candidates.schema.toDDL()}, {output} BOOLEAN"
    return candidates_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
        probe_shard, schema
    )


def bloom_prefilter(
    rows: DataFrame, members: DataFrame, key: str, n_members: int
) -> DataFrame:
    """Drop nearly all `rows` whose `key` is not in `members`, to reduce the input to a shuffle join.

    The filters are broadcast, so `rows` is not shuffled. If they are too large to broadcast, `rows` is returned as is.
    """
    n_shards, n_bits = _filter_dimensions(n_members)
    if not fits_broadcast(rows.sparkSession, n_shards * n_bits // 8):
        return rows
    packed_bits = np.zeros((n_shards, n_bits // 8), np.uint8)
    for shard, bits in _build_filters(
        members.select(F.xxhash64(key).alias("digest")), n_shards, n_bits
    ).collect():
        packed_bits[shard] = np.frombuffer(bits, np.uint8)
    filters = rows.sparkSession.sparkContext.broadcast(packed_bits)

    @F.arrow_udf("boolean")
    def may_be_member(digests: pa.Array) -> pa.Array:
        hashes = digests.to_numpy()
        shards = hashes % n_shards
        bits = [
            filters.value[shards, pos >> 3] & 128 >> (pos & 7)
            for pos in _bit_positions(hashes, n_bits)
        ]
        return pa.array(np.all(bits, axis=0))

    # Mark the UDF nondeterministic so the optimizer does not propagate the filter to every table joined on the key.
    return rows.filter(may_be_member.asNondeterministic()(F.xxhash64(key)))
