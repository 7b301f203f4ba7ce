"""Tests for the distributed building blocks: lookup joins, row numbering, shards and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tamiz import cluster
from tamiz.operators import shards
from tamiz.operators.broadcasts import (
    BROADCAST_SETTING,
    broadcast_limit,
    flat_size_bytes,
    measure_size_bytes,
)
from tamiz.operators.lookup import Lookup
from tamiz.operators.ranking import number_rows, number_within
from tamiz.operators.rounds import Schedule, stored_rounds
from tamiz.operators.skew import ROWS_PER_SALT_SETTING
from tests.comparing import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_share_of_one_task(rows) -> float:
    partition_sizes = [
        size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def facts(spark):
    """Skewed fact table with 25% each of a matched hot key, an unmatched 200-byte hot key, nulls and rare keys."""
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "array('10', repeat('x', 200), NULL, string(id div 4))[id % 4] AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 10_000, 2).selectExpr("string(id) AS key", "id AS value")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_matches_plain_join_and_salts_hot_keys(
    facts, table, configured, nothing_fits_a_broadcast, how
):
    with configured(NO_COALESCE_CONF | {ROWS_PER_SALT_SETTING: "20"}):
        lookup = Lookup.of(table, "key")
        assert not lookup.is_small
        assert_same_rows(lookup.join(facts, how), facts.join(table, "key", how))
        assert largest_share_of_one_task(lookup.join(facts, how)) < 0.15
        assert largest_share_of_one_task(facts.join(table, "key", how)) > 0.25


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_split_by_frequency_matches_plain_join(facts, table, configured, how):
    table = table.withColumn("seen", F.expr("nullif(100000 DIV (value + 1), 10)"))
    with configured({BROADCAST_SETTING: "20000"}):
        assert_same_rows(
            Lookup.of(table, "key", frequency="seen").join(facts, how),
            facts.join(table, "key", how),
        )


def test_lookup_with_key_counts_skips_sampling(
    spark, facts, configured, nothing_fits_a_broadcast
):
    lookup = Lookup.of(facts.dropna().groupBy("key").count(), "key", uses="count")
    facts.sample = None
    with configured(NO_COALESCE_CONF | {ROWS_PER_SALT_SETTING: "20"}):
        assert (
            largest_share_of_one_task(
                lookup.join(facts).filter("count IS DISTINCT FROM 0")
            )
            < 0.15
        )


@pytest.mark.parametrize(("width", "is_shuffled"), [(1, False), (1000, True)])
def test_small_fact_join_shuffles_only_for_wide_lookup_rows(
    spark, table, configured, capsys, width, is_shuffled
):
    table = table.withColumn("wide", F.repeat("key", width))
    facts_df = spark.range(100).selectExpr("string(id) AS key")
    with configured(
        {BROADCAST_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lookup = Lookup.of(table, "key")
        assert not lookup.is_small
        joined_df = lookup.join(facts_df)
        joined_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
    assert_same_rows(joined_df, facts_df.join(table, "key", "left"))


def test_measured_size_includes_nested_columns(spark):
    flat_df = spark.range(10).selectExpr("id", "'four' AS word")
    nested_df = flat_df.selectExpr(
        "*",
        "array_repeat(named_struct('inner', map(word, repeat('x', 1000))), 5) AS deep",
    )
    assert measure_size_bytes(flat_df) == flat_size_bytes(10, 40, 2)
    assert 50_000 < measure_size_bytes(nested_df) < 55_000


@pytest.mark.parametrize(("heap_mb", "limit_mb"), [(768, 24), (65536, 128)])
def test_broadcast_limit_is_bounded_by_driver_heap(heap_mb, limit_mb):
    runtime = SimpleNamespace(
        getRuntime=lambda: SimpleNamespace(maxMemory=lambda: heap_mb * 2**20)
    )
    session = SimpleNamespace(
        conf={}, _jvm=SimpleNamespace(**{"java.lang.Runtime": runtime})
    )
    assert broadcast_limit(session) == limit_mb * 2**20


def test_row_numbering_matches_window_function_with_balanced_partitions(
    spark, configured
):
    df = spark.range(30_000).selectExpr(
        "id", "least(id % 10, 3) AS day", "xxhash64(id) AS score"
    )
    with configured(NO_COALESCE_CONF):
        global_df = number_rows(df, [F.desc("score")], "n", start=1)
        daily_df = number_within(df, "day", ["score"], "n")
        assert max(map(largest_share_of_one_task, (global_df, daily_df))) < 0.25
    assert_same_rows(
        global_df,
        df.withColumn("n", F.row_number().over(Window.orderBy(F.desc("score")))),
    )
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("day").orderBy("score"))
    )
    assert_same_rows(daily_df.select(expected_df.columns), expected_df)


def test_sum_over_many_shards_uses_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 2)
    with shards.shards_of(
        spark.range(1000).selectExpr("id AS review_id", "id"), count=9
    ) as sharded:
        total = sharded.sum(
            lambda batches: np.array(
                [1, sum(batch["id"].to_numpy().sum() for batch in batches)]
            )
        )
    assert total.tolist() == [9, sum(range(1000))]


def test_recomputed_shards_preserve_rows_and_order(spark):
    def checksum(batches) -> np.ndarray:
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.array([ids @ np.arange(len(ids))])

    shuffled_df = (
        spark.range(5000).selectExpr("id AS review_id", "id").repartition(7, F.rand())
    )
    with shards.shards_of(shuffled_df, count=8) as sharded:
        expected = sharded.sum(checksum)
        sharded.rows.unpersist(blocking=True)
        assert sharded.sum(checksum) == expected


def test_schedule_scales_rounds_and_replicas_equally_without_limit():
    assert [
        (schedule.rounds, schedule.copies)
        for schedule in (Schedule.of(10 * 4**n, 10) for n in range(16))
    ] == [(2**n, 2**n) for n in range(16)]
    rounds = [Schedule.of(n_rows, 10).rounds for n_rows in range(5000)]
    assert rounds == sorted(rounds) and rounds[0] == 1


def test_stored_rounds_read_disjoint_files_and_clean_up(spark):
    def collect_ids(part) -> list[int]:
        return [row.id for shard in part.rows.collect() for row in shard.rows]

    with stored_rounds(
        spark.range(900).selectExpr("id AS key", "id"), "key", Schedule.of(900, 100)
    ) as rounds:
        input_files = [
            path for part in rounds.in_turn for path in part.rows.inputFiles()
        ]
        assert [part.rows.count() for part in rounds.in_turn] == [3, 3, 3]
        assert sorted(input_files) == sorted(rounds.at_once.rows.inputFiles())
        assert (
            sorted(n for part in rounds.in_turn for n in collect_ids(part))
            == sorted(collect_ids(rounds.at_once))
            == [*range(900)]
        )
    assert not any(Path(path.removeprefix("file://")).exists() for path in input_files)


def test_output_dir_defaults_to_session_shared_dir(spark):
    shared_dir = spark.conf.get(
        cluster.SHARED_DIR_CONFIG_KEY, None
    ) or cluster.get_shared_dir(spark)
    assert shared_dir.rstrip("/") in cluster.resolve_output_dir(spark, None)


def test_local_session_falls_back_to_temp_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        cluster.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
