"""Tests that shards are balanced across tasks, since the slowest task determines a training round's duration."""

import pytest
from pyspark.sql import functions as F

from tamiz.operators.rounds import Schedule, stored_rounds


@pytest.mark.parametrize("shards_per_core", [2, 17])
def test_each_round_balances_shards_across_cores(spark, shards_per_core):
    cores = spark.sparkContext.defaultParallelism
    schedule = Schedule(shards=3 * (shards_per_core * cores + 1), rounds=3)
    df = spark.range(40 * schedule.shards).selectExpr("id AS key", "id")
    with stored_rounds(df, "key", schedule) as rounds:
        for round_shards in rounds.in_turn:
            partition_sizes = [
                n
                for _, n in round_shards.rows.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
            assert (len(partition_sizes), sum(partition_sizes)) == (
                cores,
                schedule.copies,
            )
            assert max(partition_sizes) == shards_per_core + 1
