"""Tests that a replay minimises micro-batches, since a scoring stream reads the full vocabulary in each one."""

import pytest

from tamiz.sources.replay import replay_table
from tamiz.sources.tables import Tables


@pytest.mark.parametrize(
    ("n_files", "rows_per_batch"), [(10, [4, 4, 2]), (6, [2, 2, 2]), (4, [1, 1, 1, 1])]
)
def test_replay_minimises_micro_batches_but_uses_at_least_three(
    spark, tmp_path, out, n_files, rows_per_batch
):
    catalog = Tables(spark, str(tmp_path))
    columns = (
        "id AS submission_id",
        "'' AS text",
        "int(id) AS stars",
        "id AS product_id",
        "'' AS product_category",
    )
    timestamps = "now() AS submitted_at", "now() AS received_at"
    spark.range(0, n_files, 1, n_files).selectExpr(*columns, *timestamps).write.parquet(
        f"{tmp_path}/submissions.parquet"
    )
    writer = (
        replay_table(catalog, "submissions", out)
        .writeStream.format("noop")
        .option("checkpointLocation", f"{out}/state")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == rows_per_batch
