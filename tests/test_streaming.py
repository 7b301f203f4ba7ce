"""Tests that streams recover from failures and give results independent of batching and arrival order."""

import json
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException

from tamiz.plans import streams
from tamiz.plans.inputs import Inputs
from tamiz.sources import versions
from tamiz.sources.replay import replay_table
from tamiz.sources.tables import SCHEMAS, Tables
from tamiz.sources.versions import Versions
from tamiz.streaming import batches, deliveries, submissions
from tamiz.streaming.batches import get_batch_versions
from tamiz.streaming.state import StateSize
from tests import awkward_data
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture
def after_two_crashes(spark, awkward_dir, out, monkeypatch):
    """Return a job runner that fails after publishing batch 0, fails before publishing batch 1, then succeeds."""
    original_publish = Versions.publish

    @contextmanager
    def failing_publish(output: Versions, number: int | None = None):
        with original_publish(output, number) as path:
            yield path
            if number == 1:
                raise OSError("crash")
        if number == 0:
            raise OSError("crash")

    def run_with_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(Versions, "publish", failing_publish)
            for _ in range(2):
                with pytest.raises(StreamingQueryException, match="crash"):
                    job(spark, awkward_dir, out)
        result_df = job(spark, awkward_dir, out)
        (stream_dir,) = Path(out).glob("*_stream")
        assert len(get_batch_versions(spark, str(stream_dir)).all()) == 3
        return result_df

    return run_with_restarts


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_audit,
        streams.stream_hourly_sentiment,
        streams.stream_leakage_watch,
    ],
)
def test_input_is_processed_exactly_once_across_restarts(
    after_two_crashes, awkward_dir, job
):
    assert_same_rows(
        after_two_crashes(job), run_reference_sql(job.__name__, awkward_dir)
    )


def read_latest_manifest(spark, table_dir: str) -> dict:
    return json.loads(
        Path(get_batch_versions(spark, table_dir).latest(), "manifest.json").read_text(
            "utf-8"
        )
    )


def read_stored_table(spark, table_dir: str) -> list[dict]:
    """Read and merge the base and delta files in the latest manifest without using the library's reader."""

    def read_part(kind: str, bucket: str, version: str, n_rows: int) -> list[dict]:
        part = pq.read_table(
            f"{table_dir}/{version}/{kind}/bucket={bucket}", partitioning=None
        )
        assert len(part) == n_rows
        return part.to_pylist()

    manifest = read_latest_manifest(spark, table_dir)
    base_rows = (
        row
        for bucket, part in manifest["bases"].items()
        for row in read_part("bases", bucket, *part)
    )
    rows_by_id = {row["review_id"]: row for row in base_rows}
    for bucket, parts in manifest["deltas"].items():
        for delta in (
            row for part in parts for row in read_part("deltas", bucket, *part)
        ):
            current = rows_by_id.get(
                delta["review_id"],
                dict.fromkeys(next(iter(rows_by_id.values()))) | {"status": "inserted"},
            )
            if current["line_id"] is None or current["line_id"] < delta["line_id"]:
                rows_by_id[delta["review_id"]] = (
                    current
                    | delta
                    | {"status": current["status"].replace("kept", "updated")}
                )
    return list(rows_by_id.values())


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a function that adds a file of delivery lines to a source directory and returns a stream over it."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def add_delivery(rows: list[tuple]):
        pq.write_table(
            awkward_data.to_arrow_table("delivery_lines", rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return spark.readStream.schema(SCHEMAS["delivery_lines"]).parquet(
            str(source_dir)
        )

    return add_delivery


def count_state_partitions(output_dir: str) -> int:
    return len(list(Path(output_dir).glob("*_stream/progress/state/0/[0-9]*")))


@pytest.mark.parametrize("cores", [2, 64])
def test_state_partition_count_depends_on_expected_keys_not_cores(
    spark, awkward_dir, out, monkeypatch, cores
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    hourly_df = streams.stream_hourly_sentiment(
        spark, awkward_dir, out, expected_keys=52_000_000
    )
    assert (
        count_state_partitions(out) == 11
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )
    assert_same_rows(
        hourly_df, run_reference_sql("stream_hourly_sentiment", awkward_dir)
    )


def test_state_sized_from_backlog_includes_headroom(spark):
    assert StateSize.of_backlog(spark.range(0)).partitions == 8
    assert (
        StateSize.of_backlog(spark.range(9_000_000), spark.range(1_000_000)).partitions
        == 20
    )


def test_warns_when_state_exceeds_partition_capacity(spark, awkward_dir, out, caplog):
    stream_df = replay_table(Tables(spark, awkward_dir), "submissions", out)
    submissions.start_audit(
        stream_df, out, state=StateSize(keys_per_partition=1)
    ).awaitTermination()
    assert "keys in 8 partitions; replay it into a new folder" in caplog.text


def test_compaction_limits_files_read_for_long_streams(spark, out, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 3)
    monkeypatch.setattr(versions, "_PER_SHELF", 4)
    for batch_id in range(13):
        with get_batch_versions(spark, out).publish(batch_id) as path:
            batches.append(
                spark.range(batch_id, batch_id + 1, 1, 1), out, path, "numbers"
            )
    appended_df = batches.read_appended(spark, out, "id BIGINT", "numbers")
    assert sorted(row.id for row in appended_df.collect()) == list(range(13))
    assert (
        len(appended_df.inputFiles()) == 3
        and len(get_batch_versions(spark, out).all()) == 13
    )


def test_leakage_is_reported_in_the_batch_that_introduces_it(
    spark, awkward_dir, arrivals, out, caplog
):
    def ingest_and_get_alerts(review_id: int, split: str) -> list:
        line = json.dumps({"review_id": review_id, "text": "texto nuevo", "label": 1})
        stream_df = arrivals([(review_id, f"{split}.jsonl", line)])
        query = deliveries.start_leakage_monitor(
            stream_df, Inputs(spark, awkward_dir).prepared, out
        )
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        return deliveries.read_leakage_alerts(spark, out).collect()

    input_row_counts = []
    assert ingest_and_get_alerts(1, "test") == []
    assert ingest_and_get_alerts(2, "train") == [("texto nuevo", 1, 1)]
    assert "share 1 texts" in caplog.text
    assert ingest_and_get_alerts(3, "train") == [("texto nuevo", 2, 1)]
    assert input_row_counts[0] > 300 and max(input_row_counts[1:]) < 10
