"""Tests for dataset job outputs: quarantined records, reruns, interrupted runs and the balanced sample."""

import csv
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tamiz.operators import sampling
from tamiz.plans import quality
from tamiz.sources.versions import Versions


def latest(spark, output_dir: str, name: str) -> Path:
    return Path(Versions(spark, f"{output_dir}/{name}").latest())


def test_stratified_sample_is_uniform_and_depends_only_on_rows_and_seed(spark):
    reviews_df = spark.range(40_000).selectExpr(
        "id AS review_id", "'train' AS split", "int(id % 2) AS sentiment_id"
    )

    def get_sampled_ids(df, **options) -> list[int]:
        sample = sampling.draw_stratified_sample(
            df, {("train", 0): 2000, ("train", 1): 7}, **options
        )
        return [row.review_id for row in sample.reviews.orderBy("position").collect()]

    ids = get_sampled_ids(reviews_df)
    assert len(set(ids)) == 2007
    assert np.histogram(ids, bins=10)[0] == pytest.approx(200, abs=55)
    assert (
        get_sampled_ids(reviews_df.repartition(5), surplus=-0.9)
        == ids
        != get_sampled_ids(reviews_df, seed=1)
    )


def test_failed_leakage_gate_logs_alert(spark, awkward_dir, caplog):
    row = quality.leakage_gate(spark, awkward_dir).first()
    assert not row.passed
    assert f"share {row.shared_texts} texts" in caplog.text
