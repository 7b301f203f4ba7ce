"""Tests for the artifacts and reports that jobs produce alongside their results, including output ordering."""

import json
from pathlib import Path

import pytest
from tamiz.plans import comparison, features, quality
from tamiz.settings import SPLITS
from tamiz.sources.versions import Versions


def read_saved_document(output_dir: str, pattern: str) -> dict:
    (path,) = Path(output_dir).glob(pattern)
    return json.loads(path.read_text("utf-8"))


def test_writes_past_run_champions_as_json(spark, awkward_dir, out):
    comparison.stored_run_champions(spark, awkward_dir, out)
    champions_df = spark.read.json(Versions(spark, f"{out}/run_champions").latest())
    champions = dict(
        champions_df.filter("comparison IS NOT NULL")
        .select("run_name", "champion")
        .collect()
    )
    assert champions == {
        "tie": "Naive Bayes",
        "nested/gru_wins": "GRU",
        "nb_wins": "Naive Bayes",
    }


def test_saves_token_index_with_sequence_settings(spark, awkward_dir, out):
    features.token_index(spark, awkward_dir, out)
    assert read_saved_document(out, "token_index/*/sequences.json") == {
        "max_vocab_size": 20000,
        "max_length": 72,
    }


def test_distributions_are_sorted(spark, awkward_dir):
    labels = [
        row[:2] for row in quality.label_distribution(spark, awkward_dir).collect()
    ]
    classes = [
        row[:2] for row in quality.class_distribution(spark, awkward_dir).collect()
    ]
    assert labels == sorted(labels) and classes == [
        (split, c) for split in SPLITS for c in range(3)
    ]
