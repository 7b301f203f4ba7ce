"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tamiz.plans.catalog import JOBS
from tamiz.sources import tables


@pytest.fixture
def plan_of(spark, small_dir, capsys, monkeypatch):
    """Return a function that explains a job as if its input were large enough to skip the initial repartition."""
    monkeypatch.setattr(tables, "scan_occupies", lambda *_: True)

    def explain(name: str) -> str:
        JOBS[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["clean_text", "classic_text", "topic_text", "neural_tokens"]
)
def test_text_jobs_use_no_python_udf_or_shuffle(plan_of, name):
    plan = plan_of(name)
    assert count("Exchange", plan) == 0
    assert "Python" not in plan and "product_category" not in plan


@pytest.mark.parametrize(
    "name", ["gru_predictions", "pooled_review_vectors", "topic_term_counts"]
)
def test_row_wise_models_use_one_arrow_eval_and_no_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        count("ArrowEvalPython", plan),
        count("BatchEvalPython", plan),
        count("Exchange", plan),
    ) == (1, 0, 0)


@pytest.mark.parametrize("name", ["complaint_terms", "worst_products"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_class_distribution_prunes_text_column(plan_of):
    assert "ReadSchema: struct<label:int,split:string>" in plan_of("class_distribution")


def test_each_delivery_line_is_parsed_once(plan_of):
    assert plan_of("delivery_quality").count("from_json") == 1


@pytest.mark.parametrize("name", ["tfidf_weights"])
def test_reviews_are_scanned_once_when_vocabulary_exceeds_broadcast_limit(
    plan_of, nothing_fits_a_broadcast, name
):
    plan = plan_of(name)
    assert plan.count("reviews_raw.parquet") == plan.count("posexplode") == 1
