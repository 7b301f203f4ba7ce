"""Tests for sequence classifier training."""

import itertools
import json
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from tamiz.errors import InvalidInput, MissingArtifact
from tamiz.kernels.gru import Gru
from tamiz.kernels.pooled import PooledLogistic
from tamiz.models.runs import SNAPSHOT_SETTING, Run
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.models.store import ModelStore
from tamiz.models.training import train_classifier
from tamiz.operators import shards
from tamiz.plans import neural
from tamiz.plans.inputs import Inputs
from tamiz.settings import CHALLENGER_TRAINING_SETTINGS, GRU_TRAINING_SETTINGS
from tests import awkward_data
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows

PROBABILITY_COLUMNS = ["p_negativo", "p_neutro", "p_positivo"]
TWO_EPOCH_SETTINGS = replace(GRU_TRAINING_SETTINGS, max_epochs=2)


def accuracy_over_majority_baseline(pdf, data_dir: str) -> float:
    class_counts = Counter(
        row["sentiment_id"]
        for row in collect_rows(run_reference_sql("prepared", data_dir))
        if row["split"] == "train"
    )
    assert np.allclose(pdf[PROBABILITY_COLUMNS].sum(axis=1), 1, atol=1e-9)
    assert (
        pdf[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1) == pdf.predicted_id
    ).all()
    return (pdf.predicted_id == pdf.sentiment_id).mean() - (
        pdf.sentiment_id == class_counts.most_common(1)[0][0]
    ).mean()


def read_saved_document(output_dir: str, pattern: str) -> dict:
    (path,) = Path(output_dir).glob(pattern)
    return json.loads(path.read_text("utf-8"))


def test_challenger_beats_majority_baseline_on_test_split(spark, corpus_dir):
    predictions = neural.challenger_predictions(spark, corpus_dir).toArrow().to_pandas()
    assert sorted(predictions.review_id) == sorted(
        run_reference_sql("prepared", corpus_dir)["review_id"].to_pylist()
    )
    assert (
        accuracy_over_majority_baseline(
            predictions[predictions.split == "test"], corpus_dir
        )
        > 0.2
    )


def test_training_stops_early_and_saves_best_epoch(spark, data_with, out):
    # Invert the validation ratings so that validation loss increases as the model learns.
    reviews = [
        (*row[:2], 4 - row[2], *row[3:]) if row[3] == "validation" else row
        for row in awkward_data.reviews()
    ]
    data_dir = data_with(reviews_raw=reviews)
    history = neural.challenger_training_history(spark, data_dir, out).collect()
    (best,) = (epoch for epoch in history if epoch.is_best)
    assert [epoch.epoch for epoch in history] == list(range(1, best.epoch + 4))
    assert best.val_loss == min(epoch.val_loss for epoch in history)
    assert history[-1].train_loss < history[0].train_loss

    inputs = Inputs(spark, data_dir)
    saved_model = ModelStore(spark, out).latest(SequenceClassifier, "Challenger").model
    for split_df, prefix in ((inputs.train, "train"), (inputs.validation, "val")):
        rows = saved_model.classify(split_df).collect()
        assert best[f"{prefix}_reviews"] == len(rows)
        true_class_probs = [row.probabilities[row.sentiment_id] for row in rows]
        assert best[f"{prefix}_loss"] == pytest.approx(
            -np.log(true_class_probs).mean(), 1e-5
        )
        assert best[f"{prefix}_accuracy"] == np.mean(
            [np.argmax(row.probabilities) == row.sentiment_id for row in rows]
        )


def test_training_is_independent_of_parallelism_row_order_and_test_split(
    spark, awkward_dir, data_with, configured, monkeypatch
):
    multi_round_settings = replace(
        TWO_EPOCH_SETTINGS, batch_size=16, steps_per_average=2
    )

    def train_weights(data_dir: str, cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        inputs = Inputs(spark, data_dir)
        index, vectors = inputs.indexed_vectors()
        initial_embedding = vectors["embedding"].copy()
        with configured(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(5 * cores)}
        ):
            result = train_classifier(
                inputs.prepared, Gru(True, 0.3), index, vectors, multi_round_settings
            )
        np.testing.assert_array_equal(
            result.model.vectors["embedding"], initial_embedding
        )
        return result.model.tensors

    no_test_dir = data_with(
        reviews_raw=[
            row for row in reversed(awkward_data.reviews()) if row[3] != "test"
        ]
    )
    np.testing.assert_equal(
        train_weights(awkward_dir, cores=2), train_weights(no_test_dir, cores=64)
    )


def test_epoch_rounds_cover_each_training_review_once(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    settings = replace(
        CHALLENGER_TRAINING_SETTINGS, max_epochs=1, batch_size=16, steps_per_average=1
    )
    result = train_classifier(
        inputs.prepared, PooledLogistic(), *inputs.indexed_vectors(), settings
    )
    true_class_probs = [
        row.probabilities[row.sentiment_id]
        for row in result.model.classify(inputs.train).collect()
    ]
    assert result.history[0].train_loss == pytest.approx(
        -np.log(true_class_probs).mean(), 1e-6
    )


def test_quadrupling_training_data_doubles_steps_per_epoch_and_lowers_loss(
    spark, corpus_dir
):
    inputs = Inputs(spark, corpus_dir)
    settings = replace(CHALLENGER_TRAINING_SETTINGS, max_epochs=1, steps_per_average=2)
    indexed_vectors = inputs.indexed_vectors()
    subsets = (
        inputs.prepared.where(f"split != 'train' OR pmod(hash(review_id), {n}) = 0")
        for n in (16, 4, 1)
    )
    runs = [
        train_classifier(
            df, PooledLogistic(), *indexed_vectors, replace(settings, batch_size=8)
        )
        for df in subsets
    ]
    for smaller, larger in itertools.pairwise(runs):
        assert (
            1.6 < larger.steps / smaller.steps < 2.5
            and larger.schedule.copies > smaller.schedule.copies
        )
        assert larger.history[0].val_loss < smaller.history[0].val_loss


def test_more_training_data_lowers_validation_loss(spark, corpus_dir):
    curve_df = neural.training_size_curve(spark, corpus_dir)
    sizes = run_reference_sql("training_sizes", corpus_dir)
    assert_same_rows(curve_df.select(*sizes.column_names), sizes)
    full, quarter, sixteenth = sorted(curve_df.collect())
    assert (
        full.val_loss < quarter.val_loss < sixteenth.val_loss
        and full.val_accuracy > sixteenth.val_accuracy
    )


@pytest.fixture
def rounds_left(monkeypatch) -> list[int]:
    """Mutable countdown of the training rounds that can complete before a ConnectionError is injected."""
    remaining = [1000]
    original_end_round = Run.end_round

    def end_round_or_fail(run: Run, summed: np.ndarray) -> None:
        if not remaining[0]:
            raise ConnectionError("stopped by the test")
        remaining[0] -= 1
        original_end_round(run, summed)

    monkeypatch.setattr(Run, "end_round", end_round_or_fail)
    return remaining


def test_interrupted_run_resumes_to_same_model_unless_input_changed(
    spark, awkward_dir, out, configured, rounds_left
):
    inputs = Inputs(spark, awkward_dir)
    network = Gru(True, 0.3, learn_embedding=True)
    train_args = (
        network,
        *inputs.indexed_vectors(),
        replace(TWO_EPOCH_SETTINGS, batch_size=16, steps_per_average=2),
    )
    uninterrupted = train_classifier(inputs.prepared, *train_args, out)
    n_rounds = uninterrupted.schedule.rounds
    assert n_rounds > 1 and not Path(out).exists()

    with configured({SNAPSHOT_SETTING: "0"}):
        for rounds_left[0] in (n_rounds, 1):
            with pytest.raises(ConnectionError):
                train_classifier(inputs.prepared, *train_args, out)
        rounds_left[0] = n_rounds - 1
        resumed = train_classifier(inputs.prepared, *train_args, out)
        with pytest.raises(ConnectionError):
            train_classifier(
                inputs.prepared.replace(0, 1, "sentiment_id"), *train_args, out
            )
    assert replace(resumed, model=None) == replace(uninterrupted, model=None)
    np.testing.assert_equal(
        *(run.model.tensors | run.model.vectors for run in (resumed, uninterrupted))
    )


def test_refresh_warm_starts_from_saved_model_and_never_regresses(
    spark, small_dir, out
):
    def compute_validation_loss(model: SequenceClassifier) -> float:
        rows = model.classify(inputs.after_deliveries().validation).collect()
        return -np.log([row.probabilities[row.sentiment_id] for row in rows]).mean()

    inputs = Inputs(spark, small_dir)
    loss = compute_validation_loss(inputs.imported_gru(inputs.checked_network()))
    for _ in range(2):
        history = neural.gru_refresh(spark, small_dir, out).collect()
        (best,) = (epoch for epoch in history if epoch.is_best)
        assert [epoch.epoch for epoch in history] == list(
            range(min(best.epoch + 1, 3) + 1)
        )
        assert history[0].val_loss == pytest.approx(
            loss, 1e-5
        ) and best.val_loss == min(e.val_loss for e in history)
        loss = compute_validation_loss(
            ModelStore(spark, out).latest(SequenceClassifier, "GRU").model
        )
        assert best.val_loss == pytest.approx(loss, 1e-5)
    assert (
        best.train_reviews
        == inputs.after_deliveries().train.count()
        > inputs.train.count()
    )


def test_gru_history_is_returned_and_saved_with_best_epoch(spark, awkward_dir, out):
    history = neural.gru_training_history(spark, awkward_dir, out).collect()
    (best,) = (epoch for epoch in history if epoch.is_best)
    assert [epoch.epoch for epoch in history] == list(
        range(1, min(best.epoch + 3, 20) + 1)
    )
    assert best.val_loss == min(epoch.val_loss for epoch in history)
    assert read_saved_document(out, "gru/*/history.json")["best_epoch"] == best.epoch


def test_import_rejects_missing_artifact_or_wrong_tensor_shape(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    model = inputs.imported_gru(inputs.checked_network())
    model.save(spark, f"{tmp_path}/whole")
    for artifact in ("model.json", "words", "network_weights"):
        partial_dir = shutil.copytree(
            tmp_path / "whole",
            tmp_path / f"no_{artifact}",
            ignore=shutil.ignore_patterns(artifact),
        )
        with pytest.raises(MissingArtifact, match=f"{artifact} does not exist"):
            neural.import_network_folder(spark, awkward_dir, str(partial_dir))
    replace(
        model, tensors=model.tensors | {"output_bias": np.zeros((1, 4), "f4")}
    ).save(spark, f"{tmp_path}/bent")
    with pytest.raises(InvalidInput, match="output_bias should hold 1 x 3"):
        neural.import_network_folder(spark, awkward_dir, f"{tmp_path}/bent")


@pytest.mark.parametrize(
    "architecture", [Gru(skip_padding=True), Gru(skip_padding=False), PooledLogistic()]
)
def test_model_trained_on_empty_texts_round_trips(spark, data_with, out, architecture):
    empty_reviews = [(1, None, 0, "train", 1, ""), (2, "", 0, "train", 1, "")]
    inputs = Inputs(spark, data_with(reviews_raw=empty_reviews, word_vector_lines=[]))
    result = train_classifier(
        inputs.prepared, architecture, *inputs.indexed_vectors(), TWO_EPOCH_SETTINGS
    )
    assert (result.best_epoch, result.history[-1].val_loss) == (2, None)
    loaded = ModelStore(spark, out).save_trained(result).model
    assert (loaded.architecture, loaded.index) == (architecture, result.model.index)
    np.testing.assert_equal(
        loaded.tensors | loaded.vectors, result.model.tensors | result.model.vectors
    )
    assert [
        np.argmax(row.probabilities) for row in loaded.classify(inputs.train).collect()
    ] == [0, 0]


def test_empty_training_set_produces_no_model_or_history(spark, empty_dir):
    inputs = Inputs(spark, empty_dir)
    with pytest.raises(InvalidInput, match="no train reviews"):
        train_classifier(
            inputs.prepared,
            PooledLogistic(),
            *inputs.indexed_vectors(),
            CHALLENGER_TRAINING_SETTINGS,
        )
    assert neural.challenger_training_history(spark, empty_dir).isEmpty()
    assert neural.training_size_curve(spark, empty_dir).isEmpty()


def test_tasks_return_sparse_embedding_updates(spark, awkward_dir, monkeypatch):
    def record_payload_sizes(df, summarise):
        arrays_df = original_fn(df, summarise)
        payload_sizes.extend(len(row["values"]) for row in arrays_df.collect())
        return arrays_df

    inputs = Inputs(spark, awkward_dir)
    original_fn = shards._one_array_per_task
    payload_sizes = []
    index = inputs.word_index()
    initial = np.random.default_rng(0).normal(size=(20_000, 50)).astype(np.float32)
    vectors = {"embedding": initial, "found": np.ones(len(initial), bool)}
    network = Gru(True, learn_embedding=True)
    monkeypatch.setattr(shards, "_one_array_per_task", record_payload_sizes)
    trained = train_classifier(
        inputs.prepared, network, index, vectors, TWO_EPOCH_SETTINGS
    ).model.vectors["embedding"]
    assert (
        0 < np.flatnonzero((trained != initial).any(axis=1)).max() <= len(index.words)
    )
    assert max(payload_sizes) < initial.nbytes
