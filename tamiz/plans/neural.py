"""Training and inference jobs for the word-vector classifiers: the GRU and the pooled challenger."""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tamiz.cluster import create_small_dataframe, run_concurrently
from tamiz.errors import InvalidInput
from tamiz.functions.text import neural_tokens
from tamiz.kernels.gru import Gru
from tamiz.kernels.pooled import PooledLogistic
from tamiz.models import embedding
from tamiz.models.assessment import compute_metrics, predict
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.models.store import ModelStore
from tamiz.models.training import TrainingResult, continue_training, train_classifier
from tamiz.models.word_index import SavedIndex
from tamiz.plans.inputs import INDEX_FOLDER, Inputs, model_store
from tamiz.settings import (
    CHALLENGER_TRAINING_SETTINGS,
    DIMENSION_DROPOUT,
    GRU,
    GRU_FINE_TUNING_SETTINGS,
    GRU_TRAINING_SETTINGS,
    INPUT_DROPOUT,
    LEARNED_EMBEDDING_SIZE,
    SEED,
    SHORT_SEQUENCES,
)
from tamiz.sources import metric_files
from tamiz.sources.versions import Versions

_HISTORY_SCHEMA = (
    "epoch INT, train_loss DOUBLE, val_loss DOUBLE, train_accuracy DOUBLE, val_accuracy DOUBLE,"
    " is_best BOOLEAN, train_reviews BIGINT, val_reviews BIGINT"
)
_CURVE_SCHEMA = (
    "one_in INT, train_reviews BIGINT, val_reviews BIGINT, rounds INT, copies INT,"
    " best_epoch INT, steps BIGINT, val_loss DOUBLE, val_accuracy DOUBLE"
)
_CURVE_STEP = 4

Trainer = Callable[[Inputs, ModelStore], TrainingResult]


def _train_challenger(inputs: Inputs, store: ModelStore) -> TrainingResult:
    index, vectors = inputs.indexed_vectors()
    return train_classifier(
        inputs.prepared,
        PooledLogistic(),
        index,
        vectors,
        CHALLENGER_TRAINING_SETTINGS,
        store.runs_dir,
    )


def _train_frozen_gru(inputs: Inputs, store: ModelStore) -> TrainingResult:
    architecture = Gru(
        skip_padding=True,
        input_dropout=INPUT_DROPOUT,
        dimension_dropout=DIMENSION_DROPOUT,
    )
    return train_classifier(
        inputs.prepared,
        architecture,
        *inputs.indexed_vectors(),
        GRU_TRAINING_SETTINGS,
        store.runs_dir,
    )


def _train_own_gru(inputs: Inputs, store: ModelStore) -> TrainingResult:
    index = inputs.word_index(SHORT_SEQUENCES)
    vectors = embedding.init_random_weights(
        index, LEARNED_EMBEDDING_SIZE, np.random.default_rng(SEED)
    )
    architecture = Gru(
        skip_padding=True, input_dropout=INPUT_DROPOUT, learn_embedding=True
    )
    return train_classifier(
        inputs.prepared,
        architecture,
        index,
        vectors,
        GRU_TRAINING_SETTINGS,
        store.runs_dir,
    )


# Trainers for the candidate models that are compared against Naive Bayes.
RIVAL_TRAINERS: dict[str, Trainer] = {
    "challenger": _train_challenger,
    "gru_frozen_vectors": _train_frozen_gru,
    "gru_own_embeddings": _train_own_gru,
}


def get_trainer(rival: str) -> Trainer:
    """Return the training function for the candidate model named by `rival`."""
    if rival not in RIVAL_TRAINERS:
        raise InvalidInput(
            f"unknown rival {rival!r}; choose one of {', '.join(RIVAL_TRAINERS)}"
        )
    return RIVAL_TRAINERS[rival]


def _train_and_test(inputs: Inputs, store: ModelStore, rival: str) -> DataFrame:
    result, test_df = run_concurrently(
        inputs.spark,
        lambda: RIVAL_TRAINERS[rival](inputs, store),
        inputs.leak_free_test,
    )

    def write_test_results(model: SequenceClassifier, path: str) -> None:
        predict(model, test_df).write.parquet(f"{path}/test_predictions")
        metrics = compute_metrics(
            model.name, inputs.spark.read.parquet(f"{path}/test_predictions")
        )
        metrics |= {
            "training_epochs": len(result.history),
            **asdict(model.index.settings),
        }
        if not model.architecture.learn_embedding:
            metrics["vector_coverage_pct"] = embedding.coverage_pct(model.vectors)
        metric_files.write_metric_file(inputs.spark, path, metrics)

    saved_model = store.save_trained(result, write_test_results)
    return inputs.spark.read.parquet(
        f"{store.folder}/{saved_model.version}/test_predictions"
    )


def _save_and_get_history(store: ModelStore, result: TrainingResult) -> DataFrame:
    store.save_trained(result)
    split_sizes = (result.train_reviews, result.val_reviews)
    rows = [
        (*epoch_metrics, epoch_metrics.epoch == result.best_epoch, *split_sizes)
        for epoch_metrics in result.history
    ]
    return create_small_dataframe(store.spark, rows, _HISTORY_SCHEMA)


def _train_and_get_history(inputs: Inputs, store: ModelStore, rival: str) -> DataFrame:
    if any(
        run_concurrently(inputs.spark, inputs.train.isEmpty, inputs.validation.isEmpty)
    ):
        return create_small_dataframe(inputs.spark, [], _HISTORY_SCHEMA)
    return _save_and_get_history(store, RIVAL_TRAINERS[rival](inputs, store))


def load_exported_gru(spark: SparkSession, model_dir: str) -> SequenceClassifier:
    """Load the GRU in `model_dir` with the word index, vectors and sequence settings it was exported with."""
    model = SequenceClassifier.load(spark, model_dir)
    if model.name != GRU:
        raise InvalidInput(f"{model_dir} holds the {model.name}, not a GRU")
    return model


def gru_predictions(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Classify the validation and test reviews with the imported GRU, returning per-class probabilities.

    Weights are read from `network_weights` and rejected if a tensor is missing or has the wrong shape. The word
    index is fitted on train, unless `index_dir` points to one saved by `token_index` or `import_tokenizer_json`.
    """
    inputs = Inputs(spark, data_dir)
    weights = inputs.checked_network()
    if index_dir:
        index = SavedIndex.load(
            spark, Versions(spark, f"{index_dir}/{INDEX_FOLDER}").latest()
        ).head()
    else:
        index = inputs.word_index()
    return predict(inputs.imported_gru_over(weights, index), inputs.held_out, "split")


def import_network_folder(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import and save a GRU with its exported word index and sequence length, and classify the test set.

    `model_dir` must have the layout written by the training jobs: `model.json`, `words` and `network_weights`.
    Nothing is fitted, so words missing from its index are out of vocabulary, even if frequent in this corpus.
    """
    model = (
        model_store(spark, output_dir).save(load_exported_gru(spark, model_dir)).model
    )
    test_df = Inputs(spark, data_dir).leaks_into_test().removed()
    predictions_df = predict(
        model,
        test_df.withColumn("ids", model.index.encode_padded(neural_tokens("text_raw"))),
        "ids",
    )
    return predictions_df.selectExpr(
        "review_id", "sentiment_id", "* EXCEPT (review_id, sentiment_id)"
    )


def train_gru_frozen_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a GRU on frozen pretrained vectors, save it with its metrics, and classify the leak-free test set.

    Training runs for up to 20 epochs, with early stopping on validation loss (patience 3); the best epoch is kept.
    The learning curves are saved as `history.json` next to the model.
    """
    return _train_and_test(
        Inputs(spark, data_dir), model_store(spark, output_dir), "gru_frozen_vectors"
    )


def train_gru_own_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a smaller GRU with trainable embeddings, save it with its metrics, and classify the test set.

    Use this when no pretrained vectors suit the corpus.
    """
    return _train_and_test(
        Inputs(spark, data_dir), model_store(spark, output_dir), "gru_own_embeddings"
    )


def gru_training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the GRU with trainable embeddings, save its best epoch, and return its learning curves.

    Training metrics are computed during each epoch, with dropout; validation metrics after it, without dropout.
    The result is empty if either split is empty.
    """
    return _train_and_get_history(
        Inputs(spark, data_dir), model_store(spark, output_dir), "gru_own_embeddings"
    )


def gru_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the saved GRU on the corpus merged with the deliveries, and return its learning curves.

    If no GRU is saved, start from `network_weights`. Epoch 0 evaluates the initial weights on the merged corpus.
    Up to three epochs follow while validation loss improves, and the best is saved. The word index is not refitted,
    so new words require full retraining. Scoring uses the new model after the next `release_saved_models` run.
    """
    inputs = Inputs(spark, data_dir)
    store = model_store(spark, output_dir)
    base_inputs = inputs.before_deliveries()
    model = store.load_or_fit(
        SequenceClassifier,
        GRU,
        lambda: base_inputs.imported_gru(base_inputs.checked_network()),
    ).model
    merged_df = inputs.after_deliveries().prepared
    return _save_and_get_history(
        store,
        continue_training(merged_df, model, GRU_FINE_TUNING_SETTINGS, store.runs_dir),
    )


def challenger_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the challenger, a logistic regression on pooled vectors, and classify all splits."""
    inputs = Inputs(spark, data_dir)
    store = model_store(spark, output_dir)
    return predict(
        store.save_trained(_train_challenger(inputs, store)).model,
        inputs.prepared,
        "split",
    )


def challenger_training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the challenger, save its best epoch, and return per-epoch loss and accuracy.

    A growing gap between train and validation loss shows overfitting. The result is empty if either split is empty.
    """
    return _train_and_get_history(
        Inputs(spark, data_dir), model_store(spark, output_dir), "challenger"
    )


def training_size_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rival: str = "challenger",
    n_sizes: int = 3,
) -> DataFrame:
    """Train a classifier on the full train split, then 1/4, 1/16 and so on, to estimate the benefit of more labels.

    Samples are nested, each with its own word index; empty ones are skipped. All runs are evaluated on the full
    validation split. An epoch has `rounds` rounds of `copies` replicas; `steps` counts sequential steps to the best epoch.
    """
    trainer = get_trainer(rival)
    inputs = Inputs(spark, data_dir)
    store = model_store(spark, output_dir)

    def compute_curve_point(downsample_factor: int) -> tuple | None:
        if (
            sampled_inputs := inputs.with_less_train(downsample_factor)
        ).train.isEmpty():
            return None
        result = trainer(sampled_inputs, store)
        sizes = (
            result.train_reviews,
            result.val_reviews,
            result.schedule.rounds,
            result.schedule.copies,
        )
        return (
            downsample_factor,
            *sizes,
            result.best_epoch,
            result.steps,
            result.best.val_loss,
            result.best.val_accuracy,
        )

    curve_points = run_concurrently(
        spark,
        *(
            partial(compute_curve_point, _CURVE_STEP**exponent)
            for exponent in range(n_sizes)
        ),
    )
    return create_small_dataframe(spark, filter(None, curve_points), _CURVE_SCHEMA)
