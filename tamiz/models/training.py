"""Distributed training of a sequence classifier by parameter averaging (McDonald et al., 2010).

Training reviews are split into shards of a few mini-batches each, and shards are grouped into rounds.
Within a round, every shard starts from the same weights and runs Adam in its own task; the results are
averaged, weighted by shard size. An epoch runs all rounds and reads every review once; its step count
grows with the square root of the review count. Shards and rounds depend only on review ids and settings,
so the same data gives the same model on any cluster, however often the run is interrupted and resumed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize, resolve_output_dir
from tamiz.errors import InvalidInput
from tamiz.functions.text import neural_tokens
from tamiz.kernels.batches import pad_sequences, compact_word_ids
from tamiz.kernels.descent import (
    N_BATCH_METRICS,
    Adam,
    Architecture,
    Weights,
    compute_batch_metrics,
)
from tamiz.models.runs import EpochMetrics, Run, SnapshotStore, unflatten_weights
from tamiz.models.sequence_classifier import SequenceClassifier
from tamiz.models.word_index import WordIndex
from tamiz.operators.rounds import TrainingRounds, Schedule, iter_shards, stored_rounds
from tamiz.operators.shards import Shards
from tamiz.settings import SEED, TrainingSettings


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. `model` has the weights of `best_epoch`, after `steps` sequential updates."""

    model: SequenceClassifier
    history: list[EpochMetrics]
    best_epoch: int
    train_reviews: int
    val_reviews: int
    schedule: Schedule
    steps: int

    @property
    def best(self) -> EpochMetrics:
        """The metrics of the best epoch."""
        return next(
            metrics for metrics in self.history if metrics.epoch == self.best_epoch
        )


class _TrainingState(NamedTuple):
    """State passed between rounds: averaged weights, averaged Adam second moments, and the step count."""

    weights: Weights
    squares: Weights
    steps: int


@dataclass(frozen=True)
class _ShardWorker:
    """Executor-side training and evaluation of a task's shards."""

    architecture: Architecture
    frozen: Broadcast
    length: int
    batch_size: int

    def _examples(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return (
            pad_sequences(batch["ids"], self.length),
            batch["sentiment_id"].to_numpy(),
        )

    def learn(
        self,
        state_bc: Broadcast,
        learning_rate: float,
        batches: Iterator[pa.RecordBatch],
    ) -> np.ndarray:
        """Train on each shard and return the summed metrics, steps, weight deltas and second-moment deltas.

        All values except the metrics are weighted by the shard's row count.
        """
        state = state_bc.value
        total = np.zeros(
            N_BATCH_METRICS
            + 1
            + 2 * sum(matrix.size for matrix in state.weights.values())
        )
        deltas = [
            unflatten_weights(state.weights, flat)
            for flat in np.split(total[N_BATCH_METRICS + 1 :], 2)
        ]
        for shard_id, shard in iter_shards(batches):
            total[: N_BATCH_METRICS + 1] += self._learn_from(
                state, learning_rate, shard_id, shard, deltas
            )
        return total

    def _learn_from(
        self,
        state: _TrainingState,
        learning_rate: float,
        shard_id: int,
        shard: pa.RecordBatch,
        deltas: list[Weights],
    ) -> np.ndarray:
        """Train on one shard, accumulate into `deltas`, and return its metrics and row-weighted step count.

        For trainable embeddings, only the rows used by the shard are copied.
        """
        rng, (ids, labels) = np.random.default_rng(
            [SEED, state.steps, shard_id]
        ), self._examples(shard)
        frozen, active_rows = self.frozen.value, dict.fromkeys(
            state.weights, slice(None)
        )
        if "embedding" in active_rows:
            active_rows["embedding"], ids = compact_word_ids(ids)
            frozen = {
                name: matrix[active_rows["embedding"]]
                for name, matrix in frozen.items()
            }
        local_state = [
            {name: matrix[active_rows[name]].copy() for name, matrix in tensors.items()}
            for tensors in state[:2]
        ]
        optimiser = Adam(local_state[0], learning_rate, local_state[1], state.steps)
        metrics = 0
        weights = frozen | local_state[0]
        for rows in np.array_split(
            rng.permutation(len(ids)), math.ceil(len(ids) / self.batch_size)
        ):
            probabilities, gradients = self.architecture.gradients(
                weights, ids[rows], labels[rows], rng
            )
            optimiser.step(gradients)
            metrics += compute_batch_metrics(probabilities, labels[rows])
        for delta, updated, initial in zip(deltas, local_state, state):
            for name, rows in active_rows.items():
                delta[name][rows] += len(ids) * np.subtract(
                    updated[name], initial[name][rows], dtype=float
                )
        return np.append(metrics, len(ids) * optimiser.steps)

    def measure(
        self, trained_weights: Weights, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        """Return evaluation metrics summed over all rows in the shards."""
        weights = self.frozen.value | trained_weights
        total = np.zeros(N_BATCH_METRICS)
        for _, shard in iter_shards(batches):
            ids, labels = self._examples(shard)
            total += compute_batch_metrics(
                self.architecture.probabilities(weights, ids), labels
            )
        return total


def train_classifier(
    prepared_df: DataFrame,
    architecture: Architecture,
    index: WordIndex,
    vectors: Weights,
    settings: TrainingSettings,
    runs_dir: str | None = None,
) -> TrainingResult:
    """Fit on the train split with early stopping on the validation split. The test split is never read.

    Without validation reviews, all epochs run and the last is kept. Long runs write snapshots to
    `runs_dir`; a call with the same reviews, model and settings resumes from the latest snapshot.
    """
    return _run_training(
        prepared_df,
        SequenceClassifier(architecture, index, vectors, {}),
        settings,
        runs_dir,
    )


def continue_training(
    prepared_df: DataFrame,
    model: SequenceClassifier,
    settings: TrainingSettings,
    runs_dir: str | None = None,
) -> TrainingResult:
    """Like `train_classifier`, but warm-start from a trained model's weights and word index.

    The input model counts as epoch 0 and remains the best unless a later epoch lowers the validation loss.
    """
    return _run_training(prepared_df, model, settings, runs_dir)


def _run_training(
    prepared_df: DataFrame,
    base_model: SequenceClassifier,
    settings: TrainingSettings,
    runs_dir: str | None,
) -> TrainingResult:
    """Run the training loop. A `base_model` without tensors is treated as untrained."""
    spark = prepared_df.sparkSession
    architecture = base_model.architecture
    index = base_model.index
    vectors = base_model.vectors
    ids = index.encode(neural_tokens("text_raw")).alias("ids")
    is_train = F.expr("split = 'train' AS is_train")
    examples = prepared_df.filter("split IN ('train', 'validation')").select(
        "review_id", "sentiment_id", ids, is_train
    )
    examples = materialize(examples)
    stats = examples.selectExpr(
        "count_if(is_train)", "count_if(NOT is_train)", "bit_xor(xxhash64(*))"
    ).first()
    n_train, n_validation, _ = stats
    if not n_train:
        raise InvalidInput("there are no train reviews to train a classifier on")

    initial_weights = (
        architecture.initial_weights(vectors, np.random.default_rng(SEED))
        | base_model.tensors
    )
    frozen = {
        name: matrix for name, matrix in vectors.items() if name not in initial_weights
    }
    run_signature = (*stats, architecture, index.settings, settings)
    snapshots = SnapshotStore(
        spark,
        resolve_output_dir(spark, runs_dir),
        run_signature,
        initial_weights | frozen,
    )
    run = snapshots.newest() or Run.starting_from(
        initial_weights, settings.learning_rate, epoch=0 if base_model.tensors else 1
    )

    frozen_bc = spark.sparkContext.broadcast(frozen)
    worker = _ShardWorker(
        architecture, frozen_bc, index.settings.max_length, settings.batch_size
    )
    rows_per_shard = settings.steps_per_average * settings.batch_size
    schedule = Schedule.of(n_train, rows_per_shard, settings.rounds_per_copy)
    train_df, val_df = (
        examples.filter(predicate).drop("is_train")
        for predicate in ("is_train", "NOT is_train")
    )
    with (
        stored_rounds(train_df, "review_id", schedule) as rounds,
        stored_rounds(
            val_df,
            "review_id",
            Schedule.of(n_validation, rows_per_shard, rounds_per_copy=0),
        ) as val_rounds,
    ):
        while not run.is_over(settings):
            _finish_epoch(
                run,
                rounds,
                val_rounds.at_once,
                worker,
                snapshots,
                settings.remeasure_train,
            )
    frozen_bc.unpersist()

    tensors = {
        name: matrix for name, matrix in run.best_weights.items() if name not in vectors
    }
    trained_vectors = {
        name: run.best_weights.get(name, matrix) for name, matrix in vectors.items()
    }
    model = SequenceClassifier(architecture, index, trained_vectors, tensors)
    return TrainingResult(
        model,
        run.history,
        run.best.epoch,
        n_train,
        n_validation,
        schedule,
        run.best_steps,
    )


def _finish_epoch(
    run: Run,
    rounds: TrainingRounds,
    val_shards: Shards,
    worker: _ShardWorker,
    snapshots: SnapshotStore,
    reevaluate_train: bool,
) -> None:
    """Run the current epoch's remaining rounds, then evaluate the model. Epoch 0 is evaluation only."""
    for shards in rounds.in_turn[run.rounds_done :] if run.epoch else ():
        state_bc = shards.rows.sparkSession.sparkContext.broadcast(
            _TrainingState(run.weights, run.squares, run.steps)
        )
        run.end_round(shards.sum(partial(worker.learn, state_bc, run.learning_rate)))
        state_bc.destroy()
        snapshots.take_if_due(run)
    evaluate = partial(worker.measure, run.weights)
    train_metrics = (
        rounds.at_once.sum(evaluate)
        if reevaluate_train or not run.epoch
        else np.array(run.running)
    )
    run.end_epoch(train_metrics, val_shards.sum(evaluate))
