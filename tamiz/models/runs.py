"""Training run state, and the snapshots used to resume an interrupted run.

An epoch over a large corpus has thousands of rounds. Spark recovers from executor loss, but between rounds
the weights exist only on the driver, so they are checkpointed periodically.
"""

import hashlib
import io
import logging
import time
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from tamiz.kernels.descent import N_BATCH_METRICS, Weights
from tamiz.settings import TrainingSettings
from tamiz.sources import files
from tamiz.sources.versions import Versions

log = logging.getLogger(__name__)

SNAPSHOT_SETTING = "spark.tamiz.snapshotSeconds"
DEFAULT_SNAPSHOT_SECONDS = 600

_LR_PLATEAU_PATIENCE = 2
_SNAPSHOT_ARRAYS = ("weights", "squares", "best_weights")


class EpochMetrics(NamedTuple):
    """Mean log loss and accuracy after one epoch. Validation metrics are None if there is no validation data."""

    epoch: int
    train_loss: float
    val_loss: float | None
    train_accuracy: float
    val_accuracy: float | None


@dataclass
class Run:
    """All state needed for the next round. `running` accumulates metrics over the current epoch's `rounds_done`."""

    weights: Weights
    squares: Weights
    best_weights: Weights
    learning_rate: float
    epoch: int
    steps: int = 0
    rounds_done: int = 0
    running: list[float] = field(default_factory=lambda: [0.0] * N_BATCH_METRICS)
    history: list[EpochMetrics] = field(default_factory=list)
    best_steps: int = 0
    stale_epochs: int = 0

    @classmethod
    def starting_from(cls, weights: Weights, learning_rate: float, epoch: int) -> "Run":
        """Create a run at step zero from the initial weights."""
        squares = {name: np.zeros_like(matrix) for name, matrix in weights.items()}
        return cls(weights, squares, weights, learning_rate, epoch)

    @property
    def best(self) -> EpochMetrics:
        """The first epoch with the lowest validation loss, or the last epoch if there is no validation data."""
        return self.history[-1 - self.stale_epochs]

    def is_over(self, settings: TrainingSettings) -> bool:
        """Return whether the run has completed all epochs or exhausted its early-stopping patience."""
        return (
            self.epoch > settings.max_epochs or self.stale_epochs >= settings.patience
        )

    def end_round(self, round_totals: np.ndarray) -> None:
        """Apply a round's totals: summed metrics, then the row-weighted step count and deltas of `weights` and `squares`."""
        metric_sums = round_totals[:N_BATCH_METRICS]
        mean_update = round_totals[N_BATCH_METRICS:] / round_totals[0]
        self.weights, self.squares = map(
            _apply_weight_deltas,
            (self.weights, self.squares),
            np.split(mean_update[1:], 2),
        )
        self.steps += round(mean_update[0])
        self.rounds_done += 1
        self.running = (self.running + metric_sums).tolist()

    def end_epoch(self, train_totals: np.ndarray, val_totals: np.ndarray) -> None:
        """Record the epoch's metrics, keep the best weights, and halve the learning rate if validation loss plateaus."""
        train_loss, train_accuracy = (train_totals[1:] / train_totals[0]).tolist()
        val_loss, val_accuracy = (
            (val_totals[1:] / val_totals[0]).tolist() if val_totals[0] else (None, None)
        )
        if not self.history or val_loss is None or val_loss < self.best.val_loss:
            self.best_weights, self.best_steps, self.stale_epochs = (
                self.weights,
                self.steps,
                0,
            )
        else:
            self.stale_epochs += 1
        if self.stale_epochs == _LR_PLATEAU_PATIENCE:
            self.learning_rate /= 2
        self.history.append(
            EpochMetrics(self.epoch, train_loss, val_loss, train_accuracy, val_accuracy)
        )
        self.epoch, self.rounds_done, self.running = (
            self.epoch + 1,
            0,
            [0.0] * N_BATCH_METRICS,
        )
        log.info("%s", self.history[-1])


def unflatten_weights(weights: Weights, flat: np.ndarray) -> Weights:
    """Split a flat array into views with the names and shapes of `weights`."""
    chunks = np.split(flat, np.cumsum([matrix.size for matrix in weights.values()]))
    return {
        name: chunk.reshape(matrix.shape)
        for (name, matrix), chunk in zip(weights.items(), chunks)
    }


def _apply_weight_deltas(weights: Weights, changes: np.ndarray) -> Weights:
    return {
        name: (weights[name] + delta).astype(np.float32)
        for name, delta in unflatten_weights(weights, changes).items()
    }


class SnapshotStore:
    """Snapshots of one run, keyed by a hash of everything that determines its result. Other runs start from scratch."""

    def __init__(
        self, spark: SparkSession, runs_dir: str, description: object, matrices: Weights
    ):
        fingerprint = hashlib.sha256(repr(description).encode())
        for name in sorted(matrices):
            fingerprint.update(np.ascontiguousarray(matrices[name]))
        self.spark = spark
        self.versions = Versions(spark, f"{runs_dir}/{fingerprint.hexdigest()[:24]}")
        self.interval = float(
            spark.conf.get(SNAPSHOT_SETTING, str(DEFAULT_SNAPSHOT_SECONDS))
        )
        self.last_taken = time.monotonic()

    def newest(self) -> Run | None:
        """Restore the run from its latest snapshot, or return None if there is none."""
        if not (version := self.versions.newest()):
            return None
        state = files.read_json(self.spark, f"{version}/run.json")
        for name in _SNAPSHOT_ARRAYS:
            state[name] = dict(
                np.load(
                    io.BytesIO(files.read_bytes(self.spark, f"{version}/{name}.npz"))
                )
            )
        log.warning(
            "resuming from %s, after round %d of epoch %d",
            version,
            state["rounds_done"],
            state["epoch"],
        )
        return Run(
            **state | {"history": [EpochMetrics(*epoch) for epoch in state["history"]]}
        )

    def take_if_due(self, run: Run) -> None:
        """Publish a snapshot if the interval has elapsed. Snapshot timing does not affect results."""
        if time.monotonic() - self.last_taken < self.interval:
            return
        with self.versions.publish() as version:
            state = dict(vars(run))
            for name in _SNAPSHOT_ARRAYS:
                np.savez(buffer := io.BytesIO(), **state.pop(name))
                files.write_bytes(
                    self.spark, f"{version}/{name}.npz", buffer.getvalue()
                )
            files.write_json(self.spark, f"{version}/run.json", state)
        self.last_taken = time.monotonic()
