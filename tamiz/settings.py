"""Constants and default parameters shared by all jobs."""

from dataclasses import dataclass

SEED = 42

SPLITS = ("train", "validation", "test")
OVERALL_SPLIT = "completo"

# A name's index is its class ID in every table, array and matrix.
CLASS_NAMES = ("NEGATIVO", "NEUTRO", "POSITIVO")
CLASS_IDS = tuple(range(len(CLASS_NAMES)))

NAIVE_BAYES = "Naive Bayes"
GRU = "GRU"
CHALLENGER = "Challenger"

# Reviews per class in each split of the balanced dataset.
SAMPLE_SIZES = {"train": 3000, "validation": 500, "test": 500}

CONFIDENCE_THRESHOLD = 0.60
PUBLISHED_DECIMALS = 4
WORD_VECTOR_SIZE = 300


@dataclass(frozen=True)
class PruningSettings:
    """Document frequency and size limits for a vocabulary built from the training reviews."""

    min_reviews: int
    max_percent: int
    max_terms: int | None = None

    def max_reviews(self, n_reviews: int) -> int:
        """Return the maximum document frequency for `n_reviews` reviews, using exact integer arithmetic."""
        return self.max_percent * n_reviews // 100


@dataclass(frozen=True)
class SequenceSettings:
    """Settings for encoding reviews as sequences of `max_length` token IDs, each below `max_vocab_size`."""

    max_vocab_size: int
    max_length: int


@dataclass(frozen=True)
class TopicSettings:
    """Topic model hyperparameters."""

    n_topics: int = 5
    passes: int = 10
    leading_terms: int = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for epoch-based classifier training.

    Training stops early after `patience` epochs without a lower validation loss; the learning rate is
    halved after two such epochs. With `remeasure_train`, an epoch's training metrics are computed in an
    extra pass with its final weights; otherwise they are averaged over its mini-batches.

    Each model replica takes about `steps_per_average` steps on its own shard before the round's replicas
    are averaged. Rounds per epoch and replicas per round both scale with the square root of the corpus
    size, in the ratio `rounds_per_copy`. Neither depends on the number of cores or partitions.
    """

    learning_rate: float
    batch_size: int = 128
    max_epochs: int = 20
    patience: int = 3
    remeasure_train: bool = False
    steps_per_average: int = 12
    rounds_per_copy: float = 1.0


CLASSIC_PRUNING = PruningSettings(min_reviews=2, max_percent=95)
TOPIC_PRUNING = PruningSettings(min_reviews=5, max_percent=90, max_terms=5000)

LONG_SEQUENCES = SequenceSettings(max_vocab_size=20000, max_length=72)
SHORT_SEQUENCES = SequenceSettings(max_vocab_size=10000, max_length=35)

TOPICS = TopicSettings()

GRU_UNITS = 64
LEARNED_EMBEDDING_SIZE = 100
INPUT_DROPOUT = 0.3
DIMENSION_DROPOUT = 0.2

# Averaging weights across tasks reduces noise, allowing a much higher learning rate than on a single machine.
GRU_TRAINING_SETTINGS = TrainingSettings(learning_rate=0.02)
# Fine-tuning a trained network on new reviews needs only a few steps at a low learning rate.
GRU_FINE_TUNING_SETTINGS = TrainingSettings(
    learning_rate=0.002, max_epochs=3, patience=1
)
CHALLENGER_TRAINING_SETTINGS = TrainingSettings(
    learning_rate=0.05, batch_size=64, remeasure_train=True, steps_per_average=128
)
