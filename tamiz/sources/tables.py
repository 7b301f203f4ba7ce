"""Input tables, each stored as a Parquet file or directory named `<table>.parquet` in a data directory."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.errors import InvalidInput
from tamiz.settings import CLASS_IDS, SPLITS
from tamiz.sources import files

SCHEMAS = {
    "reviews_raw": "review_id BIGINT, text STRING, label INT, split STRING, product_id BIGINT, product_category STRING",
    "submissions": (
        "submission_id BIGINT, text STRING, stars INT, product_id BIGINT, product_category STRING,"
        " submitted_at TIMESTAMP_LTZ, received_at TIMESTAMP_LTZ"
    ),
    "delivery_lines": "line_id BIGINT, file_name STRING, line STRING",
    "word_vector_lines": "line_no BIGINT, line STRING",
    "network_weights": "tensor STRING, n_rows INT, n_cols INT, weights ARRAY<FLOAT>",
    "stop_words": "word STRING",
    "topic_names": "topic_key STRING, topic_name STRING",
    "sample_sizes": "split STRING, sentiment_id INT, n INT",
    "metric_files": "file_path STRING, body STRING",
}

# Below the minimum input size per core, a scan leaves cores idle; above the maximum, it never does.
_MIN_BYTES_PER_CORE = 2 * 2**20
_MAX_BYTES_PER_CORE = 128 * 2**20


def scan_occupies(df: DataFrame, path: str, cores: int) -> bool:
    """Return whether scanning `path` yields enough non-empty partitions to use nearly all `cores`."""
    bytes_per_core = files.get_size_in_bytes(df.sparkSession, path) / cores
    if not _MIN_BYTES_PER_CORE < bytes_per_core < _MAX_BYTES_PER_CORE:
        return bytes_per_core >= _MAX_BYTES_PER_CORE
    return df.select(F.spark_partition_id()).distinct().count() > 0.8 * cores


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table by its ID (the first column) only if it has too few row groups to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if scan_occupies(df, path, cores) else df.repartition(cores, df.columns[0])
    )


@dataclass(frozen=True)
class Tables:
    """Catalog of the input tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def _existing_path(self, name: str) -> str:
        if not files.exists(self.spark, self.path(name)):
            raise InvalidInput(f"the data folder {self.folder} has no table {name}")
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._existing_path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table and repartition it if needed for expensive per-row work, such as text processing."""
        return repartition_if_needed(self.read(name), self.path(name))

    def check_schema(self, name: str) -> None:
        """Raise `InvalidInput` if a declared column is missing from the stored table or has the wrong type."""
        actual_types = dict(self.spark.read.parquet(self._existing_path(name)).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise InvalidInput(f"{name}: {'; '.join(mismatches)}")

    def stop_words(self) -> list[str]:
        """Return the distinct stop words, which are saved with a topic model."""
        return sorted(
            self.read("stop_words").dropna().distinct().toArrow()["word"].to_pylist()
        )

    def fingerprints(self, names: Iterable[str]) -> dict[str, int | None]:
        """Return a hash of each table's file metadata for change detection. No file is opened."""

        def compute_fingerprint(name: str) -> int | None:
            files_df = self.spark.read.load(
                self._existing_path(name), "binaryFile", recursiveFileLookup=True
            )
            return files_df.selectExpr(
                "bit_xor(xxhash64(_metadata.file_name, length, modificationTime))"
            ).first()[0]

        return {name: compute_fingerprint(name) for name in names}

    def topic_names(self, n_topics: int) -> dict[str, str]:
        """Return the manually assigned names of the first `n_topics` topics, by topic key."""
        is_requested = F.col("topic_key").isin(
            [topic_key(topic_id) for topic_id in range(n_topics)]
        )
        return dict(self.read("topic_names").filter(is_requested).dropna().collect())

    def sample_sizes(self) -> dict[tuple[str, int], int]:
        """Return the target sample size for each split and class that has one configured."""
        is_valid = F.col("split").isin(*SPLITS) & F.col("sentiment_id").isin(*CLASS_IDS)
        return {
            (split, class_id): size
            for split, class_id, size in self.read("sample_sizes")
            .filter(is_valid)
            .collect()
        }


def topic_key(topic_id: int) -> str:
    """Return the key that identifies a topic in tables and files."""
    return f"topic_{topic_id}"
