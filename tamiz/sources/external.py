"""Readers that convert external files (CSV, JSON Lines, word vectors, metric files) into input tables."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.cluster import create_small_dataframe
from tamiz.errors import InvalidInput
from tamiz.operators.lookup import Lookup
from tamiz.operators.ranking import ROW_BITS, number_rows
from tamiz.settings import CLASS_IDS, SAMPLE_SIZES
from tamiz.sources import files
from tamiz.sources.csv_files import read_external_csv
from tamiz.sources.tables import SCHEMAS


def reviews_csv(spark: SparkSession, path: str, lowest_label: int = 0) -> DataFrame:
    """Read `reviews_raw` from a CSV with text, label and split columns, or from a processed dataset's CSV.

    Use `lowest_label=1` for star ratings from 1 to 5. IDs are generated if the `review_id` column is missing.
    """
    df = read_external_csv(spark, path).withColumnsRenamed(
        {"text_raw": "text", "label_original": "label"}
    )
    if missing_cols := {"text", "label", "split"} - set(df.columns):
        raise InvalidInput(f"{path} lacks the columns {sorted(missing_cols)}")
    defaults = {
        "review_id": F.monotonically_increasing_id(),
        "product_id": F.lit(None),
        "product_category": F.lit(None),
    }
    df = df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
    typed_cols = (
        F.col(field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS["reviews_raw"])
    )
    return df.select(*typed_cols).withColumn("label", F.col("label") - lowest_label)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line` under a path, with its `file` and a `number` ordered by file name, then position."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "concat(_metadata.file_path, ' ', lpad(_metadata.file_block_start, 20, '0')) AS block",
        "value AS line",
    )
    block_lookup = Lookup.of(
        number_rows(lines_df.select("block").distinct(), ["block"], "block_number"),
        "block",
    )
    indexed_df = block_lookup.join(
        lines_df.withColumn("place", F.monotonically_increasing_id() % 2**ROW_BITS)
    )
    return indexed_df.select(
        (F.shiftleft("block_number", ROW_BITS) + F.col("place")).alias("number"),
        "file",
        "line",
    )


def delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `delivery_lines` from a directory of deliveries whose names sort in arrival order."""
    lines_df = _read_numbered_lines(spark, path)
    return lines_df.selectExpr(
        "number AS line_id", "substring_index(file, '/', -2) AS file_name", "line"
    )


def word_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Read `word_vector_lines` from a `.vec` text file."""
    return _read_numbered_lines(spark, path).selectExpr("number AS line_no", "line")


def run_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read `metric_files` from a path with one subdirectory per run, such as an artifact directory's `releases`."""
    documents_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*_metrics.json"
    )
    return documents_df.selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS file_path", "value AS body"
    )


def topic_names_file(spark: SparkSession, path: str) -> DataFrame:
    """Read `topic_names` from a JSON object that maps topic keys to names."""
    return create_small_dataframe(
        spark, files.read_json(spark, path).items(), SCHEMAS["topic_names"]
    )


def spanish_stop_words(spark: SparkSession) -> DataFrame:
    """Build `stop_words` from Spark's built-in Spanish list."""
    return create_small_dataframe(
        spark,
        zip(StopWordsRemover.loadDefaultStopWords("spanish")),
        SCHEMAS["stop_words"],
    )


def default_sample_sizes(spark: SparkSession) -> DataFrame:
    """Build `sample_sizes` with the default size for each split and class."""
    rows = [
        (split, class_id, size)
        for split, size in SAMPLE_SIZES.items()
        for class_id in CLASS_IDS
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["sample_sizes"])


# Maps each input table name to its reader.
READERS = {
    "reviews_raw": reviews_csv,
    "delivery_lines": delivery_files,
    "word_vector_lines": word_vector_file,
    "metric_files": run_folders,
    "topic_names": topic_names_file,
    "stop_words": spanish_stop_words,
    "sample_sizes": default_sample_sizes,
}
