"""I/O for the JSON metric files produced by a training run, one per classifier."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.cluster import create_small_dataframe
from tamiz.functions import strict_json
from tamiz.functions.classes import class_column_names
from tamiz.settings import CLASS_NAMES, GRU, NAIVE_BAYES
from tamiz.sources import files

_RATIO_METRICS = (
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "f1_weighted",
)
_FIELDS = (
    *_RATIO_METRICS,
    "f1_per_class",
    "inference_time_s",
    "confusion_matrix",
    "training_epochs",
)

# Maps each output column to its source expression in the parsed record and its SQL type.
_COLUMNS = {
    **{name: (f"record.{name}", "DOUBLE") for name in _RATIO_METRICS},
    **{
        column: (f"try_variant_get(record.f1_per_class, '$.{name}')", "DOUBLE")
        for column, name in zip(class_column_names("f1"), CLASS_NAMES)
    },
    "inference_time_s": ("record.inference_time_s", "DOUBLE"),
    "confusion_matrix": ("record.confusion_matrix", "ARRAY<ARRAY<BIGINT>>"),
    "training_epochs": ("record.training_epochs", "INT"),
}


def model_slug(model_name: str) -> str:
    """Format a model name for use in file and directory names."""
    return model_name.lower().replace(" ", "_")


def _metric_file_suffix(model_name: str) -> str:
    return f"/{model_slug(model_name)}_metrics.json"


def metrics_to_document(metrics: Row, **extra_fields: Any) -> dict[str, Any]:
    """Convert a row of published metrics to the metric file format."""
    document = metrics.asDict()
    document["f1_per_class"] = {
        name: document.pop(column)
        for column, name in zip(class_column_names("f1"), CLASS_NAMES)
    }
    return document | extra_fields


def documents_to_dataframe(
    spark: SparkSession, documents: Iterable[dict[str, Any]]
) -> DataFrame:
    """Build a DataFrame of published metrics with one row per metric document."""
    ratios_ddl = ", ".join(
        f"{name} DOUBLE" for name in (*_RATIO_METRICS, *class_column_names("f1"))
    )
    schema = StructType.fromDDL(
        f"model STRING, test_reviews BIGINT, {ratios_ddl}, confusion_matrix ARRAY<ARRAY<BIGINT>>"
    )
    rows = []
    for document in documents:
        f1_scores = {
            column: document["f1_per_class"][name]
            for column, name in zip(class_column_names("f1"), CLASS_NAMES)
        }
        rows.append([(document | f1_scores)[column] for column in schema.names])
    return create_small_dataframe(spark, rows, schema)


def write_metric_file(
    spark: SparkSession, run_dir: str, document: dict[str, Any]
) -> None:
    """Write a metric file, named after its model, to a run directory."""
    files.write_json(spark, run_dir + _metric_file_suffix(document["model"]), document)


def read_metric_file(
    spark: SparkSession, run_dir: str, model_name: str
) -> dict[str, Any]:
    """Read a model's metric file from a run directory."""
    return files.read_json(spark, run_dir + _metric_file_suffix(model_name))


def parse_metric_files(
    files_df: DataFrame, model_names: tuple[str, ...] = (NAIVE_BAYES, GRU)
) -> DataFrame:
    """Parse each metric file for `model_names` into a typed row. A file is `usable` if it has a macro F1."""
    model_col = F.coalesce(
        *(
            F.when(F.col("file_path").endswith(_metric_file_suffix(name)), name)
            for name in model_names
        )
    )
    return (
        files_df.withColumn("model", model_col)
        .filter("model IS NOT NULL")
        .transform(strict_json.with_record, "body", _FIELDS)
        .withColumn(
            "usable",
            F.expr(
                f"{strict_json.cast_variant_sql(*_COLUMNS['f1_macro'])} IS NOT NULL"
            ),
        )
        .select(
            F.regexp_replace("file_path", r"/[^/]*+\z", "").alias("run_name"),
            "model",
            "usable",
            *(
                F.expr(
                    f"if(usable, {strict_json.cast_variant_sql(*field)}, NULL) AS {name}"
                )
                for name, field in _COLUMNS.items()
            ),
        )
    )
