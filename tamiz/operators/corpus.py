"""Build the validated, cleaned, three-class corpus from raw reviews, and upsert changes into the raw reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.errors import InvalidInput
from tamiz.functions import text
from tamiz.functions.classes import class_name, rating_to_class_id
from tamiz.operators.broadcasts import broadcast_if_small
from tamiz.settings import SPLITS

PREPARED_SCHEMA = (
    "review_id BIGINT, split STRING, text_raw STRING, label_original INT, sentiment_id INT, sentiment_label STRING,"
    " product_id BIGINT, product_category STRING"
)
PREPARED_COLUMNS = (
    "review_id",
    "split",
    "text_raw",
    "label_original",
    "sentiment_id",
    "sentiment_label",
)
PRODUCT_COLUMNS = ("product_id", "product_category")

_CONTENT_COLUMNS = ("text", "label", "split", *PRODUCT_COLUMNS)
TRACKED_SCHEMA = (
    "review_id BIGINT, text STRING, label INT, split STRING, product_id BIGINT, product_category STRING,"
    " line_id BIGINT, status STRING"
)


def _is_valid_split() -> Column:
    return F.col("split").isin(*SPLITS)


def _is_valid_label(lowest_label: int) -> Column:
    if lowest_label not in (0, 1):
        raise InvalidInput(f"ratings start at 0 or at 1, not at {lowest_label!r}")
    return F.col("label").between(lowest_label, lowest_label + 4)


def prepare(raw: DataFrame, lowest_label: int = 0) -> DataFrame:
    """Keep reviews with a valid split and label, clean their text and add their class. Other columns pass through.

    Ratings use a five-point scale starting at `lowest_label`: 0 for a 0-4 scale, 1 for a 1-5 scale.
    """
    valid = raw.filter(_is_valid_split() & _is_valid_label(lowest_label))
    sentiment = rating_to_class_id("label", lowest_label)
    derived_cols = {
        "text_raw": text.clean("text"),
        "sentiment_id": sentiment,
        "sentiment_label": class_name(sentiment),
    }
    return (
        valid.withColumns(derived_cols)
        .withColumnRenamed("label", "label_original")
        .drop("text")
    )


def get_rejected_rows(raw: DataFrame, lowest_label: int = 0) -> DataFrame:
    """Return the raw rows that `prepare` filters out, unchanged apart from an added `reason` column."""
    label_reason = F.when(_is_valid_label(lowest_label), None).otherwise(
        "unknown_label"
    )
    reason = F.when(_is_valid_split(), label_reason).otherwise("unknown_split")
    return raw.withColumn("reason", reason).filter("reason IS NOT NULL")


def category_or_empty() -> Column:
    """Return `product_category` with nulls replaced by the empty string, for use as a grouping key in reports."""
    return F.expr("coalesce(product_category, '') AS product_category")


def with_tracking_columns(raw: DataFrame) -> DataFrame:
    """Initialize raw reviews as a merge target, with a null `line_id` and the status `kept`."""
    return raw.selectExpr(
        "review_id",
        *_CONTENT_COLUMNS,
        "CAST(NULL AS BIGINT) AS line_id",
        "'kept' AS status",
    )


def upsert(tracked: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert valid delivered lines into tracked reviews, keeping the row with the highest `line_id` per review.

    The existing `line_id` is included in the comparison, so the upsert is idempotent and order-independent.
    Existing texts are not shuffled as long as the changed ids are small enough to broadcast.
    """
    latest_aggs = [
        F.max("line_id").alias("new_line_id"),
        F.max_by(F.struct(*_CONTENT_COLUMNS), "line_id").alias("content"),
    ]
    changes = materialize(lines.groupBy("review_id").agg(*latest_aggs))
    changed_ids = broadcast_if_small(changes.drop("content"))

    is_newer = F.expr(
        "new_line_id IS NOT NULL AND (line_id IS NULL OR line_id < new_line_id)"
    )
    unchanged = (
        tracked.join(changed_ids, "review_id", "left")
        .filter(~is_newer)
        .drop("new_line_id")
    )
    existing = tracked.select("review_id", "line_id", "status").join(
        changed_ids, "review_id", "left_semi"
    )
    upserts = changes.join(existing, "review_id", "left").filter(is_newer)
    status = "if(status IN ('kept', 'updated'), 'updated', 'inserted') AS status"
    return unchanged.unionByName(
        upserts.selectExpr("review_id", "content.*", "new_line_id AS line_id", status)
    )
