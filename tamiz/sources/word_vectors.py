"""Parse pretrained word vectors in text format: a `COUNT SIZE` header, then one word and its vector per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import WHITE_SPACE
from tamiz.settings import WORD_VECTOR_SIZE

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_HEADER_PATTERN = r"^\d+ \d+\s*$"


def extract_leading_word() -> Column:
    """Extract the first word of a line without parsing its vector."""
    return F.substring_index("line", " ", 1)


def parse_vector_lines(lines_df: DataFrame, size: int = WORD_VECTOR_SIZE) -> DataFrame:
    """Parse each line into `line_no`, `word`, `vector` and `like_header`. Malformed lines get a null vector."""
    is_well_formed = F.col("line").rlike(
        rf"\A[^ ]++(?: {_NUMBER_PATTERN}){{{size}}}+\z"
    )
    vector = F.when(
        is_well_formed, F.slice(F.split("line", " "), 2, size).cast("array<float>")
    )
    is_finite = F.expr("greatest(array_max(vector), -array_min(vector)) < float('inf')")
    return (
        lines_df.withColumn("line", F.expr(f"trim(TRAILING '{WHITE_SPACE}' FROM line)"))
        .select(
            "line_no",
            extract_leading_word().alias("word"),
            F.col("line").rlike(_HEADER_PATTERN).alias("like_header"),
            # Explode a single-element array so Spark does not repeat the parse in downstream filters.
            F.explode(F.array(vector)).alias("vector"),
        )
        .withColumn("vector", F.when(is_finite, F.col("vector")))
    )


def get_latest_vectors(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by word, keeping the vector from the last valid line."""
    return (
        parsed_df.filter("vector IS NOT NULL")
        .groupBy("word")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by("vector", "line_no").alias("vector"),
        )
    )


def count_malformed_lines(parsed_df: DataFrame) -> int:
    """Count the lines with a null vector, excluding a header on the first line."""
    counts_df = parsed_df.selectExpr(
        "count_if(vector IS NULL) AS unusable",
        "min_by(like_header, line_no) AS has_header",
    )
    n_null_vectors, has_header = counts_df.first()
    return n_null_vectors - bool(has_header)
