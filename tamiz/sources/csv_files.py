"""Lossless CSV I/O in the common dialect: quotes doubled, nulls as empty fields, empty strings as `""`."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to U+0000, which the parser would then drop from string values.
    "charToEscapeQuoteEscaping": '"',
    # Set explicitly so that CR and CRLF inside a value are not normalized as line endings.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, one per task, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """Read CSV files whose header matches the declared schema, failing on malformed records."""
    # The parser substitutes this sentinel for empty fields; it matches no real value, including the empty string.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        enforceSchema=False,
    )


def read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an external CSV with LF or CRLF line endings as string columns named by its header."""
    options = {name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"}
    return spark.read.options(**options).csv(path, multiLine=True)
