"""Size checks that determine whether a DataFrame is safe to broadcast."""

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_SETTING = "spark.tamiz.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 128 * 2**20

# The driver builds all of a plan's broadcasts at once, so they share this fraction of its heap.
# No plan has more than _BROADCASTS_PER_PLAN broadcasts.
_HEAP_FRACTION = 0.25
_BROADCASTS_PER_PLAN = 8
_ROW_OVERHEAD_BYTES = 32


def _value_bytes(value: Column, dtype: DataType) -> Column:
    """Return the size in bytes of a value in Spark's row format."""
    match dtype:
        case StringType() | BinaryType():
            n_bytes = F.octet_length(value)
        case StructType():
            n_bytes = functools.reduce(
                operator.add,
                (_value_bytes(value[field.name], field.dataType) for field in dtype),
            )
        case ArrayType():
            n_bytes = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _value_bytes(x, dtype.elementType),
            )
        case MapType():
            keys_type = ArrayType(dtype.keyType)
            values_type = ArrayType(dtype.valueType)
            n_bytes = _value_bytes(F.map_keys(value), keys_type) + _value_bytes(
                F.map_values(value), values_type
            )
        case _:
            n_bytes = F.lit(0)
    return 8 + F.coalesce(n_bytes, F.lit(0)).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """Return the broadcast size in bytes of each row of `df`, including all columns."""
    return _ROW_OVERHEAD_BYTES + _value_bytes(F.struct(*df.columns), df.schema)


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the broadcast size of `df` in bytes with a single scan."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def flat_size_bytes(n_rows: int, string_bytes: int, n_columns: int) -> int:
    """Compute the equivalent of `measure_size_bytes` from known statistics, for a table without nested columns."""
    return string_bytes + n_rows * (_ROW_OVERHEAD_BYTES + 8 * (n_columns + 1))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. It triggers no job, but is too unreliable to justify a broadcast."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes: the configured value, or one derived from the driver heap size."""
    if (configured := spark.conf.get(BROADCAST_SETTING, None)) is not None:
        return int(configured)
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(
        int(heap_bytes * _HEAP_FRACTION / _BROADCASTS_PER_PLAN), MAX_BROADCAST_BYTES
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether `n_bytes` is within the broadcast limit."""
    return n_bytes <= broadcast_limit(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits. Joining a larger one shuffles both sides."""
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, measure_size_bytes(df))
        else df
    )
