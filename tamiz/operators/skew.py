"""Hot key detection and salted joins, which keep tasks balanced when join keys are skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.cluster import create_small_dataframe
from tamiz.settings import SEED

ROWS_PER_SALT_SETTING = "spark.tamiz.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 10_000

# Each hot key takes 16 bytes. Any key beyond this limit accounts for less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000
# Lookup entries are replicated per salt, and having more salts than shuffle partitions does not reduce skew further.
_MAX_SALTS = 200_000
# Expected number of sampled rows, within about 10%, for a key with exactly enough rows for one salt.
_SAMPLES_PER_SALT = 100

# Maps the hash of a key to its number of salts.
HotKeys = dict[int, int]
# Salts for null keys, which never match. xxhash64 returns its seed, 42, for null.
NULL_HOT_KEYS: HotKeys = {42: 10_000}


def _rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def hot_keys(frequencies: DataFrame, key: str, n_rows: Column) -> HotKeys:
    """Return salt counts for the keys with too many rows for one task, given a table with one row per key.

    Keys are identified by their hash, so the result size is bounded regardless of key length.
    """
    rows_per_salt = _rows_per_salt(frequencies.sparkSession)
    hot_df = frequencies.filter(n_rows > rows_per_salt).select(
        F.xxhash64(key), F.ceil(n_rows / rows_per_salt).alias("n")
    )
    return {
        digest: min(n_salts, _MAX_SALTS)
        for digest, n_salts in hot_df.orderBy(F.desc("n")).take(_MAX_HOT_KEYS)
    }


def count_and_find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Count the rows per key and return the `hot_keys`. Requires a full pass over the data."""
    return hot_keys(df.groupBy(key).count(), key, F.col("count"))


def estimate_hot_keys(
    facts: DataFrame, key: str, expand: Callable[[DataFrame], DataFrame]
) -> HotKeys:
    """Estimate the `hot_keys` of `expand(facts)` by expanding only a sample of the facts (1% by default).

    A key that occurs in twice as many facts as one salt should hold is missed with probability below 1e-14.
    """
    fraction = min(_SAMPLES_PER_SALT / _rows_per_salt(facts.sparkSession), 1.0)
    return hot_keys(
        expand(facts.sample(fraction, SEED)).groupBy(key).count(),
        key,
        F.col("count") / fraction,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_counts: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join `left` to `right` on `key`, salting the hot keys; `how` is "inner" or "left".

    For each key in `salt_counts`, left rows are distributed across the salts by a hash of all their columns,
    and right rows are replicated for each salt. `salt_counts` never changes the result.
    """
    if not salt_counts:
        return left.join(right, key, how)
    salts_df = F.broadcast(
        create_small_dataframe(
            left.sparkSession, salt_counts.items(), "_digest BIGINT, _n_salts BIGINT"
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salts_df, F.xxhash64(key) == F.col("_digest"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_left = with_salt(
        left,
        F.when(n_salts > 1, F.pmod(F.xxhash64(*left.columns), n_salts)).otherwise(0),
    )
    replicated_right = with_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")
