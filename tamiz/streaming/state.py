"""State store configuration and partition sizing.

Spark fixes the number of state partitions when a stream first starts, but the state keeps growing
and the cluster may change. The partition count is therefore derived from the expected number of keys.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

MIN_PARTITIONS = 8
# A stream that starts from a backlog is sized for this multiple of the backlog's row count.
BACKLOG_GROWTH = 10

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StateSize:
    """The number of state keys a stream is expected to reach, and the target number per partition.

    Five million keys take a few hundred megabytes, which another executor can restore in seconds.
    """

    expected_keys: int = 0
    keys_per_partition: int = 5_000_000

    @classmethod
    def of_backlog(
        cls, *backlog_dfs: DataFrame, expected_keys: int | None = None
    ) -> "StateSize":
        """Size the state for `expected_keys` if given, otherwise for one key per backlog row plus headroom for growth."""
        return cls(
            BACKLOG_GROWTH * sum(df.count() for df in backlog_dfs)
            if expected_keys is None
            else expected_keys
        )

    @property
    def partitions(self) -> int:
        """The number of state partitions, independent of cluster size and shuffle settings."""
        return max(
            math.ceil(self.expected_keys / self.keys_per_partition), MIN_PARTITIONS
        )

    def warn_if_outgrown(
        self, progress: StreamingQueryProgress | None, folder: str
    ) -> None:
        """Log a warning if a state operator holds more keys than its checkpointed partition count is sized for."""
        for operator in progress.stateOperators if progress else ():
            if (
                operator.numRowsTotal
                > operator.numShufflePartitions * self.keys_per_partition
            ):
                log.warning(
                    "%s holds %d keys in %d partitions; replay it into a new folder with more expected keys",
                    folder,
                    operator.numRowsTotal,
                    operator.numShufflePartitions,
                )
