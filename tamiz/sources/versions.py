"""Versioned output directories, updated by publishing a new version instead of deleting the old one.

A job writes to a new subdirectory and adds a commit marker last. Readers use the latest committed
subdirectory, so they never see partial output, and a job that fails midway can simply be rerun.
Nothing is renamed, which makes this safe on object stores too.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.errors import MissingArtifact
from tamiz.sources import files

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 8
# Later versions are grouped into subdirectories of this size, so a lookup never lists a stream's full history.
_PER_SHELF = 1000


def parse_version_number(version_path: str) -> int:
    """Extract the version number from a version path."""
    return int(posixpath.basename(version_path)[1 : 1 + _VERSION_DIGITS])


@dataclass(frozen=True)
class Versions:
    """The published versions of one output, identified by path."""

    spark: SparkSession
    folder: str

    def _shelf(self, version: int) -> str:
        return (
            f"{self.folder}/from{version - version % _PER_SHELF:0{_VERSION_DIGITS}d}"
            if version >= _PER_SHELF
            else self.folder
        )

    def _shelves(self) -> list[str]:
        group_dirs = files.find(self.spark, self.folder, "from[0-9]*")
        return [
            self.folder,
            *(
                f"{self.folder}/{posixpath.basename(group_dir)}"
                for group_dir in group_dirs
            ),
        ]

    def _published(self, group_dir: str, prefix: str = "v[0-9]") -> list[str]:
        return [
            f"{group_dir}/{marker.split('/')[-2]}"
            for marker in files.find(
                self.spark, group_dir, f"{prefix}*/{_COMMIT_MARKER}"
            )
        ]

    def all(self) -> list[str]:
        """Return the paths of all published versions, oldest first."""
        return [
            version_path
            for group_dir in self._shelves()
            for version_path in self._published(group_dir)
        ]

    def numbered(self, version: int) -> str | None:
        """Return the path of the given version, or None if it has not been published."""
        return max(
            self._published(self._shelf(version), f"v{version:0{_VERSION_DIGITS}d}-"),
            default=None,
        )

    def newest(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        return next(
            (
                paths[-1]
                for group_dir in reversed(self._shelves())
                if (paths := self._published(group_dir))
            ),
            None,
        )

    def latest(self) -> str:
        """Return the path of the latest published version, or raise `MissingArtifact` if there is none."""
        if not (version_path := self.newest()):
            raise MissingArtifact(f"nothing has been published in {self.folder}")
        return version_path

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and publish it if the block exits without an exception."""
        if version is None:
            version = (
                parse_version_number(previous_path) + 1
                if (previous_path := self.newest())
                else 0
            )
        version_path = f"{self._shelf(version)}/v{version:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}"
        yield version_path
        files.write_text(self.spark, f"{version_path}/{_COMMIT_MARKER}", "")


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet directories using the given schema and its column order. The result is empty if no paths are given."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_type).parquet(*paths).selectExpr(*struct_type.names)


def publish_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Publish `rows` as the next version in `folder` and return a DataFrame that reads the published files."""
    spark = rows.sparkSession
    with Versions(spark, folder).publish() as version_path:
        rows.write.partitionBy(*partition_by).parquet(version_path)
    return read_table(spark, rows.schema, version_path)
