"""Small-file I/O on any file system Spark is configured for: local, HDFS or an object store."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from tamiz.errors import MissingArtifact

_COPY_BUFFER_BYTES = 2**20


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Return the raw `FileSystem` and `Path`, bypassing local checksum files that manual edits would invalidate."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    has_checksums = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if has_checksums else fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match a glob pattern."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
    fs, hadoop_path = get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingArtifact(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def concatenate_files(
    spark: SparkSession, source_paths: Iterable[str], path: str
) -> None:
    """Concatenate files into a new file, streaming their bytes instead of loading them into memory."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for source_path in source_paths:
            source_fs, source_hadoop_path = get_fs_and_path(spark, source_path)
            with closing(source_fs.open(source_hadoop_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it on exit."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file, indented and with non-ASCII characters unescaped for easy reading and editing."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))
