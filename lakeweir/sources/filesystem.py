"""Hadoop FileSystem helpers for operations that Spark has no API for. Each path determines its file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with a scheme) so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's non-hidden entries, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under a path, and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, overwriting it if it exists."""
    write_bytes(spark, path, text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by renaming a temporary file. Raises ``FileExistsError`` if ``path`` exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def list_partition_values(
    spark: SparkSession, root: str, partition_col: str
) -> list[str]:
    """List the values of a partition column that have a directory directly under ``root``."""
    values = [
        child.removeprefix(f"{partition_col}=")
        for child in list_child_names(spark, root)
        if child.startswith(f"{partition_col}=")
    ]
    return [
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    ]


def build_partition_path(root: str, partition_spec: Mapping[str, object]) -> str:
    """Return the Hive-style partition path that Spark uses for the given partition values."""

    def escape_value(value: object) -> str:
        return (
            _HIVE_DEFAULT_PARTITION
            if value in (None, "")
            else _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )
        )

    return "/".join(
        [
            root,
            *(
                f"{name}={escape_value(value)}"
                for name, value in partition_spec.items()
            ),
        ]
    )
