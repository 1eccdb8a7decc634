"""Helpers for Python workers: distribute this library to executors and access shared file systems."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyarrow import fs
from pyspark.sql import SparkSession

from lakeweir.session import new_work_folder
from lakeweir.sources import filesystem

_PATH = re.compile(
    r"(?:(?P<scheme>\w+):(?://(?P<authority>[^/]*))?)?(?P<path>.*)", re.DOTALL
)

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _iter_module_sources(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so it does not have to be installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_module_sources(files(__package__), __package__):
                archive.writestr(name, source)
        path = f"{new_work_folder(spark, __package__)}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


@cache
def _filesystem_from_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    parts = _PATH.fullmatch(path)
    if parts["scheme"] in (None, "file"):
        return fs.LocalFileSystem(), parts["path"]
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    arrow_fs, root_path = _filesystem_from_uri(
        f"{scheme}://{parts['authority'] or ''}/"
    )
    return arrow_fs, root_path.rstrip("/") + parts["path"]
