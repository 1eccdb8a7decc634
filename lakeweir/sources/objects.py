"""Executor-side helpers for listing and reading landing files.

Spark's file sources skip zero-byte files and names that start with ``_`` or ``.``, even when the path is given
explicitly. Upstream producers control the file names, so landing files are opened through Arrow instead.
"""

from __future__ import annotations

import io
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from lakeweir.workers import resolve_filesystem

LISTING_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)

# Extensions of files that are decompressed on read and are therefore not splittable.
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")

# Maximum number of directories a task lists per input path. The rest are returned for redistribution across tasks.
MAX_FOLDERS_PER_WALK = 64

_BLOCK_BYTES = 8 * 2**20


def _walk_path(path: str) -> Iterator[pa.RecordBatch]:
    arrow_fs, fs_path = resolve_filesystem(path)

    def to_record_batch(file_infos: list[fs.FileInfo]) -> pa.RecordBatch:
        paths = [path + info.path[len(fs_path) :] for info in file_infos]
        sizes = [info.size for info in file_infos]
        mtimes = [info.mtime for info in file_infos]
        return pa.record_batch(
            [paths, sizes, mtimes, [not info.is_file for info in file_infos]],
            LISTING_ENTRY_SCHEMA,
        )

    root_info = arrow_fs.get_file_info(fs_path)
    if root_info.is_file:
        yield to_record_batch([root_info])
        return
    pending_dirs = deque([root_info])
    for _ in range(MAX_FOLDERS_PER_WALK):
        children = arrow_fs.get_file_info(fs.FileSelector(pending_dirs.popleft().path))
        pending_dirs += [
            child for child in children if child.type == fs.FileType.Directory
        ]
        yield to_record_batch([child for child in children if child.is_file])
        if not pending_dirs:
            return
    yield to_record_batch(list(pending_dirs))


def visit_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each ``file_path`` into the files at or under it, plus any directories not yet listed."""
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            yield from _walk_path(path)


def read_whole_files(paths: pa.Array) -> Iterator[bytes | None]:
    """Yield the content of each file, or None if it cannot be read."""
    for path in paths.to_pylist():
        arrow_fs, fs_path = resolve_filesystem(path)
        try:
            with arrow_fs.open_input_stream(fs_path, compression=None) as stream:
                yield stream.read()
        except OSError:
            yield None


def open_errors(paths: pa.Array) -> pa.Array:
    """Return the error message from opening and reading each file, or null if it is readable."""

    def get_read_error(path: str) -> str | None:
        arrow_fs, fs_path = resolve_filesystem(path)
        try:
            with arrow_fs.open_input_file(fs_path) as stream:
                stream.read(1)
        except OSError as error:
            return str(error)
        return None

    return pa.array(map(get_read_error, paths.to_pylist()), pa.string())


def _read_blocks(path: str, start: int, end: int, decompress: bool) -> Iterator[bytes]:
    """Yield the lines that start within a byte range, in LF-terminated blocks of roughly ``_BLOCK_BYTES``."""
    arrow_fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(
        arrow_fs.open_input_stream(fs_path)
        if decompress
        else arrow_fs.open_input_file(fs_path)
    ) as stream:
        offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
        while offset < end and (block := stream.read(min(end - offset, _BLOCK_BYTES))):
            if not block.endswith(b"\n"):
                block += stream.readline().removesuffix(b"\n") + b"\n"
            offset += len(block)
            yield block


def count_lines(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Count the lines that start within each byte range of an uncompressed file."""
    splits = zip(paths.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
    return pa.array(
        [
            sum(block.count(b"\n") for block in _read_blocks(*split, False))
            for split in splits
        ],
        pa.int64(),
    )


def _read_split_lines(split: dict, verbatim: bool) -> Iterator[pa.RecordBatch]:
    path = split["file_path"]
    line_no = split["lines_before"] + 1
    for block in _read_blocks(
        path,
        split["start"],
        split["end"],
        not verbatim and path.endswith(COMPRESSED_EXTENSIONS),
    ):
        if not verbatim:
            block = (block.removeprefix(BOM_UTF8) if line_no == 1 else block).replace(
                b"\r\n", b"\n"
            )
        lines = pc.split_pattern(pa.array([block[:-1]], pa.binary()), "\n").flatten()
        line_numbers = pa.array(np.arange(line_no, line_no + len(lines)), pa.int32())
        yield pa.record_batch(
            {
                "file_path": pa.repeat(path, len(lines)),
                "line_no": line_numbers,
                "line_text": lines,
            }
        )
        line_no += len(lines)


def read_splits(
    batches: Iterator[pa.RecordBatch], verbatim: bool
) -> Iterator[pa.RecordBatch]:
    """Read file splits as numbered binary lines, using each split's ``lines_before`` as its line offset."""
    for batch in batches:
        for split in batch.to_pylist():
            yield from _read_split_lines(split, verbatim)
