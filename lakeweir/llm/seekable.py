"""The file format for token ids: one zstandard frame per document, and a seek table at the end.

Files follow the published Zstandard Seekable Format, so ``zstd -d`` decompresses one to raw token ids. All numbers are
little-endian. A file contains, in order:

- one independent frame per document, with its token ids;
- the catalog, a skippable frame: a checksum, the bytes per token id, then each document's id and null flag;
- the seek table, a skippable frame: each earlier frame's compressed size, decompressed size and checksum, then a footer.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from lakeweir.llm.words import lengths_to_offsets

# Format magic numbers and flags. The catalog uses one of the 16 magic numbers zstandard reserves for skippable frames.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CATALOG_MAGIC = 0x184D2A50
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype(
    [("compressed_size", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)
_CATALOG_CHECKSUM = struct.Struct("<I")
_CATALOG_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is malformed or does not match its seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class Writer:
    """Streams documents to an open file. Only their entries in the catalog and the seek table stay in memory."""

    def __init__(self, sink: BinaryIO, id_type: np.dtype, level: int):
        self._sink = sink
        self._id_type = id_type
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self._id_type, copy=False).tobytes()
        self._append(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _CATALOG_ENTRY
        ).tobytes()
        catalog = bytes([self._id_type.itemsize]) + entries
        self._append(
            _build_skippable_frame(
                _CATALOG_MAGIC, _CATALOG_CHECKSUM.pack(_checksum(catalog)) + catalog
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )


class Reader:
    """Loads the seek table and catalog from an open file, then reads document frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._read_seek_table()
        self._offsets = lengths_to_offsets(self._frames["compressed_size"])

        payload = self._read_frames(len(self._frames) - 1, len(self._frames))[
            _SKIPPABLE_HEADER.size :
        ]
        catalog = payload[_CATALOG_CHECKSUM.size :]
        if _CATALOG_CHECKSUM.unpack_from(payload) != (_checksum(catalog),):
            raise CorruptFileError("The catalog is damaged")
        bytes_per_id = catalog[0]
        entries = np.frombuffer(catalog, _CATALOG_ENTRY, offset=1)
        self.id_type = np.dtype(f"<u{bytes_per_id}")
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["is_null"].copy()
        )
        self.lengths = self._frames["size"][:-1].astype(np.int64) // bytes_per_id

    def _read_seek_table(self) -> np.ndarray:
        end = self._source.size() - _FOOTER.size
        if end < 0:
            raise CorruptFileError("The file is too short for a seek table")
        n_frames, flags, magic = _FOOTER.unpack(self._source.read_at(_FOOTER.size, end))
        start = end - n_frames * _SEEK_ENTRY.itemsize
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or start < 0:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        frames = np.frombuffer(self._source.read_at(end - start, start), _SEEK_ENTRY)
        if (
            frames["compressed_size"].sum(dtype=np.int64) + _SKIPPABLE_HEADER.size
            != start
        ):
            raise CorruptFileError(
                "The frames of the seek table do not add up to the file"
            )
        return frames

    def _read_frames(self, start: int, end: int) -> bytes:
        return self._source.read_at(
            self._offsets[end] - self._offsets[start], self._offsets[start]
        )

    def _decompress(self, index: int, frame: bytes) -> bytes:
        _, size, checksum = self._frames[index].item()
        try:
            content = (
                self._decompressor.decompress(frame)
                if zstandard.frame_content_size(frame) == size
                else b""
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be decompressed") from error
        if _checksum(content) != checksum:
            raise CorruptFileError(f"Frame {index} fails its checksum")
        return content

    def read(self, indices: Sequence[int]) -> np.ndarray:
        """Return the concatenated token ids of the documents at ``indices``. Reads of adjacent frames are coalesced."""
        contents = []
        for run in filter(
            len,
            np.split(np.asarray(indices), np.flatnonzero(np.diff(indices) != 1) + 1),
        ):
            compressed = self._read_frames(run[0], run[-1] + 1)
            offsets = (
                self._offsets[run[0] : run[-1] + 2] - self._offsets[run[0]]
            ).tolist()
            for index, start, end in zip(
                run.tolist(), offsets, offsets[1:], strict=False
            ):
                contents.append(self._decompress(index, compressed[start:end]))
        return np.frombuffer(b"".join(contents), self.id_type)
