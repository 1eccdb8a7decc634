"""Decode flat Avro records whose writer schema varies by row.

This is an Arrow UDF because ``from_avro`` needs an extra package and a single literal schema, and
does not detect trailing bytes. Records that share a schema are decoded together, field by field.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _BatchDecoder:
    """Vectorized decoder with one cursor per payload in a contiguous buffer. Reads advance the rows in ``mask``."""

    def __init__(self, payloads: pa.LargeBinaryArray):
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(payloads) + 1)
        self._bytes = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self._at = offsets[:-1].copy()
        self._end = offsets[1:]
        self._is_valid = np.ones(len(payloads), bool)

    def _read_byte(self, mask: np.ndarray) -> np.ndarray:
        has_byte = mask & (self._at < self._end)
        self._is_valid &= has_byte | ~mask
        values = np.where(has_byte, self._bytes[self._at], 0)
        self._at += has_byte
        return values

    def _read_long(self, mask: np.ndarray) -> np.ndarray:
        """Read a zigzag-encoded varint of one to ten bytes, with seven data bits per byte."""
        raw = np.zeros(len(mask), np.uint64)
        for shift in range(0, 64, 7):
            byte = self._read_byte(mask)
            raw |= (byte & 0x7F).astype(np.uint64) << shift
            self._is_valid &= (shift < 63) | (byte <= 1)
            mask = byte >= 0x80
            if not mask.any():
                break
        return (raw >> 1).view(np.int64) ^ -(raw & 1).view(np.int64)

    def _as_choice(self, values: np.ndarray) -> np.ndarray:
        self._is_valid &= (values == 0) | (values == 1)
        return values == 1

    def _read_bytes(self, mask: np.ndarray) -> pa.Array:
        lengths = self._read_long(mask)
        self._is_valid &= (lengths >= 0) & (lengths <= self._end - self._at)
        starts = self._at.copy()
        self._at += np.where(self._is_valid, lengths, 0)
        # Interleaving start and end offsets puts the values at even indices and the gaps at odd indices.
        offsets = np.column_stack([starts, self._at]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)[::2]

    def read_texts(self, field_type: str) -> pa.Array:
        """Read the next field of every payload as string bytes. A type ending in ``?`` is nullable."""
        mask = np.ones(len(self._at), bool)
        if field_type.endswith("?"):
            mask = self._as_choice(self._read_long(mask))
        match field_type.removesuffix("?"):
            case "boolean":
                values = pa.array(self._as_choice(self._read_byte(mask))).cast(
                    pa.string()
                )
            case "bigint":
                values = pa.array(self._read_long(mask)).cast(pa.string())
            case _:
                values = self._read_bytes(mask)
        return pc.if_else(mask, values.cast(pa.binary()), None)

    def ended_well(self) -> np.ndarray:
        """Return a mask of the payloads that decoded without errors and have no trailing bytes."""
        return self._is_valid & (self._at == self._end)


def _read_records(payloads: pa.Array, field_types: list[str]) -> pa.Array:
    decoder = _BatchDecoder(payloads.cast(pa.large_binary()))
    n_rows = len(payloads)
    n_fields = len(field_types)
    column_major = pa.chunked_array(
        list(map(decoder.read_texts, field_types)), pa.binary()
    ).combine_chunks()
    row_major = column_major.take(
        np.arange(n_rows * n_fields).reshape(n_fields, n_rows).T.ravel()
    )
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_fields
    return pa.ListArray.from_arrays(
        offsets, row_major, mask=pa.array(~decoder.ended_well())
    )


def _read_batch(payloads: pa.Array, layouts: pa.Array) -> pa.Array:
    records = pa.nulls(1, pa.list_(pa.binary()))
    record_indices = np.zeros(len(payloads), np.int64)
    for layout in layouts.filter(payloads.is_valid()).unique().drop_null():
        row_indices = pc.indices_nonzero(
            pc.and_(pc.equal(layouts, layout), payloads.is_valid())
        ).to_numpy()
        record_indices[row_indices] = len(records) + np.arange(len(row_indices))
        records = pa.concat_arrays(
            [records, _read_records(payloads.take(row_indices), layout.as_py().split())]
        )
    return records.take(record_indices)


def decode_avro_as_strings(payload: Column, fields: Column) -> Column:
    """Decode a binary record into an array of strings; null if it is truncated, invalid or has trailing bytes.

    ``fields`` is an array of structs with ``field_type`` and ``is_nullable``, in writer schema order. bigint is
    encoded as an Avro long, boolean as a boolean, and all other field types as strings.
    """
    types = F.transform(
        fields,
        lambda field: F.concat_ws(
            "", field["field_type"], F.when(field["is_nullable"], "?")
        ),
    )
    values = F.arrow_udf(_read_batch, "array<binary>")(
        payload, F.array_join(types, " ")
    ).cast("array<string>")
    return F.when(F.is_valid_utf8(F.array_join(values, " ")), values)
