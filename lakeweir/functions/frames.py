"""Schema Registry wire format for message values: a zero magic byte, a four-byte schema id, then the payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAGIC = b"\x00"
_HEADER_BYTES = 5


def encode_frame(schema_id: Column, payload: Column) -> Column:
    """Prepend the magic byte and schema id to a payload."""
    return F.concat(
        F.lit(_MAGIC), F.unhex(F.lpad(F.hex(schema_id), 8, "0")), payload.cast("binary")
    )


def extract_schema_id(value: Column) -> Column:
    """Return a frame's big-endian, unsigned schema id; null if the value has no valid frame header."""
    is_frame = (F.length(value) >= _HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(_MAGIC)
    )
    return F.when(
        is_frame, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def extract_payload(value: Column) -> Column:
    """Return the bytes that follow the frame header."""
    return F.substr(value, F.lit(_HEADER_BYTES + 1))
