"""Brute-force reference implementations for formatting and decoding topic messages."""

import io

from tests.brute_force.values import (
    is_castable,
    group_by,
    parse_json,
    try_cast,
    to_text,
)

ATTEMPT_FIELDS = ["attempt_id", "phone_no", "purpose", "channel", "attempted_at"]


def topic_consume(lake):
    for message in lake["topic_messages"]:
        key, value, headers = (
            message["message_key"],
            message["message_value"],
            message["headers"],
        )
        yield {
            **message,
            "key_text": None if key is None else key.decode(errors="replace"),
            "value_hex": None if value is None else value.hex(),
            "header_texts": headers
            and [
                f"{h['header_key'] or ''}={(h['header_value'] or b'').hex()}"
                for h in headers
            ],
        }


def parse_message_frames(lake, topic, data_format):
    """Yield (message, status, schema ID, schema fields) per message. Status is None if it is ready to decode."""
    registry = {
        row["registry_no"]: row["schema_fields"]
        for row in lake["feed_schemas"]
        if row["data_format"] == data_format
    }
    for message in lake["topic_messages"]:
        value = message["message_value"]
        if message["topic"] != topic:
            continue
        if value is None or len(value) < 5 or value[0] != 0:
            yield message, "tombstone" if value is None else "bad_frame", None, None
        else:
            schema_id = int.from_bytes(value[1:5])
            yield message, (
                None if schema_id in registry else "unknown_schema"
            ), schema_id, registry.get(schema_id)


def read_json(payload, fields):
    parsed = parse_json(payload)
    if not isinstance(parsed, dict):
        return "bad_payload", {}
    values = {
        field["field_name"]: to_text(parsed.get(field["field_name"]))
        for field in fields
    }
    for field, text in zip(fields, values.values()):
        if not (
            field["is_nullable"]
            if text is None
            else is_castable(text, field["field_type"])
        ):
            return "invalid", {}
    return "ok", {
        **values,
        "attempted_at": try_cast(values.get("attempted_at"), "timestamp"),
    }


def read_avro(payload, fields):
    stream = io.BytesIO(payload)

    def read_bytes(size):
        assert 0 <= size <= len(payload) - stream.tell()
        return stream.read(size)

    def read_long():
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        zigzag = sum(
            (byte % 128) * 128**index for index, byte in enumerate(varint_bytes)
        )
        assert len(varint_bytes) <= 10 and zigzag < 2**64
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    readers = {
        "bigint": read_long,
        "boolean": lambda: {0: False, 1: True}[read_bytes(1)[0]],
        "string": lambda: read_bytes(read_long()).decode(),
    }
    try:
        record = {}
        for field in fields:
            is_present = not field["is_nullable"] or {0: False, 1: True}[read_long()]
            record[field["field_name"]] = (
                readers[field["field_type"]]() if is_present else None
            )
        assert not stream.read()
    except (AssertionError, KeyError, UnicodeDecodeError):
        return "bad_payload", {}
    return "ok", record


def decode_messages(lake, topic, data_format, decoder, names):
    for message, status, schema_id, fields in parse_message_frames(
        lake, topic, data_format
    ):
        status, record = (
            (status, {}) if status else decoder(message["message_value"][5:], fields)
        )
        yield message["partition_no"], message["offset_no"], status, schema_id, *map(
            record.get, names
        )


def stream_decode_json(lake):
    return decode_messages(
        lake, "contact-attempts", "json", read_json, [*ATTEMPT_FIELDS, "campaign_id"]
    )


def stream_decode_avro(lake):
    return decode_messages(
        lake,
        "site-updates",
        "avro",
        read_avro,
        ["site_id", "site_name", "region", "active", "capacity"],
    )


def decode_attempts(lake):
    attempts = set()
    for message, status, _, _ in parse_message_frames(lake, "contact-attempts", "json"):
        parsed = None if status else parse_json(message["message_value"][5:])
        if isinstance(parsed, dict) and all(
            isinstance(parsed.get(name), str) for name in ATTEMPT_FIELDS
        ):
            attempts.add(
                (
                    *map(parsed.get, ATTEMPT_FIELDS[:4]),
                    try_cast(parsed["attempted_at"], "timestamp"),
                )
            )
    return [attempt for attempt in attempts if attempt[4]]


def stream_attempt_counts(lake):
    groups = group_by(
        decode_attempts(lake),
        lambda attempt: (
            attempt[4].replace(minute=0, second=0, microsecond=0),
            *attempt[2:4],
        ),
    )
    return [
        (*key, len(attempts), len({attempt[1] for attempt in attempts}))
        for key, attempts in groups.items()
    ]
