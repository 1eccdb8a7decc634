"""Edge-case tests for column functions. All malformed inputs are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from lakeweir.functions import frames, instants, json_schema, json_values, text, values
from lakeweir.functions.csv_fields import split_csv
from lakeweir.functions.json_walk import object_nodes
from lakeweir.functions.tags import tag_map
from lakeweir.plans.consent_model import EVENT_SCHEMA, REQUIRED_FIELDS, ZERO_UUID
from tests.awkward import INVALID_JSON_OBJECTS, INVALID_TIMESTAMPS, random_consent_line
from tests.brute_force import consent as plain_consent
from tests.brute_force import landing as plain_landing
from tests.brute_force import values as plain
from tests.support import evaluate

NUMBERS = [
    "0",
    "-0",
    "007",
    "+1",
    " 1",
    "1\n",
    "1.",
    ".5",
    "1.5",
    "1.555",
    "1e3",
    "٧",
    str(2**63 - 1),
    str(2**63),
]
DATES = [
    f"{year}-{month:02}-{day:02}"
    for year, month, day in product((2023, 2024), range(14), (0, 1, 28, 29, 30, 31))
]
TIMES_OF_DAY = [
    "23:59:59Z",
    "23:59:60Z",
    "00:00:00.123456789+05:30",
    "00:00:00.1234567890Z",
    "00:00:00z",
    "00:00:00-06:60",
]
TEXTS = [
    *NUMBERS,
    *DATES,
    *INVALID_TIMESTAMPS,
    *(f"2024-02-28T{time}" for time in TIMES_OF_DAY),
    "true",
    "TRUE",
    "0000-01-01",
    None,
]


@pytest.mark.parametrize("field_type", values.SPARK_TYPES)
def test_try_parse_as_parses_only_valid_values(hostile, field_type):
    parsed = evaluate(
        hostile, lambda value: values.try_parse_as(value, field_type), TEXTS
    )
    assert parsed == [plain.try_cast(value, field_type) for value in TEXTS]


@pytest.mark.parametrize("field_type", values.TEXT_PATTERNS)
def test_fast_type_check_never_accepts_uncastable_values(spark, field_type):
    rows = (
        [["a\nb", value] for value in TEXTS]
        + [["a", value] for value in TEXTS]
        + [["a\n1", None]]
    )
    pattern = values.build_row_pattern(F.lit(["string", field_type]))
    matches = evaluate(
        spark,
        lambda row: values.matches_row_pattern(row, pattern),
        rows,
        "array<string>",
    )
    accepted_values = [
        row[1]
        for row, is_match in zip(rows, matches)
        if is_match and row[1] is not None
    ]
    assert accepted_values and all(
        plain.is_castable(value, field_type) for value in accepted_values
    )


def test_split_csv_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    assert evaluate(spark, split_csv, lines) == [
        plain_landing.split_csv(line) for line in lines
    ]


def test_parses_very_long_fields_without_truncation(spark):
    field = 'x",' * 200_000
    assert evaluate(spark, split_csv, ['a,"' + field.replace('"', '""') + '",b']) == [
        ["a", field, "b"]
    ]
    event = json.dumps(dict.fromkeys(REQUIRED_FIELDS, "x") | {"customerName": field})
    assert evaluate(
        spark, lambda line: json_schema.matches_schema_fast(line, EVENT_SCHEMA), [event]
    ) == [True]


def test_parse_strict_requires_single_complete_value_without_duplicate_keys(spark):
    lines = [
        *INVALID_JSON_OBJECTS,
        "{}",
        ' {"a":[{"b":1}]} ',
        '{"a":[{"b":1,"b":1}]}',
        "1,2",
        "1]",
        '{"a":01}',
        '{"a":1,}',
    ]
    is_json = evaluate(
        spark, lambda line: json_values.parse_strict(line).isNotNull(), lines
    )
    assert is_json == [
        plain.parse_json(line) is not plain.UNPARSEABLE for line in lines
    ]


def test_fast_schema_check_never_accepts_invalid_events(spark):
    rng, lines = random.Random(1), []
    fragments = [
        '"id":"x",',
        '"indicator":true,',
        '"n":1,',
        '"n":1,"n":2,',
        '"\\u0069d":"x",',
        *'{}",:\\\t',
        "",
    ]
    for line in (random_consent_line(rng) for _ in range(1500)):
        offset = rng.choice(
            [index + 1 for index, char in enumerate(line) if char in '{,:"'] or [0]
        )
        lines += [
            line,
            line[:offset] + rng.choice(fragments) + line[offset + rng.randrange(2) :],
        ]
    lines.append(
        json.dumps(dict.fromkeys(REQUIRED_FIELDS, ZERO_UUID)).replace("0", "\\u0030")
    )
    disallowed = dict.fromkeys(REQUIRED_FIELDS, [""]) | {"id": ["", ZERO_UUID]}
    matches = evaluate(
        spark,
        lambda line: json_schema.matches_schema_fast(line, EVENT_SCHEMA, disallowed),
        lines,
    )
    valid_flags = [
        plain_consent.get_reject_reason(plain.parse_json(line)) is None
        for line in lines
    ]
    assert not [
        line
        for line, is_match, is_valid in zip(lines, matches, valid_flags)
        if is_match and not is_valid
    ]


def test_fast_schema_check_accepts_valid_events_with_only_declared_fields(
    spark, sample
):
    declared = {
        field.dotted for field in json_schema.iter_declared_fields(EVENT_SCHEMA)
    }
    valid_rows = [
        row
        for row in plain_consent.screened_lines(sample)
        if row["reject_reason"] is None
    ]
    lines = [
        row["line_text"]
        for row in valid_rows
        if dict(plain.walk_json(row["event"])).keys() <= declared
    ]
    assert lines and all(
        evaluate(
            spark,
            lambda line: json_schema.matches_schema_fast(line, EVENT_SCHEMA),
            lines,
        )
    )


@pytest.mark.parametrize(
    "unsupported",
    [{"minLength": 1}, {"type": "integer"}, {"additionalProperties": False}],
)
def test_rejects_unsupported_schema_keywords(unsupported):
    with pytest.raises(ValueError, match="Unsupported"):
        list(json_schema.iter_declared_fields({"properties": {"a": unsupported}}))


def test_object_nodes_preserves_key_order_and_number_formatting(spark):
    line = '{"b": 1.0, "a": {"n": null, "deep": {"list": [1e3, {"k": "é"}]}, "none": {}}, "ok": true}'
    assert evaluate(spark, object_nodes, [line, "[]"]) == [
        {
            "paths": ["b", "a.n", "a.deep.list", "ok"],
            "json_types": ["number", "null", "array", "boolean"],
            "texts": ["1.0", None, '[1e3,{"k":"é"}]', "true"],
        },
        None,
    ]


@pytest.mark.parametrize("depth", [990, 30_000])
def test_object_nodes_handles_deeply_nested_json(spark, depth):
    def nest_json(inner):
        return '[{"k":' * depth + inner + '},"]"]' * depth

    lines = [
        f'{{"a":{nest_json(inner)}}}'
        for inner in ("[[],1]", '{"b":1,"b":2}', "[1,]", "[1}")
    ]
    results = evaluate(
        spark,
        object_nodes,
        [*lines, lines[0][:-1], lines[0] + "{}", '{"a":' * depth + "1" + "}" * depth],
    )
    assert [nodes and nodes["texts"] for nodes in results] == [
        [nest_json("[[],1]")],
        *[None] * 5,
        ["1"],
    ]


def test_shorten_oversized_tokens_preserves_validity_and_string_values(spark):
    key, digits = "k" * 50_100, "1" * 1200
    members = [
        f'"{key}" : 1, "{key}2": -{digits}.{digits}',
        f'"{key}": 1, "\\u006b{key[1:]}": 2',
        f'"n": 0{digits}',
    ]
    lines = [
        f'{{"s": "{digits}", {fragment}}}'
        for fragment in [*members, f'"{key}\\x": 1', f'"{key}']
    ]

    def extract_string_field(line):
        document = json_values.parse_strict(json_values.shorten_oversized_tokens(line))
        return json_values.string_value(json_values.get_at_path(document, "s"))

    assert evaluate(spark, extract_string_field, lines) == [
        digits,
        None,
        None,
        None,
        None,
    ]


def test_object_nodes_returns_null_for_invalid_utf8(spark):
    assert evaluate(
        spark,
        lambda data: object_nodes(data.cast("string")),
        [b'{"a":"\xe9"}'],
        "binary",
    ) == [None]


def test_tag_map_splits_on_first_colon_and_keeps_last_value_per_key(spark):
    parsed = evaluate(spark, tag_map, ["a:1, b : 2:3, junk, a:4", "", ":"])
    assert list(map(dict, parsed)) == [{"a": "4", "b": "2:3"}, {}, {"": ""}]


@pytest.mark.parametrize(
    ("policy", "expected"), [("non_printable", "-12.50é"), ("word_only", "1250\u200b")]
)
def test_cleaning_policies(spark, policy, expected):
    assert evaluate(
        spark, lambda value: text.clean_text(value, policy), [" -12.50é\u200b ", " a "]
    ) == [expected, "a"]


@pytest.mark.parametrize("registry_no", [0, 305, 2**32 - 1])
def test_frames_round_trip(spark, registry_no):
    def encode_and_decode(payload):
        framed = frames.encode_frame(F.lit(registry_no), payload)
        return F.struct(
            frames.extract_schema_id(framed).alias("no"),
            frames.extract_payload(framed).alias("payload"),
        )

    payloads = [b"", b"\x00\xff"]
    assert evaluate(spark, encode_and_decode, payloads, "binary") == [
        {"no": registry_no, "payload": p} for p in payloads
    ]


def test_local_date_handles_daylight_saving_time(hostile):
    timestamps = [datetime(2025, 3, day, 5, 30, tzinfo=UTC) for day in (9, 10)]
    local_dates = evaluate(
        hostile,
        lambda ts: instants.local_date(ts, "America/Chicago"),
        timestamps,
        "timestamp",
    )
    assert local_dates == [date(2025, 3, 8), date(2025, 3, 10)]


def test_date_in_zone_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        instants.date_in_zone(datetime(2025, 1, 1), "UTC")
