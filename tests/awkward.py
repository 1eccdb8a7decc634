"""A small lake of awkward rows. Every name, number and corrupted line here is made up for the tests."""

import json
import random
from datetime import UTC, datetime, timedelta

from lakeweir.plans import consent_model as model
from lakeweir.plans.email_prefs import FIELDS as EMAIL_FIELDS
from lakeweir.queries.tables import table_path
from tests.support import make_consent_event, write_rows

YEAR_END = datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)
BATCHES = ["20250102020000", "20250103020000", "odd id=a/b"]
PHONES = ["0005550100"] * 6 + [
    "1",
    "2",
    "3",
    " 3",
    "",
    "é☎",
    'say "4"\\',
    "5",
    "6",
    "7",
    "8",
]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025-02-30T00:00:00Z",
    "2025-01-01T24:00:00Z",
    "2025-01-01 00:00:00Z",
    "2025-01-01T00:00:00",
]
INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "null",
    "[]",
    '"x"',
    "{bad",
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1,"a":2}',
    '{"a":NaN}',
    "{'a':1}",
]
MIXED_JSON_VALUES = [
    None,
    "",
    " ",
    "0",
    "false",
    "[]",
    0,
    0.0,
    7,
    1.5,
    True,
    False,
    [],
    {},
    [0],
    {"k": None},
    "text",
]
LOAN_FIELDS = {
    "LOAN_NUM": "string",
    "REPORT_DATE": "date",
    "PRIMARY_STATUS": "string",
    "PRINCIPAL_BALANCE": "decimal",
    "DAYS_LATE": "bigint",
    "90+": "boolean",
}


def random_instant(rng):
    """Pick from few instants around a year's end, so that ties and midnights are common."""
    offset = timedelta(
        days=rng.choice([-40, 0, 0, 0, 0, 2]), seconds=rng.randrange(-4, 14)
    )
    return (
        YEAR_END
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 1, 500_000, 999_000]))
    )


def random_timestamp_string(rng, bad_share=0.1):
    if rng.random() < bad_share:
        return rng.choice(INVALID_TIMESTAMPS)
    instant = random_instant(rng)
    shifted = instant - timedelta(hours=6)
    return rng.choice(
        [f"{instant:%FT%T}Z", f"{instant:%FT%T.%f}987Z", f"{shifted:%FT%T.%f}-06:00"]
    )


def random_consent_line(rng):
    def consent(**more):
        return {
            "indicator": rng.random() < 0.6,
            "timestamp": random_timestamp_string(rng),
            **more,
        }

    fields = {
        "id": f"e{rng.randrange(99)}",
        "phoneNumber": rng.choice(PHONES),
        "source": "WEB",
        "createdAt": random_timestamp_string(rng),
    }
    if rng.random() < 0.85:
        fields["busfunctionConsent"] = {
            "PROMOTIONAL": consent(tcpaConsent={"SMS": consent()})
        }
    extras = [
        {"updatedAt": random_timestamp_string(rng)},
        {"appId": rng.choice(["7", "007", None])},
        {"customerName": 'Zoë "Z" 😀'},
    ]
    extras += [
        {"ID": 1, "a.b": 2, "a": {"b": 3, "": {"deep": {"er": [{"x": 1}]}}}},
        {"id": model.ZERO_UUID},
        *[{}] * 7,
    ]
    fields |= rng.choice(extras)
    if rng.random() < 0.3:
        holder = fields
        while (
            isinstance(holder.get(key := rng.choice([*holder, "indicator"])), dict)
            and rng.random() < 0.9
        ):
            holder = holder[key]
        holder[key] = rng.choice(MIXED_JSON_VALUES)
        if rng.random() < 0.2:
            del holder[key]
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [text] * 20
        + [f" {text}\t", text[:-1], text + ",", rng.choice(INVALID_JSON_OBJECTS)]
    )


def consent_lines(rng):
    texts = [(rng.choice(BATCHES), random_consent_line(rng)) for _ in range(400)] + [
        ("20250104020000", t) for t in INVALID_JSON_OBJECTS
    ]
    texts += [(BATCHES[0], make_consent_event("0005550100", 1, True))] * 200
    files = ["b.json", "B.json", "é.json"]
    return [
        {
            "line_id": 5000 - place,
            "batch_id": batch,
            "source_file": rng.choice(files),
            "line_no": 3 * place,
            "line_text": text,
        }
        for place, (batch, text) in enumerate(texts, 1)
    ]


def consent_prepared(rng):
    flags = model.to_prepared_names(model.FLAG_COLUMNS)
    rows = []
    for record_id in rng.sample(range(10_000), 360):
        row = {
            "id": rng.choice([None, f"e{rng.randrange(200)}"]),
            "phonenumber": rng.choice([*PHONES, "new", None]),
            "source": rng.choice(["WEB"] * 9 + [None]),
            "appid": rng.choice(
                [None] * 20 + ["7", "007", "-0", "7 ", "٧", "", "9223372036854775808"]
            ),
            "customername": rng.choice([None] * 20 + [" pad\u200b ", ""]),
            "createdat": random_timestamp_string(rng),
            "updatedat": rng.choice([None, random_timestamp_string(rng)]),
            "deletedat": rng.choice([None] * 9 + [random_timestamp_string(rng)]),
            flags[0]: rng.choice([None] * 9 + [True]),
            flags[1]: rng.choice([True, False] * 5 + [None]),
            flags[3]: rng.choice([True] * 12 + [None]),
        }
        content = rng.choice(rows) if rows and rng.random() < 0.1 else row
        rows.append(
            {**content, "record_id": record_id, "batch_id": rng.choice(BATCHES)}
        )
    return [
        *rows,
        {
            "record_id": -1,
            "batch_id": BATCHES[0],
            "phonenumber": "chain 00",
            "createdat": "soon",
        },
    ]


def consent_history(rng):
    audit = {
        "created_by": "old",
        "update_by": "old",
        "record_update_ts": YEAR_END,
        "source": "WEB",
    }
    rows = [
        {
            "phone_no": rng.choice(PHONES),
            "effective_ts": rng.choice(
                [random_instant(rng) - timedelta(days=rng.choice([2, 2, 3]))] * 12
                + [None]
            ),
            "expiration_ts": rng.choice(
                [None, random_instant(rng) - timedelta(days=rng.choice([0, 2]))]
            ),
            "current_yn": rng.choice("YNN"),
            "national_dnc_yn": rng.choice([None] * 5 + ["Y"]),
            "promo_consent_yn": rng.choice(["Y", "N", "Y", None]),
            "promo_sms_consent_yn": rng.choice(["Y"] * 5 + ["N"]),
            "delete_ts": rng.choice([None] * 9 + [YEAR_END]),
            "year_effective_timestamp": rng.choice([2024, None]),
        }
        for _ in range(90)
    ]
    chain = [
        {
            "phone_no": f"chain {phone:02}",
            "uai_id": place // 2,
            "customer_account_lookup_id": (place + 1) // 2,
        }
        | {
            "effective_ts": YEAR_END + timedelta(seconds=place % 3 - 1),
            "current_yn": "Y",
        }
        for place, phone in enumerate(rng.sample(range(40), 40))
    ]
    rows += chain + rows[:8] + chain[:1] * 30
    ids = rng.sample(range(1, 1000), len(rows))
    return [
        {**row, **audit, "version_id": number, "record_created_ts": random_instant(rng)}
        for number, row in zip(ids, rows)
    ]


def make_schema_row(registry_no, feed, version, data_format, fields, required):
    described = [
        {"field_name": name, "field_type": kind, "is_nullable": name not in required}
        for name, kind in fields.items()
    ]
    names = ["registry_no", "feed", "schema_version", "data_format", "schema_fields"]
    return dict(zip(names, [registry_no, feed, version, data_format, described]))


def feed_schemas(_):
    attempt = dict.fromkeys(
        ["attempt_id", "phone_no", "purpose", "channel"], "string"
    ) | {"attempted_at": "timestamp"}
    site = {
        "site_id": "bigint",
        "site_name": "string",
        "region": "string",
        "active": "boolean",
    }
    return [
        make_schema_row(
            1, "loan_tape", 1, "csv", dict(list(LOAN_FIELDS.items())[:-1]), ["LOAN_NUM"]
        ),
        make_schema_row(2, "loan_tape", 2, "csv", LOAN_FIELDS, ["LOAN_NUM"]),
        make_schema_row(3, "email_prefs", 1, "json", EMAIL_FIELDS, ["EMAIL"]),
        make_schema_row(4, "contact-attempts", 1, "json", attempt, attempt),
        make_schema_row(
            2**32 - 1,
            "contact-attempts",
            2,
            "json",
            attempt | {"campaign_id": "string", "cost": "decimal"},
            attempt,
        ),
        make_schema_row(
            6, "site-updates", 1, "avro", site, ["site_id", "site_name", "active"]
        ),
        make_schema_row(
            7,
            "site-updates",
            2,
            "avro",
            site | {"capacity": "bigint"},
            ["site_id", "site_name", "active"],
        ),
        make_schema_row(
            70_000, "consent-current", 1, "json", {"phone_no": "string"}, ["phone_no"]
        ),
    ]


def loan_lines(rng):
    names = list(LOAN_FIELDS)
    headers = [
        names[:-1],
        [*names, "MORE"],
        [*names, " loan_num"],
        names[::-1],
        [name.lower() for name in names],
        ["", *names[1:]],
    ]
    header = rng.choice([names] * 8 + headers)
    dirt = rng.choice([0, 0.02, 0.1])
    odd = [
        "",
        '""',
        " ",
        "None",
        "None",
        " 5",
        "1.234",
        '"a,""b"""',
        'a"b',
        '"a"b',
        "x,y",
    ]
    odd += ["-12.50\u200b", "\t", "\ufeffé "]
    lines = [
        rng.choice(
            [",".join(header)] * 12
            + [",".join(f'"{name}"' for name in header), '"LOAN_NUM,X']
        )
    ]
    for _ in range(rng.choice([0, 1, 5, 10, 10, 40])):
        values = {
            "LOAN_NUM": f"0{rng.randrange(25)}",
            "REPORT_DATE": rng.choice(["2024-11-30", "2024-12-31", '"2025-01-31"']),
            "PRIMARY_STATUS": rng.choice(["ACTIVE"] * 3 + ['"LATE, 30"']),
            "PRINCIPAL_BALANCE": rng.choice(
                ["10.5"] * 4 + ["-3", "9999999999999999.99"]
            ),
            "DAYS_LATE": "0",
            "90+": "false",
        }
        fields = [
            rng.choice(odd) if rng.random() < dirt else values.get(name.upper(), "")
            for name in header
        ]
        lines.append(",".join(fields[: -1 if rng.random() < dirt else None]))
    return lines


def email_lines(rng):
    dirt, lines = rng.choice([0, 0.1, 0.5]), []
    for _ in range(rng.choice([1, 10, 20])):
        answers = {
            name: rng.choice(["Yes"] * 5 + ["No"])
            for name in ("statements", "rate_alerts", "surveys", "newsletter")
        }
        record = {name.lower(): "x" for name in EMAIL_FIELDS if "." not in name}
        record |= {
            "email": rng.choice(["a@mail.example", "A@mail.example"]),
            "version": 1,
            "verified": True,
        }
        record |= {
            "updated_at": random_timestamp_string(rng, 0),
            "Contact_Preferences": {
                **answers,
                "quiet": {"from_hour": 9, "to_hour": "7"},
            },
        }
        if rng.random() < dirt:
            strange = [
                *MIXED_JSON_VALUES,
                2**63,
                12345678.25,
                1.0,
                [{"z": 1, "a": "😀\n"}],
            ]
            record[rng.choice([*record, " Email ", "extra"])] = rng.choice(strange)
            record.pop(rng.choice(["source", "", "", ""]), None)
        lines.append(
            rng.choice([*INVALID_JSON_OBJECTS, "{}"])
            if rng.random() < dirt / 2
            else json.dumps(record)
        )
    return lines


def generate_landing_area(rng):
    files, lines = [], []
    for file_id in range(70):
        feed, ending, content = rng.choice(
            [("loan_tape", ".csv", loan_lines)] * 2
            + [("email_prefs", ".json", email_lines)]
        )
        ending = rng.choice(
            [ending] * 14 + [ending.upper(), ".csv", ".json", ".csv.bak", "/"]
        )
        texts = [""] * rng.choice([0, 0, 2]) + rng.choice([content(rng)] * 15 + [[]])
        lines += [
            {"file_id": file_id, "line_no": 2 * place, "line_text": text}
            for place, text in enumerate(texts, 1)
        ]
        files.append(
            {
                "file_id": file_id,
                "feed": rng.choice([feed] * 30 + ["unheard of"]),
                "schema_version": rng.choice(
                    [2 if feed == "loan_tape" else 1] * 15 + [1, 9, None]
                ),
                "batch_id": rng.choice(BATCHES),
                "file_path": f"landing/{feed}/Región {file_id % 60}{ending}",
                "size_bytes": sum(map(len, texts)),
                "modified_at": datetime(2025, rng.choice([1, 2]), 15, tzinfo=UTC)
                + timedelta(seconds=rng.randrange(-1, 2)),
                "object_tags": rng.choice(
                    [None, "", " ", "a:1, b : 2:3, junk, a:4", ":,A:\t,a:é", ",,"]
                ),
            }
        )
    rng.shuffle(lines)
    return files, [*lines, {"file_id": 999, "line_no": 1, "line_text": "of no file"}]


def random_table_ref(rng):
    return {
        "schema_name": rng.choice(["raw", "raw", "mart"]),
        "table_name": rng.choice(["A", "a", "B", "C", "D"]),
    }


def catalog_assets(rng):
    options = [("Technical Data Type", kind) for kind in ("DATE", "TEXT", None)]
    options += [
        ("Is Nullable", answer) for answer in ("TRUE", "false", "yes", None)
    ] + [(None, "x")]
    for asset_id in range(100):
        table = random_table_ref(rng)
        is_table = asset_id < 12
        attributes = [
            {"type_name": kind, "attribute_value": value}
            for kind, value in rng.choices(options, k=rng.randrange(4))
        ]
        yield {
            "asset_id": asset_id,
            "asset_type": "Table" if is_table else "Column",
            "asset_name": (
                table["table_name"]
                if is_table
                else rng.choice(["ssn", "SSN", "city", "a.b", f"c{asset_id}"])
            ),
            "schema_name": table["schema_name"],
            "community": rng.choice(["lending", "lending", "other"]),
            "asset_attributes": rng.choice([attributes] * 5 + [None]),
        }


def catalog_relations(rng):
    links = [(rng.randrange(10, 70), rng.randrange(14), "column_of") for _ in range(70)]
    links += [
        (
            rng.randrange(8, 70),
            rng.randrange(8, 70),
            rng.choice(["derived_from", "related_to"]),
        )
        for _ in range(30)
    ]
    links += [(70, column, "derived_from") for column in range(12, 70)] + [
        (71, 99, "derived_from")
    ]
    links += [(column + 1, column, "derived_from") for column in range(70, 101)] + [
        (80, 80, "derived_from")
    ]
    names = ["source_id", "target_id", "relation_type", "sort_order"]
    return [
        dict(zip(names, [*link, rng.choice([None, 1, 2, 3])]))
        for link in links + links[:20]
    ]


def governance_files(rng):
    clause = "WITH MASKING POLICY"
    ddl = [
        f"  ssn TEXT {clause} P_SPII_X COMMENT 'was _NPII_',",
        f"\tCITY\tTEXT {clause}  P_NPII_SPII_ ,\r",
        f"{clause} P_SPII_X",
    ]
    ddl += [
        f'"city" {clause} PLAIN',
        f"-- SSN {clause} P_NPII_X {clause} Q",
        f"SSN{clause}P_NPII_",
        "a with masking policy P_SPII_X",
        "",
    ]
    openings = [
        "CREATE TABLE db.raw.A (",
        "create or\treplace\r\nTable raw.B.",
        "Create Table mart.a(",
        "create table A",
    ]
    openings += [
        'create table "raw".A create table raw.C',
        "create tables raw.D create table raw.A",
        "",
    ]
    for number in range(60):
        entries = [
            {
                "transformed_column_name": rng.choice(
                    ["ssn", "SSN", "city", "a.b", "", 1, None]
                )
            }
            | {
                "description": rng.choice(["why", "", None, 3]),
                "transformation_logic": rng.choice(["a\nb", "", None, []]),
            }
            for _ in range(rng.randrange(5))
        ]
        entries.insert(0, rng.choice(MIXED_JSON_VALUES))
        manifests = (
            [json.dumps(entries, indent=2)] * 4
            + [json.dumps({"_1": entries})] * 4
            + [
                '{"_1":{}}',
                rng.choice(INVALID_JSON_OBJECTS),
            ]
        )
        script = "\n".join([openings[number % len(openings)], *rng.choices(ddl, k=3)])
        kind, text = rng.choice([("ddl", script), ("manifest", rng.choice(manifests))])
        file = {
            "file_path": f"{rng.choice('aBé')}/{number}",
            "file_kind": kind,
            "modified_at": random_instant(rng),
        }
        yield {
            **file,
            **random_table_ref(rng),
            "file_text": rng.choice([text] * 12 + [None, ""]),
        }


def tickets(rng):
    for number in range(40):
        table = random_table_ref(rng)
        lines = [
            f"Database: {table['schema_name']} ",
            f"The Table:\t{table['table_name']}\r",
            "> Table: OLD",
            "tags: no:no",
        ]
        lines.append(
            "Tags:" + rng.choice(["", " k:1, K : 2:3,junk, k:4", "k:2,k-:1, :", "k:1"])
        )
        description = "\n".join(line for line in lines if rng.random() < 0.9)
        ticket = {
            "ticket_id": str(number),
            "ticket_number": f"REQ{number}",
            "priority": rng.choice(["1", "1", "None", None]),
        }
        yield {
            **ticket,
            "sys_created_by": "someone",
            "opened_at": random_instant(rng),
            "description": rng.choice([description] * 9 + [None]),
        }


def load_audit(rng):
    loads = []
    for load_id in range(90):
        ended = datetime(
            2025,
            rng.choice([2, 3, 3, 3]),
            rng.randrange(6, 14),
            rng.choice([3, 4, 5, 6]),
            30,
            tzinfo=UTC,
        )
        times = {
            "load_start_time": ended - timedelta(hours=4),
            "load_end_time": rng.choice([ended] * 9 + [None]),
        }
        loads.append(
            {
                "load_id": load_id,
                **random_table_ref(rng),
                **times,
                "rows_loaded": rng.choice([0, 10, 10**12, None]),
            }
        )
    on_time = datetime(2025, 3, 12, 3, 30, tzinfo=UTC)
    source = {
        "schema_name": "refined",
        "table_name": "CONSENT_HISTORY",
        "load_start_time": on_time,
        "load_end_time": on_time,
    }
    return [*loads, *loads[:15], *loads[:3], {"load_id": 99, **source}]


def encode_frame(registry_no, payload):
    return b"\x00" + registry_no.to_bytes(4) + payload


def attempt_value(rng):
    attempt = {
        "attempt_id": str(rng.randrange(9)),
        "phone_no": rng.choice([*PHONES, "chain 01", "nobody"]),
    }
    attempt |= {
        "purpose": rng.choice(["promo"] * 4 + ["servicing", "fun"]),
        "channel": rng.choice(["sms"] * 4 + ["dialer", "fax"]),
    }
    attempt |= {
        "attempted_at": random_timestamp_string(rng),
        "campaign_id": "c",
        "cost": rng.choice([None, 12345678.25, 1, 0.125]),
    }
    if rng.random() < 0.2:
        attempt[rng.choice(list(attempt))] = rng.choice(MIXED_JSON_VALUES)
    payload = json.dumps(attempt).encode()
    payload = rng.choice(
        [payload] * 12
        + [
            payload.replace(b'"c"', b'"\xff"'),
            rng.choice(INVALID_JSON_OBJECTS).encode(),
        ]
    )
    return encode_frame(rng.choice([4, 2**32 - 1] * 6 + [3, 6, 99, 70_000]), payload)


def site_value(rng):
    parts = [
        rng.choice(
            [b"\x02", b"\x81\x01", b"\xff" * 9 + b"\x01"] * 3
            + [b"\xff" * 9 + b"\x02", b"\x80" * 11]
        ),
        rng.choice([b"\x00", b"\x04\xc3\xa9"] * 5 + [b"\x02\xff", b"\x01", b"\x7e"]),
        rng.choice([b"\x00", b"\x02\x02r"] * 5 + [b"\x04"]),
        rng.choice([b"\x00", b"\x01"] * 5 + [b"\x02", b""]),
    ]
    registry_no, capacity = rng.choice(
        [(6, b""), (7, b"\x00"), (7, b"\x02\x03")] * 3
        + [(6, b"\x00"), (7, b""), (4, b"")]
    )
    return encode_frame(registry_no, b"".join(parts) + capacity)


def hook_value(rng):
    call = {
        "ticket_id": rng.choice(
            [str(rng.randrange(45))] * 3 + [rng.choice(MIXED_JSON_VALUES)]
        )
    }
    wrapped = [call, {"body": call}, {"body": json.dumps(call)}] * 4 + [
        {**call, "body": rng.choice(MIXED_JSON_VALUES)},
        {},
    ]
    return rng.choice(
        [json.dumps(rng.choice(wrapped))] * 12 + [rng.choice(INVALID_JSON_OBJECTS)]
    ).encode()


def topic_messages(rng):
    pairs = [
        {"header_key": "k", "header_value": b"\xab"},
        {"header_key": None, "header_value": None},
    ]
    for topic, make in {
        "contact-attempts": attempt_value,
        "site-updates": site_value,
        "ticket-hooks": hook_value,
    }.items():
        values = [
            rng.choice(
                [make(rng)] * 25 + [None, None, b"", b"\x00\x00\x00\x04", b"\x01abcdef"]
            )
            for _ in range(160)
        ]
        for offset, value in zip(rng.sample(range(999), 180), values + values[:20]):
            key = rng.choice(
                [
                    None,
                    b"",
                    b"\xff\xe2\x82",
                    "é".encode(),
                    bytes([rng.randrange(65, 75)]),
                ]
            )
            message = {
                "topic": topic,
                "partition_no": rng.randrange(2),
                "offset_no": offset,
                "message_ts": random_instant(rng),
            }
            yield {
                **message,
                "message_key": key,
                "message_value": value,
                "headers": rng.choice([None, [], pairs * 2]),
            }


def events(rng):
    for _ in range(150):
        happened = rng.choice(
            [datetime(2025, 3, 9, 2, 30, rng.randrange(4), 5)] * 9 + [None]
        )
        kind = rng.choice(["view", "view", "View", None])
        user = rng.choice([1, 1, 1, 2, 3, None])
        yield {
            "event_id": rng.randrange(6),
            "ts": happened,
            "user_id": user,
            "event_type": kind,
        }


def write_lake(folder, seed):
    rng = random.Random(seed)
    makers = [
        consent_lines,
        consent_prepared,
        consent_history,
        feed_schemas,
        catalog_assets,
        catalog_relations,
    ]
    makers += [governance_files, tickets, load_audit, topic_messages, events]
    tables = {make.__name__: list(make(rng)) for make in makers}
    tables["landed_files"], tables["landed_lines"] = generate_landing_area(rng)
    for name, rows in tables.items():
        write_rows(table_path(folder, name), name, rows)
