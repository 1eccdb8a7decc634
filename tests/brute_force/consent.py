"""Brute-force reference implementations of consent ingestion (per line) and the history job (per phone)."""

import hashlib
from collections import Counter
from datetime import timedelta

from lakeweir.plans.consent_model import (
    CONSENT_FLAG_COLUMNS,
    FLAG_COLUMNS,
    HISTORY_COLUMN_MAP,
    ID_COLUMNS,
    TRACKED_COLUMNS,
)
from tests.brute_force.topics import decode_attempts
from tests.brute_force.values import (
    MIN_TIMESTAMP,
    key_by,
    is_castable,
    group_by,
    json_type,
    parse_json,
    try_cast,
    walk_json,
)

REQUIRED = ["id", "phoneNumber", "source", "createdAt"]
OPTIONAL_TIMES = [
    "ext_updated_at",
    "contactStatusChangeTimestamp",
    "updatedAt",
    "deletedAt",
]
OPTIONAL_STRINGS = (
    "sourceChannel phoneTypeName contactStatus smsCode ipAddress customerName roleType appId uaiId campaignId "
    "responseKeyword teamMemberId sourceScreenName customerAccountLookupId correlationId"
).split()
PURPOSES = ["busfunctionConsent.PROMOTIONAL", "busfunctionConsent.SERVICING"]
CONSENTS = [
    purpose + channel
    for purpose in PURPOSES
    for channel in ("", ".tcpaConsent.DIALER", ".tcpaConsent.SMS")
]
TIMES = [
    "createdAt",
    *OPTIONAL_TIMES,
    *(f"{consent}.timestamp" for consent in CONSENTS),
]
ZERO_ID = "00000000-0000-0000-0000-000000000000"

# Schema rules: JSON path -> (required, allowed JSON types).
RULES = {
    **dict.fromkeys(
        [*REQUIRED, *(f"{consent}.timestamp" for consent in CONSENTS)],
        (True, {"string"}),
    ),
    **dict.fromkeys(
        [f"{consent}.indicator" for consent in CONSENTS], (True, {"boolean"})
    ),
    **dict.fromkeys(OPTIONAL_STRINGS + OPTIONAL_TIMES, (False, {"string", "null"})),
    **dict.fromkeys(
        [
            "busfunctionConsent",
            *CONSENTS,
            *(f"{purpose}.tcpaConsent" for purpose in PURPOSES),
        ],
        (False, {"object"}),
    ),
    "nationalDncRegIndicator": (False, {"boolean", "null"}),
}
LEAF_PATHS = [
    path for path, (_, allowed_types) in RULES.items() if "object" not in allowed_types
]


def at(value, path):
    for key in path.split(".") if path else []:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def find_schema_violations(event):
    for path, (required, allowed_types) in RULES.items():
        parent_path, _, key = path.rpartition(".")
        parent = at(event, parent_path)
        if isinstance(parent, dict) and key not in parent and required:
            yield path, "required", None
        if (
            isinstance(parent, dict)
            and key in parent
            and json_type(parent[key]) not in allowed_types
        ):
            yield path, "type", json_type(parent[key])


def find_invalid_timestamps(event):
    return [
        path
        for path in TIMES
        if isinstance(at(event, path), str)
        and not is_castable(at(event, path), "timestamp")
    ]


def get_reject_reason(event):
    if not isinstance(event, dict):
        return "malformed_json"
    if not all(event.get(name) for name in REQUIRED):
        return "empty_field"
    if event["id"] == ZERO_ID:
        return "zero_id"
    return "schema_mismatch" if any(find_schema_violations(event)) else None


def event_time(flat):
    return try_cast(flat["updatedat"], "timestamp") or try_cast(
        flat["createdat"], "timestamp"
    )


def screened_lines(lake):
    parsed_lines = [
        {**line, "event": parse_json(line["line_text"])}
        for line in lake["consent_lines"]
    ]
    return [
        {**line, "reject_reason": get_reject_reason(line["event"])}
        for line in parsed_lines
    ]


def get_json_object_lines(lake):
    return [line for line in screened_lines(lake) if isinstance(line["event"], dict)]


def flat_valid_events(lake):
    valid_lines = [line for line in screened_lines(lake) if not line["reject_reason"]]
    return [
        {
            **line,
            **{path.replace(".", "_"): at(line["event"], path) for path in LEAF_PATHS},
        }
        for line in valid_lines
    ]


def nested_consent_fields(lake):
    return [
        {name.lower(): value for name, value in line.items()}
        for line in flat_valid_events(lake)
    ]


def labelled_lines(lake):
    dedup_columns = [
        "batch_id",
        *(
            source
            for source, target in HISTORY_COLUMN_MAP.items()
            if target in ("phone_no", *TRACKED_COLUMNS)
        ),
    ]
    yield from (
        {**line, "kept_line_id": None}
        for line in screened_lines(lake)
        if line["reject_reason"]
    )
    for lines in group_by(nested_consent_fields(lake), key_by(*dedup_columns)).values():
        *duplicates, latest = sorted(
            lines, key=lambda line: (event_time(line) or MIN_TIMESTAMP, line["line_id"])
        )
        yield latest
        yield from (
            {**line, "reject_reason": "duplicate", "kept_line_id": latest["line_id"]}
            for line in duplicates
        )


def consent_ingest(lake):
    return [line for line in labelled_lines(lake) if not line["reject_reason"]]


def consent_line_quarantine(lake):
    return [line for line in labelled_lines(lake) if line["reject_reason"]]


def consent_schema_violations(lake):
    return [
        (line["line_id"], *violation)
        for line in get_json_object_lines(lake)
        for violation in find_schema_violations(line["event"])
    ]


def consent_time_format_check(lake):
    for line in nested_consent_fields(lake):
        for path in find_invalid_timestamps(line["event"]):
            yield line["line_id"], path, at(line["event"], path), event_time(
                line
            ) is not None


def ingest_batch_summary(lake):
    reasons = [
        "malformed_json",
        "empty_field",
        "zero_id",
        "schema_mismatch",
        "duplicate",
        None,
    ]
    for (batch_id,), lines in group_by(
        labelled_lines(lake), key_by("batch_id")
    ).items():
        counts = Counter(line["reject_reason"] for line in lines)
        n_files = len({line["source_file"] for line in lines})
        yield batch_id, n_files, len(lines), *(
            counts[reason] for reason in reasons
        ), counts[None] == 0


def consent_field_census(lake):
    field_occurrences = {
        (path, json_type(value), line["batch_id"], line["line_id"])
        for line in get_json_object_lines(lake)
        for path, value in walk_json(line["event"])
    }
    for (path, field_type), occurrences in group_by(
        field_occurrences, lambda occurrence: occurrence[:2]
    ).items():
        yield path, field_type, len(occurrences), min(occurrences)[2], max(occurrences)[
            2
        ], path in RULES


def reject_review_sample(lake):
    for lines in group_by(
        consent_line_quarantine(lake), key_by("batch_id", "reject_reason")
    ).values():
        sorted_by_hash = sorted(
            lines,
            key=lambda line: hashlib.sha256(str(line["line_id"]).encode()).hexdigest(),
        )
        yield from (
            {**line, "sample_rank": rank, "n_in_group": len(lines)}
            for rank, line in enumerate(sorted_by_hash[:5], 1)
        )


def reject_rates(lake, key):
    for group_key, lines in group_by(screened_lines(lake), key).items():
        n_rejected = sum(line["reject_reason"] is not None for line in lines)
        yield *group_key, len(lines), n_rejected, n_rejected * 5 > len(lines)


def stream_reject_monitor(lake):
    def get_batch_source_key(line):
        source = at(line["event"], "source")
        return line["batch_id"], source if isinstance(source, str) else None

    return reject_rates(lake, get_batch_source_key)


def file_reject_rates(lake):
    return reject_rates(lake, key_by("batch_id", "source_file"))


def batches_with_valid_events(lake):
    return [
        (batch_id, n_lines, n_lines - n_rejected, n_lines == n_rejected)
        for batch_id, n_lines, n_rejected, _ in reject_rates(lake, key_by("batch_id"))
    ]


def lines_with_empty_fields(lake):
    return [
        line
        for line in get_json_object_lines(lake)
        if line["reject_reason"] == "empty_field"
    ]


def lines_with_zero_id(lake):
    return [
        line
        for line in get_json_object_lines(lake)
        if line["event"].get("id") == ZERO_ID
    ]


def lines_failing_strict_schema(lake):
    return [
        line
        for line in get_json_object_lines(lake)
        if any(find_schema_violations(line["event"]))
        or find_invalid_timestamps(line["event"])
    ]


def history_form(flat):
    record = {target: flat[source] for source, target in HISTORY_COLUMN_MAP.items()}
    record |= {
        name: {True: "Y", False: "N", None: None}[record[name]] for name in FLAG_COLUMNS
    }
    record |= {name: try_cast(record[name], "bigint") for name in ID_COLUMNS}
    record_id = flat.get("record_id", flat.get("line_id"))
    return {
        **record,
        "effective_ts": event_time(flat),
        "record_id": record_id,
        "line_id": record_id,
    }


def state(row):
    return tuple(row[name] for name in TRACKED_COLUMNS)


def sort_versions(rows):
    versions = [row for row in rows if row["effective_ts"]]
    return sorted(
        versions, key=lambda row: (row["effective_ts"], row["version_id"] or 0)
    )


def build_new_versions(records, current_versions):
    latest_by_second = {}
    records = sorted(records, key=key_by("effective_ts", "record_id"))
    for previous, record in zip([{}, *records], records):
        effective_ts = record["effective_ts"].replace(microsecond=0)
        clears_consent_flag = any(
            record[flag] is None and previous.get(flag) for flag in CONSENT_FLAG_COLUMNS
        )
        if not clears_consent_flag and all(
            effective_ts > row["effective_ts"] for row in current_versions
        ):
            latest_by_second[effective_ts] = record
    seen_states = {state(row) for row in current_versions}
    for effective_ts, record in latest_by_second.items():
        if state(record) not in seen_states:
            seen_states.add(state(record))
            yield {**record, "effective_ts": effective_ts, "version_id": None}


def apply_batches(lake, batches):
    existing_versions = [
        {**row, "record_id": None, "line_id": None} for row in lake["consent_history"]
    ]
    history_by_phone = group_by(existing_versions, key_by("phone_no"))
    for (run_id,), events in sorted(batches.items()):
        valid_records = [
            row
            for row in map(history_form, events)
            if row["phone_no"] is not None and row["effective_ts"]
        ]
        for phone_key, records in group_by(valid_records, key_by("phone_no")).items():
            current_versions = sort_versions(
                row for row in history_by_phone[phone_key] if row["current_yn"] == "Y"
            )[-1:]
            new_versions = [
                {**row, "created_by": run_id}
                for row in build_new_versions(records, current_versions)
            ]
            versions = current_versions + new_versions
            for row, next_version in zip(versions, [*versions[1:], None]):
                row["expiration_ts"] = next_version and next_version[
                    "effective_ts"
                ] - timedelta(milliseconds=1)
                row.update(current_yn="N" if next_version else "Y", update_by=run_id)
            history_by_phone[phone_key] += new_versions
    return [row for rows in history_by_phone.values() for row in rows]


def history_replay_batches(lake):
    return apply_batches(lake, group_by(lake["consent_prepared"], key_by("batch_id")))


def stream_consent_history(lake):
    return apply_batches(lake, group_by(consent_ingest(lake), key_by("batch_id")))


def consent_lines_to_history(lake):
    return apply_batches(lake, {("run-1",): consent_ingest(lake)})


def contact_consent_check(lake):
    versions_by_phone = group_by(
        sort_versions(lake["consent_history"]), lambda row: row["phone_no"]
    )
    for attempt in decode_attempts(lake):
        _, phone, purpose, channel, attempt_ts = attempt
        as_of_versions = [
            row for row in versions_by_phone[phone] if row["effective_ts"] <= attempt_ts
        ]
        if (
            not as_of_versions
            or (as_of_versions[-1]["expiration_ts"] or attempt_ts) < attempt_ts
        ):
            yield *attempt, None, "no_version"
        elif purpose not in ("promo", "servicing") or channel not in ("dialer", "sms"):
            yield *attempt, as_of_versions[-1]["version_id"], "no_such_flag"
        else:
            flag = as_of_versions[-1][f"{purpose}_{channel}_consent_yn"]
            yield *attempt, as_of_versions[-1]["version_id"], {
                "Y": "granted",
                "N": "refused",
            }.get(flag, "unstated")


def linked_phone_groups(lake):
    component_by_phone = {
        row["phone_no"]: {row["phone_no"]} for row in lake["consent_history"]
    }
    for id_column in ("uai_id", "customer_account_lookup_id"):
        for (id_value,), rows in group_by(
            lake["consent_history"], key_by(id_column)
        ).items():
            if id_value is not None:
                merged_component = set().union(
                    *(component_by_phone[row["phone_no"]] for row in rows)
                )
                component_by_phone.update(
                    dict.fromkeys(merged_component, merged_component)
                )
    return [
        (phone, min(component), len(component))
        for phone, component in component_by_phone.items()
    ]


def purge_deleted_phones(lake):
    def extract_event_fields(line):
        fields = {
            name: line["event"].get(name)
            for name in ("phoneNumber", "updatedAt", "createdAt")
        }
        return {
            name.lower(): value if isinstance(value, str) else None
            for name, value in fields.items()
        }

    stages = [
        group_by(events, key_by("phonenumber"))
        for events in (
            lake["consent_prepared"],
            map(extract_event_fields, get_json_object_lines(lake)),
        )
    ]
    for phone_key, rows in group_by(
        lake["consent_history"], key_by("phone_no")
    ).items():
        current_versions = [
            row for row in rows if row["current_yn"] == "Y" and row["effective_ts"]
        ]
        latest_version = max(
            current_versions, key=key_by("effective_ts", "version_id"), default=None
        )
        if latest_version and (delete_ts := latest_version["delete_ts"]):
            purge_counts = [
                sum(
                    (event_time(event) or MIN_TIMESTAMP) <= delete_ts
                    for event in stage[phone_key]
                )
                for stage in stages
            ]
            yield *phone_key, latest_version["version_id"], delete_ts, len(
                rows
            ), *purge_counts
