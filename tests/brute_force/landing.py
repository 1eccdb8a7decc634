"""Brute-force reference implementations of the landed-file quality gates and reports."""

import re
import string
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

from lakeweir.operators.versions import VERSION_GAP
from lakeweir.plans.email_prefs import FIELDS as EMAIL_FIELDS
from tests.brute_force.values import (
    WHITESPACE,
    is_castable,
    group_by,
    json_type,
    parse_json,
    try_cast,
    to_text,
    walk_json,
)

HARD_MISSING = (None, " ", "None")
SOFT_MISSING = (None, "", "None")
INVISIBLE_CHARS = set(
    map(
        chr,
        [
            *range(0x20),
            0x7F,
            *range(0x200B, 0x2010),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x2060,
            0xFEFF,
        ],
    )
)


def split_csv(line):
    fields, state = [""], "start"
    for char in line:
        if state == "inside":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "inside", fields[-1] + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "inside" else fields


def index_by_normalized_name(pairs):
    return {
        name.strip(WHITESPACE).upper(): value for name, value in reversed(list(pairs))
    }


def read_record(file, line_no, text):
    record = SimpleNamespace(
        file=file, line_no=line_no, text=text, problem=None, n_fields=None, fields={}
    )
    if file.format == "json":
        parsed = parse_json(text)
        if isinstance(parsed, dict):
            record.fields = index_by_normalized_name(
                pair for pair in walk_json(parsed) if not isinstance(pair[1], dict)
            )
        else:
            record.problem = "bad_json"
    elif (fields := split_csv(text)) is None:
        record.problem = "bad_quoting"
    elif len(fields) != len(file.header):
        record.n_fields = len(fields)
        record.problem = (
            "too_few_fields" if len(fields) < len(file.header) else "too_many_fields"
        )
    else:
        record.fields = index_by_normalized_name(
            zip(file.header, [field or None for field in fields])
        )
    return record


@cache
def files(lake):
    lines_by_file = group_by(lake["landed_lines"], lambda line: line["file_id"])
    contracts = {
        (row["feed"], row["schema_version"]): row["schema_fields"]
        for row in lake["feed_schemas"]
    }
    landed_files = [
        SimpleNamespace(**row)
        for row in lake["landed_files"]
        if not row["file_path"].endswith("/")
    ]
    for file in landed_files:
        file.format = next(
            (
                name
                for name in ("csv", "json")
                if file.file_path.lower().endswith(f".{name}")
            ),
            None,
        )
        file.contract = contracts.get((file.feed, file.schema_version))
        file.expected = [field["field_name"] for field in file.contract or []]
        file.lines = sorted(
            (line["line_no"], line["line_text"])
            for line in lines_by_file[file.file_id]
            if line["line_text"]
        )
        file.header = (
            (split_csv(file.lines[0][1]) or [])
            if file.format == "csv" and file.lines
            else None
        )
        data_lines = {"csv": file.lines[1:], "json": file.lines, None: []}[file.format]
        file.records = [read_record(file, *line) for line in data_lines]
        file.good = [record for record in file.records if not record.problem]
        file.names = [name.strip(WHITESPACE).upper() for name in file.header or []]
        file.columns = sorted(
            {*file.names, *(name for record in file.good for name in record.fields)}
        )
        for record in file.good:
            record.values = {
                name: to_text(record.fields.get(name)) for name in file.columns
            }
    return sorted(landed_files, key=lambda file: (file.modified_at, file.file_id))


def get_valid_records(lake, feed=None, file_format=None):
    matching_files = [
        file
        for file in files(lake)
        if feed in (None, file.feed) and file_format in (None, file.format)
    ]
    return [record for file in matching_files for record in file.good]


def origin(record):
    return record.file.file_id, record.line_no


def find_header_mismatches(file):
    return [
        (index, *pair)
        for index, pair in enumerate(zip(file.expected, file.header or []))
        if pair[0] != pair[1]
    ]


def get_shared_fields(file):
    return [
        field for field in file.contract or [] if field["field_name"] in file.columns
    ]


def find_type_violations(file):
    for field in get_shared_fields(file):
        name, dtype = field["field_name"], field["field_type"]
        checked = [
            (record.line_no, record.values[name])
            for record in file.good
            if record.values[name] not in HARD_MISSING
        ]
        if violations := [item for item in checked if not is_castable(item[1], dtype)]:
            yield file.file_id, name, dtype, len(checked), len(violations), *violations[
                0
            ]


def find_null_violations(file):
    for field in get_shared_fields(file):
        null_lines = [
            record.line_no
            for record in file.good
            if record.values[field["field_name"]] is None
        ]
        if null_lines and not field["is_nullable"]:
            yield file.file_id, field["field_name"], len(null_lines), len(
                file.good
            ), null_lines[0]


def is_rejected(record, missing=HARD_MISSING):
    return bool(record.problem) or any(
        value in missing for value in record.values.values()
    )


def failed_checks(file, hard):
    n_rejected = sum(
        is_rejected(record, HARD_MISSING if hard else SOFT_MISSING)
        for record in file.records
    )
    column_count_mismatch = file.header is not None and len(file.header) != len(
        file.expected
    )
    checks = {
        "unsupported": file.format is None,
        "empty": file.format and not file.records,
        "no_contract": file.contract is None,
        "column_set": hard
        and (set(file.columns) != set(file.expected) or column_count_mismatch),
        "type": hard and any(find_type_violations(file)),
        "nullability": hard and any(find_null_violations(file)),
        "column_order": find_header_mismatches(file),
        "reject_rate": file.contract is not None and n_rejected * 5 > len(file.records),
    }
    return [check for check, failed in checks.items() if failed]


def verdict(file, hard=True):
    return [*failed_checks(file, hard), "pass"][0]


def published(file):
    return (
        [record for record in file.records if not is_rejected(record)]
        if verdict(file) == "pass"
        else []
    )


def landed_hard_gate(lake):
    for file in files(lake):
        file_verdict = verdict(file)
        n_rejected = (
            sum(map(is_rejected, file.records))
            if file_verdict in ("reject_rate", "pass")
            else None
        )
        counts = {
            "n_records": len(file.records),
            "n_rejected": n_rejected,
            "n_published": len(published(file)),
        }
        yield {**vars(file), "verdict": file_verdict, **counts}


def realign_file(file):
    def select_expected_columns(record):
        values = (
            {}
            if record.problem
            else {name: record.values[name] for name in file.expected}
        )
        return SimpleNamespace(**{**vars(record), "values": values})

    records = list(map(select_expected_columns, file.records))
    layout = {"header": file.expected, "columns": file.expected, "records": records}
    return SimpleNamespace(
        **{
            **vars(file),
            **layout,
            "good": [record for record in records if not record.problem],
        }
    )


def redrive_failed_files(lake):
    for file in files(lake):
        if (initial_verdict := verdict(file)) != "pass":
            has_all_columns = file.format == "csv" and set(file.expected) <= set(
                file.columns
            )
            retry_file = (
                realign_file(file)
                if has_all_columns and initial_verdict in ("column_set", "column_order")
                else file
            )
            metadata = file.file_id, file.feed, file.batch_id, file.file_path
            yield *metadata, initial_verdict, retry_file is not file, verdict(
                retry_file
            ), len(published(retry_file))


def landed_soft_audit(lake):
    for file in files(lake):
        file_verdict = verdict(file, hard=False)
        counts = len(file.records) - len(file.good), sum(
            is_rejected(record, SOFT_MISSING) for record in file.good
        )
        reported_counts = (
            counts if file_verdict in ("reject_rate", "pass") else (None, None)
        )
        yield file.file_id, file.feed, file.batch_id, file_verdict, len(
            file.records
        ), *reported_counts


def stored_audit_rejects(lake):
    for file in files(lake):
        for record in (
            file.records if verdict(file, hard=False) in ("reject_rate", "pass") else []
        ):
            if is_rejected(record, SOFT_MISSING):
                reason = record.problem or "incomplete"
                yield file.file_id, file.file_path, file.feed, file.batch_id, record.line_no, reason, record.text


def sum_record_counts(verdicts):
    return sum(row["n_records"] for row in verdicts), sum(
        row["n_published"] for row in verdicts
    )


def gate_batch_verdicts(lake):
    for batch_key, rows in group_by(
        landed_hard_gate(lake), lambda row: (row["feed"], row["batch_id"])
    ).items():
        failed = [row for row in rows if row["verdict"] != "pass"]
        paths = sorted(row["file_path"] for row in failed)
        checks = sorted({row["verdict"] for row in failed})
        yield *batch_key, len(rows), paths, checks, *sum_record_counts(rows), not failed


def stream_file_gate(lake):
    groups = group_by(
        landed_hard_gate(lake),
        lambda row: (row["feed"], row["modified_at"].date(), row["verdict"]),
    )
    return [(*key, len(rows), *sum_record_counts(rows)) for key, rows in groups.items()]


def observed_file_columns(lake):
    return [
        (file.file_id, file.format, name)
        for file in files(lake)
        for name in file.columns
    ]


def files_without_records(lake):
    return [vars(file) for file in files(lake) if file.format and not file.records]


def lines_with_field_count_mismatch(lake):
    for file in files(lake):
        for line_no, text in (
            file.lines if file.format == "csv" and file.contract else []
        ):
            record = read_record(
                SimpleNamespace(format="csv", header=file.expected), line_no, text
            )
            if record.problem:
                yield file.file_id, line_no, record.problem, record.n_fields, len(
                    file.expected
                )


def infer_json_columns(lake):
    for file in files(lake):
        for name in file.columns if file.format == "json" else []:
            present = [
                record.fields[name] for record in file.good if name in record.fields
            ]
            non_null = [value for value in present if value is not None]
            dtypes = {
                (
                    "bigint"
                    if type(v) is int and is_castable(str(v), "bigint")
                    else json_type(v)
                )
                for v in non_null
            }
            if "number" in dtypes and dtypes <= {"number", "bigint"}:
                dtypes = {"double"}
            dtype = dtypes.pop() if len(dtypes) == 1 else "string"
            yield file.file_id, name, dtype, len(non_null), len(present) - len(
                non_null
            ), len(file.good) - len(present)


def flatten_landed_json(lake):
    for record in get_valid_records(lake, "email_prefs", "json"):
        yield *origin(record), *(
            try_cast(record.values.get(name), dtype)
            for name, dtype in EMAIL_FIELDS.items()
        )


def fill_absent_fields(lake):
    for record in get_valid_records(lake, file_format="json"):
        for name, value in record.values.items():
            yield *origin(record), name, (
                value if name in record.fields else ""
            ), name not in record.fields


def malformed_records(lake):
    for file in files(lake):
        n_expected = None if file.header is None else len(file.header)
        yield from (
            (*origin(r), r.problem, r.n_fields, n_expected, r.text)
            for r in file.records
            if r.problem
        )


def incomplete_records(lake):
    missing_markers = {"null": [None], "empty": [""], "placeholder": [" ", "None"]}
    for record in get_valid_records(lake):
        columns_by_reason = {
            reason: [name for name, value in record.values.items() if value in markers]
            for reason, markers in missing_markers.items()
        }
        if any(columns_by_reason.values()):
            first_reason = next(
                reason for reason, names in columns_by_reason.items() if names
            )
            yield *origin(record), first_reason, *columns_by_reason.values(), [
                value or "" for value in record.values.values()
            ]


def clean_landed_strings(lake):
    allowed_chars = INVISIBLE_CHARS | set(string.ascii_letters + string.digits + "_ ")
    for record in get_valid_records(lake):
        for name, raw in record.values.items():
            cleaned = "".join(
                char for char in (raw or "").strip(" ") if char not in INVISIBLE_CHARS
            )
            if raw is not None and cleaned != raw:
                yield *origin(record), name, raw, cleaned, "".join(
                    char for char in raw.strip(" ") if char in allowed_chars
                )


def count_files(records):
    return len({record.file.file_id for record in records})


def distinct_landed_records(lake):
    def dedup_key(record):
        return record.file.feed, frozenset(
            pair for pair in record.values.items() if pair[1] is not None
        )

    groups = group_by(get_valid_records(lake), dedup_key).items()
    return [
        (*origin(records[0]), feed, len(records), count_files(records))
        for (feed, _), records in groups
    ]


def landed_column_profile(lake):
    values_by_column = defaultdict(list)
    for record in get_valid_records(lake):
        for name, value in record.values.items():
            values_by_column[record.file.feed, name].append(value)
    for column_key, values in values_by_column.items():
        populated, n_null = [
            value for value in values if value not in (None, "", " ", "None")
        ], values.count(None)
        dtypes = ["boolean", "bigint", "decimal", "date", "timestamp", "string"]
        if not populated or any(re.match("0[0-9]", value) for value in populated):
            dtypes = ["string"]
        dtype = next(
            dtype
            for dtype in dtypes
            if 100 * sum(is_castable(value, dtype) for value in populated)
            >= 99 * len(populated)
        )
        counts = (
            len(values),
            n_null,
            len(values) - n_null - len(populated),
            len(set(populated)),
        )
        yield *column_key, *counts, max(
            map(len, populated), default=None
        ), dtype, n_null > 0


def check_column_count(lake):
    for file in files(lake):
        if (
            file.header is not None
            and file.contract is not None
            and len(file.header) != len(file.expected)
        ):
            yield file.file_id, len(file.expected), len(file.header), [
                n for n in file.expected if n not in file.header
            ]


def check_column_set(lake):
    for file in files(lake):
        if file.contract is not None and (file.header is not None or file.records):
            yield from (
                (file.file_id, name, "missing")
                for name in file.expected
                if name not in file.columns
            )
            yield from (
                (file.file_id, name, "extra")
                for name in file.columns
                if name not in file.expected
            )
            yield from (
                (file.file_id, name, "repeated")
                for name in file.expected
                if file.names.count(name) > 1
            )


def check_column_order(lake):
    return [
        (file.file_id, *mismatch)
        for file in files(lake)
        for mismatch in find_header_mismatches(file)
    ]


def check_value_types(lake):
    return [
        violation for file in files(lake) for violation in find_type_violations(file)
    ]


def check_nullability(lake):
    return [
        violation for file in files(lake) for violation in find_null_violations(file)
    ]


def find_empty_columns(lake):
    for file in files(lake):
        null_columns = [
            name
            for name in file.columns
            if file.good and all(r.values[name] is None for r in file.good)
        ]
        yield from (
            (file.file_id, name, len(file.good), len(null_columns))
            for name in null_columns
        )


def get_latest_schema_fields(lake, feed):
    versions = sorted(
        (row for row in lake["feed_schemas"] if row["feed"] == feed),
        key=lambda row: row["schema_version"],
    )
    return {
        field["field_name"]: field["field_type"]
        for row in versions[-1:]
        for field in row["schema_fields"]
    }


def header_layout_drift(lake):
    files_with_header = [file for file in files(lake) if file.header is not None]
    for (feed, header), group in group_by(
        files_with_header, lambda file: (file.feed, tuple(file.header))
    ).items():
        actual = set(group[0].columns)
        expected = set(get_latest_schema_fields(lake, feed))
        first_id = min(file.file_id for file in group)
        time_range = (group[0].modified_at, group[-1].modified_at)
        yield first_id, feed, len(group), len(header), *time_range, sorted(
            actual - expected
        ), sorted(expected - actual)


def report_date(record):
    return try_cast(record.values.get("REPORT_DATE"), "date")


def published_loan_rows(lake):
    dtypes = {"LOAN_NUM": "string", "REPORT_DATE": "date", "PRIMARY_STATUS": "string"}
    dtypes |= {"PRINCIPAL_BALANCE": "decimal", "DAYS_LATE": "bigint"}
    for file in files(lake):
        for record in published(file) if file.feed == "loan_tape" else []:
            typed_values = {
                name.lower(): try_cast(record.values.get(name), dtype)
                for name, dtype in dtypes.items()
            }
            yield {"file_id": file.file_id, "line_no": record.line_no, **typed_values}


def loan_latest_upsert(lake):
    rows = [
        row
        for row in published_loan_rows(lake)
        if row["loan_num"] is not None and row["report_date"]
    ]
    return {
        row["loan_num"]: row for row in sorted(rows, key=lambda row: row["report_date"])
    }.values()


def group_loan_reports(lake):
    records = [
        r
        for r in get_valid_records(lake, "loan_tape", "csv")
        if r.values.get("LOAN_NUM") and report_date(r)
    ]
    return group_by(
        records, lambda record: (record.values["LOAN_NUM"], report_date(record))
    )


def loan_report_diff(lake):
    reports = defaultdict(dict)
    for (loan_num, day), records in group_loan_reports(lake).items():
        reports[day][loan_num] = records[-1].values.get("PRIMARY_STATUS")
    report_dates = sorted(reports)
    for previous_date, current_date in zip(report_dates, report_dates[1:]):
        old = reports[previous_date]
        new = reports[current_date]
        for loan_num in old | new:
            change_type = (
                "added"
                if loan_num not in old
                else "removed" if loan_num not in new else "status_changed"
            )
            if change_type != "status_changed" or old[loan_num] != new[loan_num]:
                yield current_date, loan_num, previous_date, change_type, old.get(
                    loan_num
                ), new.get(loan_num)


def loan_key_conflicts(lake):
    for key, records in group_loan_reports(lake).items():
        pairs = {
            pair
            for record in records
            for pair in record.values.items()
            if pair[1] is not None
        }
        if conflicts := sorted(
            name
            for name, count in Counter(name for name, _ in pairs).items()
            if count > 1
        ):
            yield *key, len(records), count_files(records), conflicts


def loan_control_totals(lake):
    passing_file_ids = {file.file_id for file in files(lake) if verdict(file) == "pass"}

    def group_key(record):
        row_status = "row_rejected" if is_rejected(record) else "published"
        return report_date(record), (
            row_status if record.file.file_id in passing_file_ids else "file_failed"
        )

    for key, records in group_by(
        get_valid_records(lake, "loan_tape", "csv"), group_key
    ).items():
        balances = [
            try_cast(record.values.get("PRINCIPAL_BALANCE"), "decimal")
            for record in records
        ]
        n_loans = len({record.values.get("LOAN_NUM") for record in records} - {None})
        yield *key, len(records), n_loans, sum(filter(None, balances)), balances.count(
            None
        )


def email_prefs_history(lake):
    columns = [
        f"CONTACT_PREFERENCES.{name}"
        for name in ("STATEMENTS", "RATE_ALERTS", "SURVEYS", "NEWSLETTER")
    ]
    records = [
        record
        for file in files(lake)
        if file.feed == "email_prefs"
        for record in published(file)
    ]
    for email, updates in group_by(
        records, lambda record: record.values["EMAIL"]
    ).items():
        events = sorted(
            (
                try_cast(r.values["UPDATED_AT"], "timestamp"),
                origin(r),
                [*map(r.values.get, columns)],
            )
            for r in updates
        )
        versions = []
        for valid_from, prefs in {
            updated_at.replace(microsecond=0): prefs for updated_at, _, prefs in events
        }.items():
            if not versions or versions[-1][1] != prefs:
                versions.append((valid_from, prefs))
        for (valid_from, prefs), next_version in zip(versions, [*versions[1:], None]):
            yield email, valid_from, next_version and next_version[0] - VERSION_GAP, (
                "N" if next_version else "Y"
            ), *prefs
