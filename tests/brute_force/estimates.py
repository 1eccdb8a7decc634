"""Assertions for approximate and ML queries: exact matches where required, error bounds elsewhere.

Model accuracy is checked only when there are enough rows to train on.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from statistics import mean, median

from tests.brute_force import governance, landing
from tests.brute_force.consent import event_time
from tests.brute_force.values import key_by, group_by, try_cast


def index_by_key(rows, *names):
    rows_by_key = {key_by(*names)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{names} is not a key"
    return rows_by_key


def assert_quantile(estimate, values, quantile, tolerance):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )


def approx_distinct_phones(rows, lake):
    phones_by_group = defaultdict(list)
    for record in lake["consent_prepared"]:
        batch_id = record["batch_id"]
        source = record["source"]
        group_keys = [
            ("batch_source", batch_id, source),
            ("batch", batch_id, None),
            ("source", None, source),
            ("all", None, None),
        ]
        for key in group_keys if record["phonenumber"] is not None else []:
            phones_by_group[key].append(record["phonenumber"])
    actual = index_by_key(rows, "grain", "batch_id", "source")
    assert actual.keys() == phones_by_group.keys()
    for key, phones in phones_by_group.items():
        assert actual[key]["n_records"] == len(phones)
        assert abs(actual[key]["approx_phones"] - len(set(phones))) <= max(
            2, 0.05 * len(set(phones))
        )


def approx_arrival_lag(rows, lake):
    lags_by_source = defaultdict(list)
    for record in lake["consent_prepared"]:
        if record["batch_id"].isdigit() and (event_ts := event_time(record)):
            arrival_ts = datetime.strptime(record["batch_id"], "%Y%m%d%H%M%S").replace(
                tzinfo=UTC
            )
            lags_by_source[(record["source"],)].append(
                (arrival_ts - event_ts.replace(microsecond=0)).total_seconds()
            )
    actual = index_by_key(rows, "source")
    assert actual.keys() == lags_by_source.keys()
    for source, lags in lags_by_source.items():
        assert key_by("n_records", "max_lag")(actual[source]) == (len(lags), max(lags))
        for percentile in (50, 90, 99):
            assert_quantile(
                actual[source][f"lag_p{percentile}"], lags, percentile / 100, 0.005
            )


def approx_hot_phones(rows, lake):
    counts = Counter(
        row["phonenumber"]
        for row in lake["consent_prepared"]
        if row["phonenumber"] is not None
    )
    heavy_hitters = [
        (phone, count, counts.total())
        for phone, count in counts.items()
        if count * 1000 > counts.total()
    ]
    assert sorted(tuple(row.values()) for row in rows) == sorted(heavy_hitters)


def approx_loan_distributions(rows, lake):
    fields = landing.get_latest_schema_fields(lake, "loan_tape")
    numeric_columns = [
        name
        for name, field_type in fields.items()
        if field_type in ("bigint", "decimal")
    ]
    values_by_group = defaultdict(list)
    for record in landing.get_valid_records(lake, "loan_tape", "csv"):
        for name in numeric_columns if landing.report_date(record) else []:
            if (value := try_cast(record.values.get(name), "decimal")) is not None:
                values_by_group[landing.report_date(record), name].append(value)
    actual = index_by_key(rows, "report_date", "column_name")
    assert actual.keys() == values_by_group.keys()
    for key, values in values_by_group.items():
        assert key_by("n_values", "min_value", "max_value")(actual[key]) == (
            len(values),
            min(values),
            max(values),
        )
        for percentile in (5, 50, 95):
            assert_quantile(
                actual[key][f"p{percentile:02}"], values, percentile / 100, 0.01
            )


def suggest_column_sensitivity(rows, lake):
    tags = governance.column_tags(lake)
    ddl_scripts = [
        file
        for file in lake["governance_files"]
        if file["file_kind"] == "ddl" and file["file_text"]
    ]
    tables_with_ddl = set(map(key_by("schema_name", "table_name"), ddl_scripts))
    actual = index_by_key(rows, "schema_name", "table_name", "column_name")
    assert actual.keys() == governance.catalog_columns(lake)
    for key, row in actual.items():
        assert row["known_label"] == tags.get(
            key, "NONE" if key[:2] in tables_with_ddl else None
        )
        assert (
            row["suggested_label"] in ("NONE", "NON_SENSITIVE", "SENSITIVE")
            and 0 <= row["confidence"] <= 1
        )
    labelled_rows = [row for row in rows if row["known_label"]]
    if len(labelled_rows) >= 500:
        label_groups = group_by(labelled_rows, key_by("known_label")).values()
        assert (
            mean(
                mean(row["suggested_label"] == row["known_label"] for row in group)
                for group in label_groups
            )
            >= 0.7
        )


def load_volume_forecast(rows, lake):
    daily_volumes = Counter()
    training_log_volumes = defaultdict(list)
    forecast_start = date(2025, 3, 3)
    for load in {
        load["load_id"]: load
        for load in lake["load_audit"]
        if load["rows_loaded"] is not None
    }.values():
        daily_volumes[
            load["schema_name"], load["table_name"], load["load_start_time"].date()
        ] += load["rows_loaded"]
    for key, volume in daily_volumes.items():
        if key[2] < forecast_start:
            training_log_volumes[key[:2]].append(math.log1p(volume))
    forecasts = index_by_key(rows, "schema_name", "table_name", "load_day")
    assert forecasts.keys() == {
        key
        for key in daily_volumes
        if key[2] >= forecast_start and key[:2] in training_log_volumes
    }
    for key, row in forecasts.items():
        assert (
            row["actual_rows"] == daily_volumes[key]
            and 0 <= row["expected_rows"] < math.inf
        )
        assert row["is_anomaly"] == (
            not 1 / 3 <= (1 + row["actual_rows"]) / (1 + row["expected_rows"]) <= 3
        )
    if len(rows) >= 200:
        log_mae = mean(
            abs(math.log1p(daily_volumes[key]) - math.log1p(row["expected_rows"]))
            for key, row in forecasts.items()
        )
        assert log_mae <= 0.8 * mean(
            abs(math.log1p(daily_volumes[key]) - mean(training_log_volumes[key[:2]]))
            for key in forecasts
        )


def impute_vehicle_value(rows, lake):
    loans = [
        record
        for record in landing.get_valid_records(lake, "loan_tape", "csv")
        if record.values.get("LOAN_NUM")
    ]
    actual = index_by_key(rows, "file_id", "line_no")
    assert actual.keys() == set(map(landing.origin, loans))
    labelled_rows = [row for row in rows if row["reported_value"] is not None]
    training_loan_nums = {row["loan_num"] for row in labelled_rows}
    for record in loans:
        row, raw_value = actual[landing.origin(record)], record.values.get(
            "VEHICLE_VALUE_AT_ORIGINATION"
        )
        assert key_by("loan_num", "reported_value")(row) == (
            record.values["LOAN_NUM"],
            try_cast(raw_value, "decimal"),
        )
        if len(training_loan_nums) > (row["loan_num"] in training_loan_nums):
            assert 0 <= row["estimated_value"] < math.inf
        else:
            assert row["estimated_value"] is None
    if len(labelled_rows) >= 500:
        median_baseline = median(row["reported_value"] for row in labelled_rows)
        mae = mean(
            abs(row["estimated_value"] - float(row["reported_value"]))
            for row in labelled_rows
        )
        assert (
            mae
            <= mean(
                abs(row["reported_value"] - median_baseline) for row in labelled_rows
            )
            / 2
        )


def landed_file_anomalies(rows, lake):
    valid_file_keys = {
        (file.file_id,)
        for file in landing.files(lake)
        if landing.verdict(file) == "pass"
    }
    assert index_by_key(rows, "file_id").keys() == valid_file_keys
    for files in group_by(rows, key_by("feed")).values():
        ranked_files = sorted(
            files, key=lambda row: (-row["anomaly_score"], row["file_id"])
        )
        assert [row["anomaly_rank"] for row in ranked_files] == list(
            range(1, len(files) + 1)
        )


def landing_inventory(rows, lake):
    actual = index_by_key(rows, "file_id")
    lines_by_file = group_by(
        sorted(lake["landed_lines"], key=key_by("line_no")), key_by("file_id")
    )
    assert len(actual) == len(landing.files(lake))
    first_file_ids, content_fingerprints = {}, set()
    for file in landing.files(lake):
        row = actual[file.file_id,]
        content = "".join(
            line["line_text"] + "\n" for line in lines_by_file[file.file_id,]
        ).encode()
        first_file_id = first_file_ids.setdefault((file.feed, content), file.file_id)
        get_metadata = key_by("feed", "batch_id", "file_path", "size_bytes")
        expected = (
            len(content),
            len(content) == file.size_bytes,
            first_file_id if content and first_file_id != file.file_id else None,
        )
        assert (
            get_metadata(row) == get_metadata(vars(file))
            and key_by("content_bytes", "size_matches", "copy_of")(row) == expected
        )
        content_fingerprints.add((content, row["fingerprint"]))
    assert (
        len(content_fingerprints)
        == len(dict(content_fingerprints))
        == len({fingerprint for _, fingerprint in content_fingerprints if fingerprint})
    )


def match_customer_identities(rows, lake):
    def normalize_name(row):
        decomposed = unicodedata.normalize("NFD", row["customer_name"].lower())
        return (
            re.sub("[\u0300-\u036f]", "", decomposed)
            if max(decomposed) < "\u0370"
            else row["customer_name"]
        )

    named_versions = [
        row
        for row in lake["consent_history"]
        if re.search(r"[^\W_]", row["customer_name"] or "")
    ]
    assert index_by_key(rows, "version_id").keys() == set(
        map(key_by("version_id"), named_versions)
    )
    customer_ids = {row["version_id"]: row["uai_id"] for row in named_versions}
    for customer_id, customer_rows in group_by(
        rows, lambda row: customer_ids[row["version_id"]]
    ).items():
        rows_by_name = group_by(customer_rows, normalize_name)
        if customer_id is not None and len(rows_by_name) < 10:
            assert all(
                len({row["identity_id"] for row in group}) == 1
                for group in rows_by_name.values()
            )
    for identity_rows in group_by(rows, key_by("identity_id")).values():
        assert (
            len({customer_ids[row["version_id"]] for row in identity_rows} - {None})
            <= 1
        )
        expected = (
            min(row["version_id"] for row in identity_rows),
            len(identity_rows),
            len({row["phone_no"] for row in identity_rows}),
        )
        assert set(
            map(key_by("identity_id", "n_records", "n_phones"), identity_rows)
        ) == {expected}
