"""End-to-end tests of job outputs and rerun behavior, run from the job entry points against real files.

All events, loans, scripts and malformed lines are synthetic.
"""

import json
import os
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from lakeweir import cli
from lakeweir.operators.contracts import get_feed_contracts
from lakeweir.operators.verdicts import HARD_POLICY, SOFT_POLICY
from lakeweir.plans import (
    gate,
    history_job,
    ingest,
    inventory,
    lineage,
    purge,
    redrive,
    tagging,
)
from lakeweir.plans.consent_model import INGESTED_SCHEMA
from lakeweir.queries.tables import RUN, read_table, table_path
from lakeweir.sources.files import scan_batches
from lakeweir.sources.local import create_local_df
from tests.awkward import LOAN_FIELDS
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    make_consent_event,
    failing,
    write_landing_files,
    list_data_folders,
    make_table_df,
    write_rows,
)

LOAN_CSV_HEADER = ",".join(LOAN_FIELDS) + "\n"
LOAN_CSV_ROW = '007,2025-01-31,"LATE, 30",-12.5,3,false\n'
RUN_ARGS = "--run-id run-1 --run-time 2025-03-14T12:00:00Z"


def run_cli(command):
    return cli.main(command.split())


def make_consent_lines_df(spark, batches):
    batch_lines = [
        (batch_id, text) for batch_id, lines in batches.items() for text in lines
    ]
    rows = [
        {
            "line_id": line_id,
            "batch_id": batch_id,
            "source_file": "f",
            "line_text": text,
        }
        for line_id, (batch_id, text) in enumerate(batch_lines)
    ]
    return make_table_df(spark, "consent_lines", rows)


def test_events_flow_from_files_through_history_to_topic(
    spark, awkward, root, tmp_path, capsys
):
    lines = [
        make_consent_event("1", 10, True),
        make_consent_event("1", 11, True),
        "{cut",
        make_consent_event("1", 12, False),
        make_consent_event("1", 13, None),
    ]
    (path,) = write_landing_files(tmp_path, {"events.json": "\n".join(lines)})
    batch_args = f"--batch-id 01 --root {root}"
    table = history_job.open_history_table(spark, f"{root}/history")

    assert run_cli(f"ingest {path} {batch_args}") == 0
    assert list_data_folders(f"{root}/ingest_rejects/batch_id=01") == [
        "reject_reason=duplicate",
        "reject_reason=malformed_json",
    ]
    tags = [("Domain", "Loan"), ("Classification", "PII.Sensitive")]
    assert_rows_equal(
        ingest.runs_table(spark, root)
        .read()
        .select("n_files", "n_lines", "n_kept", "output_tags"),
        [(1, 5, 3, tags)],
    )
    assert (
        run_cli(f"ingest {path} {batch_args}") == 1
        and "already" in capsys.readouterr().err
    )

    assert (
        run_cli(f"history {batch_args} --table {table.root} {RUN_ARGS}") == 1
        and "no history" in capsys.readouterr().err
    )
    for _ in range(2):
        assert (
            run_cli(
                f"history {batch_args} --table {table.root} {RUN_ARGS} --tags a:1 --first-load"
            )
            == 0
        )
    assert not table.exists()
    runs_df = history_job.open_runs_table(spark, root).read()
    assert_rows_equal(
        runs_df.select("n_new", "n_other_rejects", "output_tags"),
        [(2, 1, [("a", "1")])],
    )
    assert list_data_folders(f"{root}/history_rejects") == [
        "batch_id=01/reject_reason=null_regression"
    ]
    manifest = json.loads(
        Path(f"{root}/manifests/batch_id=01/lineage.json").read_text()
    )
    assert "expiration_ts" in [entry["transformed_column_name"] for entry in manifest]

    for _ in range(2):
        assert run_cli(f"merge {batch_args} --table {table.root} --first-load") == 0
    created_ts = datetime(2025, 3, 14, 7, tzinfo=UTC)
    versions_df = table.read().select(
        "promo_consent_yn", "current_yn", "record_created_ts"
    )
    assert_rows_equal(versions_df, [("Y", "N", created_ts), ("N", "Y", created_ts)])
    assert list_data_folders(f"{table.root}/data")[0].endswith(
        "year_effective_timestamp=2025/month_effective_timestamp=1"
    )

    for _ in range(2):
        schemas_path = table_path(awkward.path, "feed_schemas")
        assert (
            run_cli(
                f"publish --table {table.root} --schemas {schemas_path} --messages {root}/topic --run-id a"
            )
            == 0
        )
    assert (
        run_cli(
            f"consume consent-current --messages {root}/topic --root {root}/consumer"
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/consumer/log").select("topic", "key_text"),
        [("consent-current", "1")],
    )


def test_ingest_requires_files_and_quarantines_rejects_of_failed_batch(
    spark, root, tmp_path
):
    with pytest.raises(ValueError, match="no files"):
        ingest.ingest_files(spark, "01", [], root)
    assert (
        run_cli(
            f"ingest {write_landing_files(tmp_path, {'bad.json': '[]'})[0]} --batch-id 01 --root {root}"
        )
        == 1
    )
    assert_rows_equal(
        ingest.read_quarantine(spark, root).select("reject_reason", "line_text"),
        [("malformed_json", "[]")],
    )


def test_ingest_preserves_valid_events_with_unusual_extra_fields(spark, root, tmp_path):
    extra_fields = [
        f'"{"k" * 50_100}": 1',
        f'"n": {"7" * 1200}',
        f'"deep": {"[" * 990}{"]" * 990}',
        '"spaced":\r1',
    ]
    too_deep_field = f'"deep": {"[" * 1100}{"]" * 1100}'
    lines = [
        f"{make_consent_event(str(phone), 1, True)[:-1]}, {field}}}"
        for phone, field in enumerate([*extra_fields, too_deep_field])
    ]
    paths = write_landing_files(
        tmp_path, {"a.json": lines[0], "_b.json": "\n".join(lines[1:])}
    )
    assert ingest.ingest_files(spark, "01", paths, root).n_files == 2
    prepared_df = scan_batches(spark, ingest.get_prepared_folder(root), INGESTED_SCHEMA)
    assert_rows_equal(
        prepared_df.select("id", "phonenumber", "source"),
        [("e", str(phone), "WEB") for phone in range(4)],
    )
    assert_rows_equal(
        ingest.read_quarantine(spark, root).select("reject_reason", "line_text"),
        [("malformed_json", lines[4])],
    )


def test_ingest_rerun_processes_only_incomplete_batches(spark, root):
    ingest.ingest(
        make_consent_lines_df(
            spark, {"01": [make_consent_event("1", 1, True)], "02": [""]}
        ),
        root,
    )
    mtimes_before = get_data_file_mtimes(f"{root}/prepared/batch_id=01")
    ingest.ingest(
        make_consent_lines_df(
            spark,
            {
                "01": [make_consent_event("other", 1, True)],
                "02": [make_consent_event("2", 1, True)],
            },
        ),
        root,
    )
    prepared_df = scan_batches(spark, ingest.get_prepared_folder(root), INGESTED_SCHEMA)
    assert_rows_equal(
        prepared_df.select("batch_id", "phonenumber"), [("01", "1"), ("02", "2")]
    )
    assert (
        get_data_file_mtimes(f"{root}/prepared/batch_id=01") == mtimes_before
        and ingest.read_quarantine(spark, root).isEmpty()
    )


def test_chain_resumes_from_first_incomplete_stage(spark, root, tmp_path):
    (path,) = write_landing_files(
        tmp_path, {"events.json": make_consent_event("1", 1, True)}
    )
    command = f"chain {path} --batch-id 01 --root {root} --table {root}/history {RUN_ARGS} --first-load"
    with failing(history_job, "read_change_set"):
        run_cli(command)
    mtimes_before = get_data_file_mtimes(root)
    assert run_cli(command) == 0 and run_cli(command) == 0
    assert mtimes_before.items() < get_data_file_mtimes(root).items()
    assert_rows_equal(
        history_job.open_history_table(spark, f"{root}/history")
        .read()
        .select("phone_no"),
        [("1",)],
    )


def test_chain_accepts_resubmission_of_failed_batch(spark, root, tmp_path):
    (path,) = write_landing_files(tmp_path, {"events.json": "{cut"})
    command = f"chain {path} --batch-id 01 --root {root} --table {root}/history {RUN_ARGS} --first-load"
    exit_codes = [run_cli(command)]
    write_landing_files(tmp_path, {"events.json": make_consent_event("1", 1, True)})
    exit_codes.append(run_cli(command))
    assert_rows_equal(
        history_job.open_history_table(spark, f"{root}/history")
        .read()
        .select("phone_no"),
        [("1",)],
    )
    assert exit_codes == [1, 0]


def make_prepared_event(record_id, phone, day, **overrides):
    return {
        "record_id": record_id,
        "batch_id": "01",
        "phonenumber": phone,
        "createdat": f"2025-01-0{day}T00:00:00Z",
        **overrides,
    }


def make_stored_version(version_id, phone, **overrides):
    effective_ts = datetime(2024, 1, 1, tzinfo=UTC)
    return {
        "version_id": version_id,
        "phone_no": phone,
        "effective_ts": effective_ts,
        "current_yn": "Y",
        **overrides,
    }


def test_merge_rejects_stale_change_set_until_rebuilt(spark, root, tmp_path, capsys):
    table = history_job.import_history(
        make_table_df(spark, "consent_history", [make_stored_version(1, "1")]),
        f"{root}/history",
    )

    def run_job(job, day, extra_args=""):
        return run_cli(
            f"{job} --batch-id 0{day} --root {root} --table {table.root} {extra_args}"
        )

    for day in (1, 2):
        write_rows(
            f"{tmp_path}/{day}/events.parquet",
            "consent_prepared",
            [make_prepared_event(day, "1", day, source=str(day))],
        )
        assert run_job("history", day, f"--prepared {tmp_path}/{day} {RUN_ARGS}") == 0
    assert [run_job("merge", 1), run_job("merge", 2)] == [
        0,
        1,
    ] and "Build it again" in capsys.readouterr().err
    assert (
        run_job("history", 2, f"--prepared {tmp_path}/2 {RUN_ARGS}") == 0
        and run_job("merge", 2) == 0
    )
    assert_rows_equal(
        table.read().select("source", "current_yn"),
        [(None, "N"), ("1", "N"), ("2", "Y")],
    )


def test_externally_written_history_is_readable_and_never_treated_as_empty(
    spark, awkward, root, tmp_path
):
    make_table_df(spark, "consent_history", [make_stored_version(1, "1")]).drop(
        "version_id"
    ).write.parquet(f"{tmp_path}/history")
    events_df = make_table_df(
        spark,
        "consent_prepared",
        [make_prepared_event(0, "1", 1, source=source) for source in "BAB"],
    )
    events_df.drop("record_id", "batch_id").withColumnRenamed(
        "phonenumber", "phoneNumber"
    ).write.parquet(f"{tmp_path}/events")
    batch_args = f"--batch-id 01 --root {root} --table {tmp_path}/history"
    assert run_cli(f"history {batch_args} --prepared {tmp_path}/events {RUN_ARGS}") == 0
    assert_rows_equal(
        history_job.read_change_set(spark, root, "01").select("source", "current_yn"),
        [(None, "N"), ("B", "Y")],
    )
    assert_rows_equal(
        history_job.open_runs_table(spark, root)
        .read()
        .select("n_records", "n_new", "n_update"),
        [(3, 0, 1)],
    )

    with pytest.raises(ValueError, match="Import it"):
        run_cli(f"merge {batch_args} --first-load")
    with pytest.raises(ValueError, match="no consent history"):
        history_job.read_history(spark, f"{tmp_path}/events")
    audit_path = table_path(awkward.path, "load_audit")
    assert (
        run_cli(
            f"export --table {tmp_path}/typo --audit {audit_path} --root {root} --run-time 2025-03-12T03:30:00Z"
        )
        == 1
    )


def test_interrupted_purge_resumes_with_same_receipt(spark, root, capsys):
    delete_ts = datetime(2025, 1, 2, tzinfo=UTC)
    versions = [
        make_stored_version(1, "1", delete_ts=delete_ts),
        make_stored_version(2, "1", effective_ts=None),
        make_stored_version(3, "2"),
    ]
    events = [
        make_prepared_event(1, "1", 2),
        make_prepared_event(2, "1", 3),
        make_prepared_event(3, "1", "x"),
        make_prepared_event(4, "2", 1),
    ]
    lines_df = make_consent_lines_df(
        spark,
        {
            "01": [make_consent_event("1", 1, True)],
            "02": ['{"phoneNumber": "1"', '{"phoneNumber": 1}'],
        },
    )
    history_table = history_job.import_history(
        make_table_df(spark, "consent_history", versions), f"{root}/history"
    )
    stores = purge.ConsentStores(
        f"{root}/lines", ingest.get_prepared_folder(root), history_table
    )
    lines_df.write.partitionBy("batch_id").parquet(stores.lines)
    make_table_df(spark, "consent_prepared", events).write.partitionBy(
        "batch_id"
    ).parquet(stores.prepared)
    mtimes_before = get_data_file_mtimes(f"{stores.lines}/batch_id=02")

    with failing(purge, "_rewrite_batches", after=1):
        purge.purge_deleted(stores, root, "first")
    command = f"purge --table {history_table.root} --root {root} --run-id first --lines"
    assert (
        run_cli(f"{command} {root}/typo") == 1
        and run_cli(f"{command} {stores.lines}") == 0
    )
    assert capsys.readouterr().out.split() == history_table.unused_folders() != []
    assert purge.purge_deleted(stores, root, "second").isEmpty()
    assert_rows_equal(
        purge.open_receipts_table(spark, root).read(),
        [("1", 1, delete_ts, 2, 2, 1, "first")],
    )
    assert (
        list_data_folders(stores.lines) == ["batch_id=02"]
        and get_data_file_mtimes(f"{stores.lines}/batch_id=02") == mtimes_before
    )
    assert_rows_equal(
        spark.read.parquet(stores.prepared).select("record_id"), [(2,), (4,)]
    )
    assert_rows_equal(history_table.read().select("version_id"), [(3,)])


def test_replay_resumes_from_first_pending_batch(spark, root):
    records = [
        {
            "record_id": n,
            "batch_id": f"0{n}",
            "phonenumber": "1",
            "source": source,
            "createdat": f"2025-01-0{n}T00:00:00Z",
        }
        for n, source in enumerate("AB", 1)
    ]
    table = history_job.open_history_table(spark, f"{root}/history")
    backlog_df = make_table_df(spark, "consent_prepared", records)
    with failing(history_job, "save_rejects", after=1):
        history_job.replay_batches(table, backlog_df, root, RUN.run_time)
    assert history_job.get_pending_batches(table, ["01", "02"]) == ["02"]
    history_job.replay_batches(table, backlog_df, root, RUN.run_time)
    versions_df = table.read().select("source", "created_by", "update_by", "current_yn")
    assert_rows_equal(versions_df, [("A", "01", "02", "N"), ("B", "02", "02", "Y")])


def build_gate_command(awkward, folder, root):
    schemas_path = table_path(awkward.path, "feed_schemas")
    return f"gate {folder} --feed loan_tape --schema-version 2 --schemas {schemas_path} --root {root}"


def test_gate_validates_all_files_before_failing_batch(
    spark, awkward, root, tmp_path, capsys
):
    bad_files = {
        "zero bytes.csv": ("", "empty"),
        "not zipped.csv.gz": (LOAN_CSV_HEADER + LOAN_CSV_ROW, "unsupported"),
        "lower.csv": (LOAN_CSV_HEADER.lower() + LOAN_CSV_ROW, "column_order"),
        "typed.csv": (
            LOAN_CSV_HEADER + LOAN_CSV_ROW + LOAN_CSV_ROW.replace(",3,", ",three,"),
            "type",
        ),
        "unnamed.csv": (
            LOAN_CSV_HEADER + LOAN_CSV_ROW * 9 + LOAN_CSV_ROW.replace("007", ""),
            "nullability",
        ),
        "dirty.csv": (LOAN_CSV_HEADER + LOAN_CSV_ROW * 3 + "cut", "reject_rate"),
    }
    write_landing_files(
        tmp_path / "01",
        {name: text for name, (text, _) in bad_files.items()}
        | {"good.CSV": LOAN_CSV_HEADER + LOAN_CSV_ROW * 4 + "a,b"},
    )
    assert run_cli(build_gate_command(awkward, tmp_path / "01", root)) == 1
    stderr = capsys.readouterr().err
    assert all(
        f"{name} ({verdict})" in stderr for name, (_, verdict) in bad_files.items()
    )

    published_df = spark.read.parquet(gate.get_published_folder(root, "loan_tape"))
    expected_loan = ("007", date(2025, 1, 31), "LATE, 30", Decimal("-12.50"), 3, False)
    assert_rows_equal(
        published_df.drop("_file_id", "batch_id"),
        [(line_no, *expected_loan) for line_no in range(2, 6)],
    )
    assert_rows_equal(
        gate.read_rejects(spark, root).select("line_text"), [("cut",), ("a,b",)]
    )
    findings = {row.check: row for row in gate.read_findings(spark, root).collect()}
    assert findings.keys() == {verdict for _, verdict in bad_files.values()}
    assert findings["type"].detail.endswith("from line 3 in DAYS_LATE")
    assert (findings["type"].severity, findings["empty"].severity) == (
        "schema_reject",
        "hard_reject",
    )


def test_gate_reports_every_failed_file_including_hidden_files(
    spark, awkward, root, tmp_path, capsys
):
    file_names = ["_a.csv", ".b.csv", "_dir/c.csv", *(f"{i}.csv" for i in range(102))]
    paths = [
        f"file:{path}"
        for path in write_landing_files(
            tmp_path / "01", dict.fromkeys(file_names, "A\n1\n")
        )
    ]
    write_landing_files(tmp_path / "01", {"_SUCCESS": ""})
    assert run_cli(build_gate_command(awkward, tmp_path / "01", root)) == 1
    assert capsys.readouterr().err.count("(column_set)") == 105
    assert_rows_equal(
        gate.read_verdicts(spark, root).select("file_path", "verdict"),
        [(path, "column_set") for path in paths],
    )
    assert_rows_equal(
        spark.read.json(f"{root}/batch_verdicts").select("passed", "failed_files"),
        [(False, sorted(paths))],
    )


def test_redrive_is_idempotent_and_preserves_gate_output(
    spark, awkward, root, tmp_path, capsys
):
    reordered_csv = (
        ",".join(["MORE", *reversed(LOAN_FIELDS)]).lower()
        + "\n"
        + ",true,0,1,ACTIVE,2025-01-31,008\n" * 4
        + "cut"
    )
    write_landing_files(
        tmp_path / "01",
        {
            "good.csv": LOAN_CSV_HEADER + LOAN_CSV_ROW,
            "shuffled.csv": reordered_csv,
            "short.csv": "LOAN_NUM\n009",
        },
    )
    command = build_gate_command(awkward, tmp_path / "01", root)
    assert run_cli(command) == 1 and "shuffled.csv" in capsys.readouterr().err
    mtimes_before = get_data_file_mtimes(root) | get_data_file_mtimes(tmp_path / "01")

    for _ in range(2):
        assert run_cli(command.replace("gate", "redrive", 1)) == 1
        assert capsys.readouterr().err.splitlines()[-1:] == [
            f"file:{tmp_path}/01/short.csv (column_set)"
        ]
    assert (
        mtimes_before.items()
        < (get_data_file_mtimes(root) | get_data_file_mtimes(tmp_path / "01")).items()
    )
    redrive_root = redrive.get_redrive_root(root)
    assert_rows_equal(
        spark.read.parquet(gate.get_published_folder(redrive_root, "loan_tape")).select(
            "LOAN_NUM"
        ),
        [("008",)] * 4,
    )
    assert_rows_equal(
        gate.read_rejects(spark, redrive_root).select("line_text"), [("cut",)]
    )
    report_df = spark.read.json(f"{redrive_root}/report").select(
        "first_verdict", "final_verdict", "n_recovered"
    )
    assert_rows_equal(
        report_df, [("column_set", "pass", 4), ("column_set", "column_set", 0)]
    )


def test_inventory_lists_all_objects_and_reports_unreadable_ones(spark, root, tmp_path):
    file_contents = {
        "feed/01/a": "x\r\ny\n",
        "feed/_02/.again": "x\r\ny\n",
        "feed/03/cut": "y\nx",
        "_SUCCESS": "",
    }
    for mtime, path in enumerate(write_landing_files(tmp_path / "in", file_contents)):
        os.utime(path, (mtime, mtime))
    (tmp_path / "in/unreadable").symlink_to("/proc/self/mem")
    assert (
        run_cli(f"inventory {tmp_path}/in --root {root}") == 0
        and run_cli(f"inventory {tmp_path}/in --root {root}") == 0
    )
    inventory_df = (
        inventory.open_inventory_table(spark, root)
        .read()
        .selectExpr("batch_id", "size_matches", "copy_of IS NOT NULL")
    )
    assert_rows_equal(
        inventory_df,
        [
            ("01", True, False),
            ("_02", True, True),
            ("03", False, False),
            (None, True, False),
        ],
    )
    assert (
        spark.read.json(f"{root}/unreadable_objects")
        .first()
        .file_path.endswith("unreadable")
    )


def test_gate_rerun_removes_only_its_own_batch_output(spark, awkward, root, tmp_path):
    for batch_id in ("01", "02"):
        write_landing_files(
            tmp_path / batch_id, {"loans.csv": LOAN_CSV_HEADER + LOAN_CSV_ROW}
        )
        assert run_cli(build_gate_command(awkward, tmp_path / batch_id, root)) == 0
    write_landing_files(tmp_path / "02", {"loans.csv": LOAN_CSV_HEADER})
    assert run_cli(build_gate_command(awkward, tmp_path / "02", root)) == 1
    published_df = scan_batches(
        spark,
        gate.get_published_folder(root, "loan_tape"),
        "LOAN_NUM string, batch_id string",
    )
    assert_rows_equal(published_df, [("007", "01")])


def test_batch_with_single_zero_byte_file_fails_cleanly(
    awkward, root, tmp_path, capsys
):
    (path,) = write_landing_files(tmp_path / "01", {"nothing.txt": ""})
    assert run_cli(build_gate_command(awkward, tmp_path / "01", root)) == 1
    assert run_cli(f"ingest {path} --batch-id 01 --root {root}") == 1
    stderr = capsys.readouterr().err
    assert "nothing.txt (unsupported)" in stderr and "no valid event" in stderr


def test_report_only_gate_accepts_blank_value_and_publishes_nothing(
    awkward, root, tmp_path
):
    write_landing_files(
        tmp_path / "01",
        {"loans.csv": LOAN_CSV_HEADER + LOAN_CSV_ROW.replace(",3,", ", ,")},
    )
    assert (
        run_cli(build_gate_command(awkward, tmp_path / "01", root) + " --report-only")
        == 0
    )
    assert list_data_folders(root) == [
        f"{report}/feed=loan_tape/run_id=01"
        for report in ("batch_verdicts", "verdicts")
    ]


def test_gate_can_clean_and_deduplicate_published_rows(spark, awkward, root, tmp_path):
    write_landing_files(
        tmp_path / "01",
        {
            "loans.csv": LOAN_CSV_HEADER
            + LOAN_CSV_ROW
            + LOAN_CSV_ROW.replace("007", " 0\u200b07")
        },
    )
    policy = replace(HARD_POLICY, cleaning="non_printable", drops_copies=True)
    gate.run_gate_on_folder(
        read_table(spark, awkward.path, "feed_schemas"),
        f"{tmp_path}/01",
        "loan_tape",
        2,
        root,
        policy,
    )
    assert_rows_equal(
        spark.read.parquet(gate.get_published_folder(root, "loan_tape")).select(
            "LOAN_NUM"
        ),
        [("007",)],
    )
    with pytest.raises(ValueError, match="type checks"):
        replace(SOFT_POLICY, publishes=True)


def test_generates_feed_contract_from_catalog_table(spark, tmp_path):
    column_specs = [
        ("id", "NUMBER(18,0)", "False"),
        ("owed", "number(18, 2)", "true"),
        ("rate", "NUMBER(9,4)", None),
    ]
    assets = [
        {
            "asset_id": 0,
            "asset_type": "Table",
            "asset_name": "LOANS",
            "schema_name": "raw",
            "community": "c",
        }
    ]
    for asset_id, (name, *values) in enumerate(
        [*column_specs, ("ID", "DATE", None)], 1
    ):
        attributes = list(zip(["Technical Data Type", "Is Nullable"], values))
        assets.append(
            {
                "asset_id": asset_id,
                "asset_type": "Column",
                "asset_name": name,
                "asset_attributes": attributes,
            }
        )
    relations = [
        {"source_id": asset_id, "target_id": 0, "relation_type": "column_of"}
        for asset_id in range(1, 5)
    ]
    write_rows(f"{tmp_path}/assets", "catalog_assets", assets)
    write_rows(f"{tmp_path}/links", "catalog_relations", relations)
    feed_args = f"--feed loans --schema-version 1 --schemas {tmp_path}/schemas"
    assert (
        run_cli(
            f"contract c/raw/LOANS --assets {tmp_path}/assets --relations {tmp_path}/links {feed_args}"
        )
        == 0
    )

    expected_fields = [
        ("ID", "bigint", False),
        ("OWED", "decimal", True),
        ("RATE", "string", True),
    ]
    assert_rows_equal(
        get_feed_contracts(spark.read.parquet(f"{tmp_path}/schemas")),
        [("loans", 1, expected_fields)],
    )


@pytest.fixture
def tagging_arguments(root, tmp_path):
    """Write a catalog with the single column ``raw.LOANS.SSN`` and return the CLI arguments for tagging it."""
    assets = [(1, "Table", "LOANS"), (2, "Column", "ssn")]
    rows = [
        {
            "asset_id": asset_id,
            "asset_type": asset_type,
            "asset_name": name,
            "schema_name": "raw",
        }
        for asset_id, asset_type, name in assets
    ]
    write_rows(f"{tmp_path}/assets", "catalog_assets", rows)
    write_rows(
        f"{tmp_path}/links",
        "catalog_relations",
        [{"source_id": 2, "target_id": 1, "relation_type": "column_of"}],
    )
    return f"{tmp_path}/ddl --assets {tmp_path}/assets --relations {tmp_path}/links --root {root}"


def test_scan_scripts_infers_table_from_path_or_ddl_unless_specified(spark, tmp_path):
    ddl = "CREATE OR REPLACE TABLE db.mart.T ("
    write_landing_files(
        tmp_path,
        {
            "raw/_STAGE/1.sql": "",
            "raw/T/20250101/2.sql": ddl,
            "3.sql": ddl,
            "2025/01/4.sql": "--",
        },
    )
    tables_df = tagging.scan_scripts(spark, str(tmp_path)).select(
        "schema_name", "table_name"
    )
    assert_rows_equal(
        tables_df, [("raw", "_STAGE"), ("raw", "T"), ("mart", "T"), (None, None)]
    )
    assert_rows_equal(
        tagging.scan_scripts(spark, str(tmp_path), ("a", "b")).select(
            *tables_df.columns
        ),
        [("a", "b")] * 4,
    )


def test_dropped_masking_policy_is_reported_and_tag_is_retained(
    spark, root, tmp_path, tagging_arguments
):
    write_landing_files(
        tmp_path / "ddl",
        {
            "1.sql": "create table raw.LOANS (\nSSN WITH MASKING POLICY P_SPII_STR)",
            "_notes": "none",
        },
    )
    assert run_cli(f"tag-changes {tagging_arguments}") == 0
    write_landing_files(tmp_path / "ddl", {"2.sql": "create table raw.LOANS (\nSSN)"})
    assert run_cli(f"tag-changes {tagging_arguments}") == 0
    assert_rows_equal(
        tagging.open_column_tag_table(spark, root)
        .read()
        .select("column_name", "sensitivity"),
        [("SSN", "SENSITIVE")],
    )
    assert_rows_equal(
        spark.read.json(f"{root}/dropped_masks").select("column_name"), [("SSN",)]
    )
    assert (
        spark.read.json(f"{root}/ownerless_scripts")
        .first()
        .file_path.endswith("_notes")
    )


def test_tagging_reports_invalid_inputs_and_is_idempotent(
    spark, root, tmp_path, tagging_arguments
):
    command = f"tag {tagging_arguments}"
    assert run_cli(command) == 0

    script = "SSN TEXT WITH MASKING POLICY P_SPII_STR,\nGONE TEXT WITH MASKING POLICY P_NPII_STR"
    write_landing_files(tmp_path / "ddl", {"raw/LOANS/1.sql": script})
    (tmp_path / "ddl/raw/LOANS/2.sql").write_bytes(b"\xff")
    assert run_cli(command) == 0 and run_cli(command) == 0
    assert_rows_equal(
        tagging.open_column_tag_table(spark, root)
        .read()
        .select("column_name", "sensitivity"),
        [("SSN", "SENSITIVE")],
    )
    assert spark.read.json(f"{root}/unknown_columns").first().column_name == "GONE"
    assert (
        spark.read.json(f"{root}/unreadable_scripts")
        .first()
        .file_path.endswith("2.sql")
    )


def test_history_job_manifest_loads_as_lineage(spark, root, tmp_path):
    entries = history_job.lineage_entries()
    write_landing_files(
        tmp_path / "in",
        {
            "refined/CONSENT/1.json": json.dumps(entries, indent=2),
            "refined/CONSENT/2.json": "[{",
        },
    )
    catalog_columns_df = create_local_df(
        spark,
        [("refined", "CONSENT", "CURRENT_YN")],
        "schema_name string, table_name string, column_name string",
    )
    lineage_df = lineage.load_lineage(
        tagging.scan_table_files(spark, f"{tmp_path}/in"), catalog_columns_df, root
    )
    column_names = [entry["transformed_column_name"] for entry in entries]
    assert_rows_equal(
        lineage_df.select("column_name", "in_catalog"),
        [(name, name == "current_yn") for name in column_names],
    )
    assert (
        spark.read.json(f"{root}/unreadable_manifests")
        .first()
        .file_path.endswith("2.json")
    )


def test_every_webhook_call_produces_tag_request_or_rejection(
    spark, awkward, root, tmp_path
):
    payloads = [
        b'{"body": "{\\"ticket_id\\": \\"1\\"}"}',
        b"{}",
        b'{"ticket_id": "nobody"}',
        b"\xff",
    ]
    write_rows(
        f"{tmp_path}/calls",
        "topic_messages",
        [{"message_value": payload} for payload in payloads],
    )
    tickets_path = table_path(awkward.path, "tickets")
    for run_id in "abb":
        assert (
            run_cli(
                f"webhook {tmp_path}/calls --tickets {tickets_path} --root {root} --run-id {run_id}"
            )
            == 0
        )
    assert_rows_equal(
        spark.read.json(f"{root}/tag_requests").select("ticket_number", "run_id"),
        [("REQ1", "a"), ("REQ1", "b")],
    )
    rejected_df = spark.read.json(f"{root}/refused_events").select(
        "status_code", "error"
    )
    assert_rows_equal(
        rejected_df,
        [(400, "no_ticket_id"), (500, "unknown_ticket"), (500, "unreadable_event")] * 2,
    )


def test_export_requires_fresh_load_and_prints_path_only_with_hand_over_flag(
    awkward, root, tmp_path, capsys
):
    assert (
        run_cli(
            f"import-history {table_path(awkward.path, 'consent_history')} --table {tmp_path}/history"
        )
        == 0
    )
    audit_path = table_path(awkward.path, "load_audit")
    command = f"export --table {tmp_path}/history --audit {audit_path} --root {root} --run-time"
    assert run_cli(f"{command} 2025-03-12T03:29:59Z") == 1 and not get_data_file_mtimes(
        root
    )

    write_landing_files(Path(root), {"export_date=20250310/earlier": "x"})
    assert (
        run_cli(f"{command} 2025-03-12T03:30:00Z") == 0
        and capsys.readouterr().out == ""
    )
    assert run_cli(f"{command} 2025-03-12T04:59:59Z --hand-over") == 0
    assert capsys.readouterr().out == f"{root}/export_date=20250311\n"
    assert (
        list_data_folders(root) == ["export_date=20250310", "export_date=20250311"]
        and len(get_data_file_mtimes(root)) == 2
    )
