"""Tests for on-disk file scans, batch partitions and keyed tables. The malformed lines are synthetic test data."""

import gzip
import os
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeweir.sources import files, objects, sinks
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.local import create_local_df
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    write_landing_files,
    list_data_folders,
)

REJECTS_SCHEMA = "value int, batch_id string, reject_reason string"
KEYED_SCHEMA = "key string, value int, part int"


def test_list_files_includes_empty_files_and_names_with_special_characters(
    spark, tmp_path
):
    paths = write_landing_files(
        tmp_path, {"old.csv": "x", "Región 1+1%.CSV": "xyz", "deep/empty é.json": ""}
    )
    os.utime(paths[0], (0, 0))
    listing_df = files.list_files(
        spark, str(tmp_path), modified_after=datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert_rows_equal(
        listing_df.select("file_path", "size_bytes"),
        [(f"file:{paths[1]}", 3), (f"file:{paths[2]}", 0)],
    )
    assert files.list_files(spark, f"{tmp_path}/absent").isEmpty()


def test_hidden_files_are_listed_and_scanned(spark, tmp_path):
    names = ["_a.csv", ".b.csv", "_in/.deep/c.csv", "z.csv"]
    paths = write_landing_files(tmp_path, dict.fromkeys(names, "N\n1\n"))
    marker_paths = write_landing_files(tmp_path, {"_SUCCESS": "", ".z.csv.crc": "x"})
    assert_rows_equal(
        files.list_files(spark, str(tmp_path)).select("file_path"),
        [(f"file:{path}",) for path in paths + marker_paths],
    )
    for input_paths in (paths, [str(tmp_path), paths[0]]):
        assert_rows_equal(
            files.scan_csv(spark, input_paths),
            [("1", f"file:{path}") for path in paths],
        )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        files.scan_csv(spark, [*paths, f"{tmp_path}/absent.csv"])


def test_large_directory_tree_is_listed_in_multiple_passes(spark, tmp_path):
    paths = write_landing_files(
        tmp_path, {f"{i}/day/file": "" for i in range(objects.MAX_FOLDERS_PER_WALK)}
    )
    assert_rows_equal(
        files.list_files(spark, str(tmp_path)).select("file_path"),
        [(f"file:{path}",) for path in paths],
    )


def test_scan_lines_splits_only_on_lf_in_plain_and_compressed_files(spark, tmp_path):
    text = '\ufeff{"a":\r1}\r\n\r\r\nlast'
    write_landing_files(tmp_path, {"plain.json": text})
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(text.encode()))
    lines_df = files.scan_lines(files.list_files(spark, str(tmp_path))).drop(
        "file_path"
    )
    assert_rows_equal(lines_df, [(1, '{"a":\r1}'), (2, "\r"), (3, "last")] * 2)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(files.SPLIT_BYTES_SETTING, "500")
    numbered_text = "".join(f"{i}\r\n" for i in range(1, 1001))
    long_line = "é" * 900
    paths = write_landing_files(
        tmp_path, {"b 2.json": numbered_text, "a[1].json": f"{long_line}\n\n3"}
    )
    lines_df = files.scan_json_lines(session, paths, "b").select(
        "line_id", "line_no", "line_text"
    )
    assert_rows_equal(
        lines_df,
        [
            (1, 1, long_line),
            (2, 2, ""),
            (3, 3, "3"),
            *((2**32 + n, n, str(n)) for n in range(1, 1001)),
        ],
    )


def test_csv_and_json_scans_check_file_extension(spark, tmp_path):
    csv_path, json_path = write_landing_files(
        tmp_path,
        {
            "a.CSV": 'ZIP,90+\n007,"a,""b"""\n',
            "_a.json": '{"a": {"b": 1, "VOID": null}}\n',
        },
    )
    assert_rows_equal(
        files.scan_csv(spark, [csv_path]), [("007", 'a,"b"', f"file:{csv_path}")]
    )
    assert_rows_equal(
        files.scan_json(spark, [json_path]).select("a.b", "a.VOID"), [(1, None)]
    )
    with pytest.raises(ValueError, match="Not .csv"):
        files.scan_csv(spark, [csv_path, json_path])


@pytest.mark.parametrize(
    ("data_format", "text"),
    [
        ("csv", 'a,b\n1,x\n2\n3,x,y\n4,"x\n\n'),
        ("json", '{"a":1,"b":"x"}\n{"a":2,\n[]\n{"a":3} x\n\n'),
    ],
)
def test_malformed_records_are_dropped_regardless_of_column_pruning(
    spark, tmp_path, data_format, text
):
    df = files.scan_wellformed(
        spark,
        write_landing_files(tmp_path, {"file": text}),
        data_format,
        "a int, b string",
    )
    assert_rows_equal(df.select("a"), [(1,)])


def test_csv_header_is_identified_by_position_not_content(spark, tmp_path):
    paths = write_landing_files(
        tmp_path, {"upper.csv": "\nA,B\n1,x\na,b\nA,B\n", "lower.csv": "a,b\n"}
    )
    df = files.scan_wellformed(spark, paths, "csv", "a string, b string")
    assert_rows_equal(df.drop("source_file"), [("1", "x"), ("a", "b"), ("A", "B")])
    with pytest.raises(ValueError, match="one readable header"):
        files.scan_csv(spark, paths)


def test_scan_text_lines_skips_undecodable_files(spark, tmp_path):
    write_landing_files(tmp_path, {"good.sql": "a\r\nb"})
    (tmp_path / "bad.sql").write_bytes(b"\xff\xfe")
    assert_rows_equal(
        files.scan_text_lines(spark, str(tmp_path)).drop("file_path"),
        [(1, "a\r"), (2, "b")],
    )


def test_rerun_overwrites_only_its_own_batch_partitions(spark, root):
    initial_rows = [
        (1, "01", "old"),
        (2, "01", "both"),
        (3, "odd id=a/b", "old"),
        (4, "03", "old"),
        (5, "04", "both"),
    ]
    rejects_df = create_local_df(spark, initial_rows, REJECTS_SCHEMA)
    sinks.write_rejects(rejects_df, root, rejects_df.select("batch_id"))
    original_mtimes = get_data_file_mtimes(f"{root}/batch_id=03")

    rerun_rows = [(6, "01", "both"), (7, "04", "both")]
    sinks.write_rejects(
        create_local_df(spark, rerun_rows, REJECTS_SCHEMA),
        root,
        rejects_df.select("batch_id").filter("batch_id != '03'"),
    )
    assert_rows_equal(
        files.scan_batches(spark, root, REJECTS_SCHEMA, "json"),
        [*rerun_rows, initial_rows[3]],
    )
    assert (
        len(list_data_folders(root)) == 3
        and get_data_file_mtimes(f"{root}/batch_id=03") == original_mtimes
    )


def test_write_without_overwrite_raises_if_batch_exists(spark, root):
    df = create_local_df(spark, [(1, "01", "x")], REJECTS_SCHEMA)
    sinks.write_batch(df, root, "01")
    with pytest.raises(FileExistsError):
        sinks.write_batches(df, root, df.select("batch_id"), overwrite=False)
    with pytest.raises(PySparkException, match="already exists"):
        sinks.write_batch(df, root, "01")


def test_scan_batch_reads_only_requested_partition(spark, root, tmp_path):
    sinks.write_batch(spark.range(1), root, "01")
    write_landing_files(tmp_path, {"lake/batch_id=02/broken.parquet": "no Parquet"})
    assert_rows_equal(files.scan_batch(spark, root, "01"), [(0, "01")])


@pytest.mark.parametrize("n_stored", [3, 20_000], ids=["base rewritten", "base kept"])
def test_upserts_and_deletes_survive_compaction(spark, root, n_stored):
    table = KeyedTable(spark, root, ["key"], ["part"], max_changes=2)
    expected = {str(i): (str(i), 0, 1) for i in range(n_stored)}
    table.upsert(create_local_df(spark, expected.values(), KEYED_SCHEMA))
    changes = [
        ([(None, 1, None), ("0", 1, 2)], ["1"]),
        ([(None, 2, 1)], ["0"]),
        ([("0", 3, 1)], ["2"]),
        ([], [None]),
    ]
    for rows, deleted_keys in changes:
        table.upsert(
            create_local_df(spark, rows, KEYED_SCHEMA),
            create_local_df(spark, [(key,) for key in deleted_keys], "key string"),
        )
        expected = {
            key: row for key, row in expected.items() if key not in deleted_keys
        } | {row[0]: row for row in rows}
    assert_rows_equal(table.read(), expected.values())
    assert len(table.unused_folders()) == (4 if n_stored == 3 else 3)


@pytest.mark.parametrize("max_changes", [1, 8], ids=["compacted", "not compacted"])
def test_filtered_read_excludes_replaced_and_deleted_rows(spark, root, max_changes):
    table = KeyedTable(spark, root, ["key"], ["part"], max_changes=max_changes)
    predicate = F.col("value") > 0
    duplicate_rows = [("twice", 1, 1)] * 2
    excluded_rows = [(str(i), 0, 1) for i in range(5000)]
    table.upsert(
        create_local_df(
            spark,
            [
                *((key, 1, 1) for key in [*"abcd", None]),
                *duplicate_rows,
                *excluded_rows,
            ],
            KEYED_SCHEMA,
        )
    )
    changes = [
        ([("a", 0, 1), ("b", None, 2), (None, 2, None)], ["c"]),
        ([("0", 3, 1)], []),
        ([("a", 4, 1)], ["d"]),
    ]
    for rows, deleted_keys in [*changes, ([], [])]:
        assert_rows_equal(
            table.read(predicate), table.read().filter(predicate).collect()
        )
        table.upsert(
            create_local_df(spark, rows, KEYED_SCHEMA),
            create_local_df(spark, [(key,) for key in deleted_keys], "key string"),
        )

    expected = [("a", 4, 1), *duplicate_rows, ("0", 3, 1), (None, 2, None)]
    lookup_keys_df = create_local_df(
        spark, [(key,) for key in [*"aabc", "twice"]], "key string"
    )
    assert_rows_equal(table.read(predicate), expected)
    assert_rows_equal(table.read(predicate, lookup_keys_df), expected[:3])
    assert_rows_equal(
        table.read(predicate, create_local_df(spark, [(1,)], "part int")), expected
    )


def test_failed_upsert_preserves_previous_state(spark, root):
    table = KeyedTable(spark, root, ["key"])
    updates_df = create_local_df(spark, [("a", 2, 1)], KEYED_SCHEMA)
    table.upsert(create_local_df(spark, [("a", 1, 1)], KEYED_SCHEMA), label="first")
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('lost'), 1) AS value"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="lost"):
        table.upsert(failing_df.withColumn("part", F.lit(1)), label="second")
    with pytest.raises(ZeroDivisionError):
        table.upsert(updates_df, label="second", alongside=[lambda: 1 / 0])
    table.upsert(updates_df, label="first")
    assert table.has_label("first") and not table.has_label("second")
    assert_rows_equal(table.read(), [("a", 1, 1)])


def test_commit_labels_persist_across_later_commits(spark, root):
    table = KeyedTable(spark, root, ["key"])
    states = set()
    for i in range(6):
        table.overwrite(
            create_local_df(spark, [("a", i, 1)], KEYED_SCHEMA),
            label=f"batch {i}/x" if i % 2 else None,
        )
        states.add(table.state())
    assert [table.has_label(f"batch {i}/x") for i in range(6)] == [
        False,
        True,
    ] * 3 and len(states) == 6
    assert_rows_equal(table.read(), [("a", 5, 1)])
