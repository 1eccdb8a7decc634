"""Shared test helpers for reading and writing test data and comparing results."""

import json
from collections import Counter
from collections.abc import Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from lakeweir.queries.tables import SCHEMAS, table_path
from lakeweir.sources.local import as_struct, create_local_df
from tests.result_shapes import RESULT_SCHEMAS


@cache
def _read_rows(path):
    return pq.read_table(path).to_pylist()


@dataclass(frozen=True)
class Lake:
    """A directory of Parquet tables. ``lake[name]`` returns a table's rows as dicts."""

    path: str

    def __getitem__(self, name):
        return _read_rows(table_path(self.path, name))

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(self.path, name)}'"
                )
            return pa.table(connection.sql(statement))


def write_rows(path, table, rows):
    """Write dicts to a Parquet file using the schema of the given lake table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(as_struct(SCHEMAS[table]))), path
    )


def make_table_df(spark, table, rows):
    """Create a DataFrame from dicts using the schema of the given lake table. Missing columns are null."""
    schema = as_struct(SCHEMAS[table])
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_landing_files(folder, file_contents):
    """Write files under a folder from a mapping of relative path to text, and return their paths."""
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return [str(folder / name) for name in file_contents]


def make_consent_event(phone, second, promo_consent):
    """Build a valid consent event as JSON, omitting promotional consent if ``promo_consent`` is None."""
    timestamp = f"2025-01-01T00:00:{second:02}Z"
    consents = (
        {}
        if promo_consent is None
        else {"PROMOTIONAL": {"indicator": promo_consent, "timestamp": timestamp}}
    )
    return json.dumps(
        {
            "id": "e",
            "phoneNumber": phone,
            "source": "WEB",
            "createdAt": timestamp,
            "busfunctionConsent": consents,
        }
    )


@contextmanager
def failing(owner, name, after=0, once_done=False):
    """Inject a failure into the function ``name`` on ``owner`` and assert that the block raises it.

    The first ``after`` calls run normally. Later calls raise immediately, or after running the original
    function if ``once_done`` is set.
    """
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) < after:
            return original(*args, **kwargs)
        if once_done:
            original(*args, **kwargs)
        raise RuntimeError("staged crash")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def collect_dicts(df):
    return df.toArrow().to_pylist()


def _to_hashable(value):
    if isinstance(value, Mapping):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows_equal(result, expected_rows):
    """Assert that a DataFrame or Arrow table has exactly the expected rows, ignoring order.

    Expected rows are tuples, or dicts that contain at least the result's columns.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()
    cols = table.column_names
    expected = Counter(
        _to_hashable([row[c] for c in cols] if isinstance(row, Mapping) else row)
        for row in expected_rows
    )
    actual = Counter(map(_to_hashable, table.to_pylist()))
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"{len(missing)} rows missing, such as {missing[:3]}\n{len(unexpected)} unexpected, such as {unexpected[:3]}"


def assert_schema_and_unique_keys(table, name):
    """Assert that an Arrow table matches the named result's schema and has no duplicate keys."""
    key_columns, schema_ddl = RESULT_SCHEMAS[name]
    actual_schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    assert actual_schema.simpleString() == as_struct(schema_ddl).simpleString()
    keys = list(map(_to_hashable, table.select(key_columns.split(", ")).to_pylist()))
    assert len(set(keys)) == len(keys)


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    input_df = create_local_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(1)
    results = collect_dicts(
        input_df.select("place", column_fn(F.col("value")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def get_data_file_mtimes(folder):
    """Map the relative path of each non-hidden file under a folder to its modification time."""
    paths = [
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and not path.name.startswith(("_", "."))
    ]
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def list_data_folders(folder):
    """List the relative paths of the folders that contain data files."""
    return sorted({str(Path(name).parent) for name in get_data_file_mtimes(folder)})
