"""Tests for the SCD Type 2 rules on a generic table, independent of the consent model.

``Y@10`` denotes a row with flag Y effective from second 10, and ``-@10`` a row with a null flag.
"""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeweir.operators.history import HistorySpec, extract_change_set, route_changes
from lakeweir.session import materialize
from lakeweir.sources.local import create_local_df
from tests.brute_force.values import key_by, group_by
from tests.support import collect_dicts

STRICT_SPEC = HistorySpec(keys=("case",), tracked=("flag",), guarded=("flag",))
LENIENT_SPEC = HistorySpec(
    ("case",), ("flag",), ("flag",), regressions="previous", repeats="global"
)

# Each case is (existing current rows, incoming batch, expected strict outcomes, expected lenient outcomes).
CASES = {
    "first versions": ("", "Y@10 N@11", "new new", "new new"),
    "change": ("Y@10", "N@11", "update", "update"),
    "no change": ("Y@10", "Y@11", "unchanged", "unchanged"),
    "too early": ("Y@10", "N@9 N@10.9", "backdated backdated", "backdated backdated"),
    "state returns": ("Y@10", "N@11 Y@12", "update update", "update unchanged"),
    "flag vanishes twice": (
        "",
        "Y@10 -@11 -@12",
        "new null_regression null_regression",
        "new null_regression new",
    ),
    "stored flag vanishes": ("Y@10", "-@11", "null_regression", "update"),
    "one second": ("", "Y@10.1 N@10.9", "same_instant new", "same_instant new"),
    "no time": ("Y@10", "N@", "no_event_time", "no_event_time"),
    "two current rows": (
        "N@20 Y@10",
        "Y@15 N@21",
        "backdated unchanged",
        "backdated unchanged",
    ),
    None: ("", "Y@10 Y@", "no_key no_key", "no_key no_key"),
}


def make_cases_df(spark, input_index, id_column):
    rows = []
    for case, case_data in CASES.items():
        for flag, second in (
            token.split("@") for token in case_data[input_index].split()
        ):
            effective_ts = (
                datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=float(second))
                if second
                else None
            )
            rows.append((len(rows), case, flag.strip("-") or None, effective_ts))
    return create_local_df(
        spark,
        rows,
        f"{id_column} bigint, case string, flag string, effective_ts timestamp",
    )


@pytest.fixture(
    scope="module", params=[STRICT_SPEC, LENIENT_SPEC], ids=["safe", "lenient"]
)
def spec(request):
    return request.param


@pytest.fixture(scope="module")
def routed(spark, spec):
    current_df = make_cases_df(spark, 0, "version_id").withColumn(
        "current_yn", F.lit("Y")
    )
    return materialize(
        route_changes(make_cases_df(spark, 1, "record_id"), current_df, spec)
    )


def test_routes_each_record_to_expected_outcome(routed, spec):
    records = group_by(
        sorted(collect_dicts(routed.filter("is_record")), key=key_by("record_id")),
        lambda row: row["case"],
    )
    outcomes = {
        case: " ".join(row["outcome"] for row in rows) for case, rows in records.items()
    }
    assert outcomes == {
        case: case_data[2 if spec is STRICT_SPEC else 3]
        for case, case_data in CASES.items()
    }


def test_versions_are_contiguous_and_only_latest_is_current(routed):
    changes = group_by(
        sorted(collect_dicts(extract_change_set(routed)), key=key_by("effective_ts")),
        lambda row: row["case"],
    )
    assert changes.keys() == CASES.keys() - {None, "no time"}
    for versions in changes.values():
        expired = [
            (next_version["effective_ts"] - timedelta(milliseconds=1), "N")
            for next_version in versions[1:]
        ]
        assert list(map(key_by("expiration_ts", "current_yn"), versions)) == [
            *expired,
            (None, "Y"),
        ]


@pytest.mark.parametrize("spec", [STRICT_SPEC], indirect=True)
def test_batch_replay_is_idempotent(spark, routed, spec):
    replayed_df = route_changes(
        make_cases_df(spark, 1, "record_id"), extract_change_set(routed), spec
    )
    assert replayed_df.filter("outcome IN ('new', 'update')").isEmpty()
