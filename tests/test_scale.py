"""Performance tests for large tables: skew handling, predicate pushdown and shuffle reuse."""

import random
import re
from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeweir.operators import graph, records
from lakeweir.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_ROWS_SETTING,
    HotKeys,
    add_group_aggregates,
    broadcast_if_small,
    join_lookup,
)
from lakeweir.operators.timeline import Timeline
from lakeweir.plans import history_job, ingest
from lakeweir.plans.prepared import find_duplicate_ids, ensure_record_ids
from lakeweir.queries import history
from lakeweir.queries.landing import LandingArea
from lakeweir.queries.tables import RUN, read_table
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.local import create_local_df
from lakeweir.sources.sinks import build_sized_writer, write_batches
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    collect_dicts,
    make_table_df,
)

N_ROWS = 30_000


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled to expose skew."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def skewed(cluster_like):
    """Return a DataFrame where one key has a third of the rows, all with the same time, and a tenth have a null key."""
    return cluster_like.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 2000) END AS key",
        "if(id % 3 = 0, 0, nullif(hash(id) % 50, 0)) AS time",
        "if(id % 997 = 0, id, NULL) AS rare",
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def with_read_counter(df, read_counter):
    """Increment an accumulator each time a row is read."""

    def count_row():
        read_counter.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()())


def assert_balanced_and_equal(actual_df, expected_df):
    rows = actual_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert max(rows["task"].value_counts().field("counts").to_pylist()) < N_ROWS / 10
    assert_rows_equal(rows.drop_columns("task"), collect_dicts(expected_df))


def test_timeline_matches_window_functions_with_balanced_partitions(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.withColumns(
        {
            "before": F.expr("lag(rare) ignore nulls").over(window),
            "after": F.expr("lead(rare) ignore nulls").over(window),
            "place": F.row_number().over(window),
        }
    )

    def add_window_columns(df, timeline):
        df = timeline.annotate(df, previous={"before": F.col("rare")}, position="place")
        return timeline.annotate(df, following={"after": F.col("rare")})

    timeline = Timeline.plan(skewed, ["key"], ["time", "id"])
    assert len(timeline.hot.hashes) == 2
    assert_balanced_and_equal(add_window_columns(skewed, timeline), expected_df)
    assert_balanced_and_equal(timeline.apply(skewed, add_window_columns), expected_df)


def test_group_aggregates_are_added_to_every_row_with_balanced_partitions(skewed):
    expected_df = skewed.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    assert_balanced_and_equal(
        add_group_aggregates(skewed, ["key"], {"n": F.count("*")}, ["id"]), expected_df
    )


def test_lookup_join_keeps_unmatched_rows_with_balanced_partitions(
    cluster_like, skewed
):
    lookup_df = create_local_df(
        cluster_like, [("hot", 1), ("7", 2), ("absent", 3)], "key string, found int"
    )
    expected_df = skewed.selectExpr(
        "*", "CASE key WHEN 'hot' THEN 1 WHEN '7' THEN 2 END AS found"
    )
    assert_balanced_and_equal(
        join_lookup(skewed, lookup_df, ["key"], ["id"]), expected_df
    )


def test_uniformly_distributed_keys_are_not_hot(skewed):
    assert not HotKeys.find(skewed, ["id"])


def test_skewed_partition_is_written_by_multiple_tasks(skewed, root):
    build_sized_writer(
        skewed.selectExpr("id", "id % 10 > 0 AS is_large"), "is_large", sparse=True
    ).save(root)
    assert len(get_data_file_mtimes(f"{root}/is_large=true")) >= min(
        2, skewed.sparkSession.sparkContext.defaultParallelism
    )


def test_rerun_job_count_does_not_scale_with_batch_count(spark, root):
    def count_rerun_jobs(n_batches):
        df = spark.range(n_batches).selectExpr("id", "string(id) AS batch_id")
        job_group = f"{root}/{n_batches}"
        write_batches(df, job_group, df.select("batch_id"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        write_batches(df, job_group, df.select("batch_id"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_rerun_jobs(100) <= count_rerun_jobs(2) + 2


def test_join_side_is_broadcast_only_below_size_threshold(spark, hostile, plan_of):
    plans = [
        plan_of(session.range(99).join(broadcast_if_small(session.range(9)), "id"))
        for session in (spark, hostile)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2**25], ids=["large batch", "small batch"]
)
def test_routing_shuffles_once_and_reads_only_current_rows(
    spark, sample, plan_of, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    tables = [
        read_table(session, sample.path, name)
        for name in ("consent_prepared", "consent_history")
    ]
    plan = plan_of(history_job.route_prepared_records(*tables))
    assert (
        get_plan_operators(plan).count("Exchange") == 1
        and get_plan_operators(plan).count("Window") >= 4
    )
    assert "EqualTo(current_yn,Y)" in plan and "Python" not in plan


def make_current_rows(phones):
    effective_ts = datetime(2024, 1, 1, tzinfo=UTC)
    return [
        {
            "version_id": version_id,
            "phone_no": phone,
            "effective_ts": effective_ts,
            "current_yn": "Y",
        }
        for version_id, phone in enumerate(phones)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2**25], ids=["large batches", "small batches"]
)
def test_replay_scans_stored_history_once_per_batch(spark, root, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    history_rows = make_current_rows([*map(str, range(1000)), "0", None])
    table = history_job.import_history(
        make_table_df(session, "consent_history", history_rows),
        f"{root}/history",
        False,
    )
    events = [
        {
            "record_id": 1,
            "batch_id": day,
            "phonenumber": phone,
            "source": day,
            "createdat": f"2025-01-{day}T00:00:00Z",
        }
        for day in ("01", "02")
        for phone in ("0", "", None)
    ]
    read_counter = spark.sparkContext.accumulator(0)
    original_scan = KeyedTable._scan
    with mock.patch.object(
        KeyedTable,
        "_scan",
        lambda *args: with_read_counter(original_scan(*args), read_counter),
    ):
        history_job.replay_batches(
            table,
            make_table_df(session, "consent_prepared", events),
            root,
            RUN.run_time,
        )

    versions_df = table.read().filter("phone_no IN ('0', '') OR phone_no IS NULL")
    expected_inserts = [
        (phone, None, *state)
        for phone in ("0", "")
        for state in [("01", "N"), ("02", "Y")]
    ]
    assert_rows_equal(
        versions_df.select("phone_no", "version_id", "source", "current_yn"),
        [
            ("0", 0, None, "Y"),
            ("0", 1000, None, "N"),
            (None, 1001, None, "Y"),
            *expected_inserts,
        ],
    )
    # One scan for each of the two batches, plus one shared scan to detect hot keys.
    assert read_counter.value // len(history_rows) == 3


@pytest.mark.parametrize(
    ("hot_rows", "n_passes"), [(1000, 2), (24, 3)], ids=["even phones", "hot phones"]
)
def test_events_without_ids_are_counted_once_and_routed_like_events_with_ids(
    spark, hot_rows, n_passes
):
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, hot_rows)
    timestamps = [
        "2025-01-01T00:00:00Z",
        "2025-01-02T00:00:00Z",
        "2023-01-01T00:00:00Z",
        "",
        None,
    ]
    rows = [
        {"phonenumber": phone, "createdat": timestamp, "source": source}
        for phone in ["0", "0", "0", None, None, "1", "new", ""]
        for timestamp in timestamps
        for source in ["B", "A", "B", None]
    ]
    events_df = make_table_df(session, "consent_prepared", rows).drop("record_id")
    history_df = make_table_df(
        session,
        "consent_history",
        make_current_rows(["0", "0", "1", "untouched", None]),
    )

    read_counter = spark.sparkContext.accumulator(0)
    routed_rows = history_job.route_prepared_records(
        with_read_counter(events_df, read_counter), history_df
    ).toArrow()
    assert read_counter.value == n_passes * len(rows)
    session.conf.unset(HOT_ROWS_SETTING)
    assert_rows_equal(
        routed_rows,
        collect_dicts(
            history_job.route_prepared_records(ensure_record_ids(events_df), history_df)
        ),
    )
    assert history_job.route_prepared_records(events_df.limit(0), history_df).isEmpty()


def test_find_duplicate_ids_shuffles_once_without_expanding_rows(
    spark, sample, plan_of
):
    operators = get_plan_operators(
        plan_of(find_duplicate_ids(read_table(spark, sample.path, "consent_prepared")))
    )
    assert operators.count("Exchange") == 1 and not {
        "Expand",
        "BroadcastExchange",
    } & set(operators)


@pytest.mark.parametrize(
    ("session_name", "has_hot_id"), [("spark", False), ("hostile", True)]
)
def test_find_duplicate_ids_returns_same_result_with_and_without_hot_keys(
    request, plan_of, session_name, has_hot_id
):
    records = [
        *(("flood", f"0{i % 3}", i, str(i % 7)) for i in range(40)),
        *[("copied", "01", 40, None)] * 2,
        *[(None, "01", 41, None)] * 2,
        ("", "01", 43, None),
        ("", None, 42, ""),
        *[("unplaced", None, None, "A")] * 2,
        ("single", "01", 44, "A"),
        ("SINGLE", "01", 45, "A"),
    ]
    rows = [
        dict(zip(("id", "batch_id", "record_id", "source"), record))
        for record in records
    ]
    events_df = make_table_df(
        request.getfixturevalue(session_name), "consent_prepared", rows
    )
    expected = [
        ("flood", 40, 3, 7, 0, "conflict"),
        ("copied", 2, 1, 1, 40, "redelivery"),
        ("", 2, 1, 2, 42, "conflict"),
        ("unplaced", 2, 0, 1, None, "redelivery"),
    ]
    duplicates_df = find_duplicate_ids(events_df)
    assert ("Expand" in plan_of(duplicates_df)) == has_hot_id
    assert_rows_equal(duplicates_df, expected)
    assert find_duplicate_ids(events_df.limit(0)).isEmpty()


def test_landing_uses_python_udf_only_for_json_and_avoids_sorting_lines(
    spark, sample, plan_of
):
    landing = LandingArea(spark, sample.path)
    assert not re.search("SortAggregate|Python", plan_of(landing.described()))
    plan_tree = plan_of(landing.records()).split("\n\n")[0]
    csv_branch, json_branch = re.split(r"\n {3}\+- ", plan_tree)
    assert (
        "Python" not in csv_branch
        and json_branch.count("Python") == 1
        and "Sort" not in plan_tree
    )


def test_file_validation_traverses_each_json_line_once(spark, sample, plan_of):
    with mock.patch.object(
        records, "object_nodes", wraps=records.object_nodes
    ) as object_nodes_spy:
        published_df = LandingArea(spark, sample.path).judged().published()
    assert object_nodes_spy.call_count == 1 and "Python" not in plan_of(published_df)


def test_ingest_shuffles_no_raw_text_even_without_broadcasts(hostile, awkward, plan_of):
    labelled = ingest.label_lines(
        read_table(hostile, awkward.path, "consent_lines"),
        ingest.CONSENT_INGEST_SPEC,
        ["line_text"],
    )
    for output_df in (
        labelled.kept().drop("line_text"),
        labelled.rejected(),
        labelled.summary(),
    ):
        shuffle_inputs = re.findall(r"Exchange\nInput.*", plan_of(output_df))
        assert shuffle_inputs and "line_text" not in "".join(shuffle_inputs)


def test_validation_parses_each_line_at_most_once_and_stays_in_jvm(
    spark, sample, plan_of
):
    validated_df = ingest.validate_lines(
        read_table(spark, sample.path, "consent_lines"), ingest.CONSENT_INGEST_SPEC
    )
    plan = plan_of(validated_df.filter("reject_reason IS NULL"))
    assert plan.count("parseJson") == 1 and not re.search("Python|Exchange", plan)


def test_snapshot_pushes_down_filter_and_prunes_columns(spark, sample, plan_of):
    plan = plan_of(history.consent_snapshot_as_of(spark, sample.path))
    assert "LessThanOrEqual(effective_ts" in plan and "customer_name" not in plan


def test_long_chain_and_large_star_each_form_one_connected_component(hostile):
    chain = [*random.Random(3).sample(range(200), 200), *range(200, 8000)]
    leaves = range(10_000, 20_000)
    edges = [*zip(chain, chain[1:]), *((30_000, leaf) for leaf in leaves), (9000, 9000)]
    components_df = graph.connected_components(
        create_local_df(hostile, edges, "source int, target int")
    )
    assert_rows_equal(
        components_df,
        [(node, 0) for node in chain if node]
        + [(node, leaves[0]) for node in [*leaves[1:], 30_000]],
    )


def test_find_nearest_origin_terminates_on_cycles_and_breaks_ties_by_smallest_origin(
    spark,
):
    edges_df = create_local_df(
        spark,
        [(1, 10), (2, 10), *((n, n + 1) for n in range(10, 19)), (19, 2)],
        "source int, target int",
    )
    distances_df = graph.find_nearest_origin(
        create_local_df(spark, [(2,), (1,), (1,)], "node int"), edges_df
    )
    assert_rows_equal(
        distances_df,
        [(1, 0, 1), (2, 0, 2), *((node, node - 9, 1) for node in range(10, 20))],
    )
