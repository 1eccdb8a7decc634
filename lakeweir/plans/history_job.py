"""Build an SCD Type 2 change set from prepared consent events and merge it into the history table.

Under its root, the job writes ``change_sets/batch_id=...``, ``history_rejects/batch_id=.../reject_reason=...``,
``manifests/batch_id=...`` and the ``history_runs`` table. Each manifest folder contains ``lineage.json`` and
``built_on.txt``, which records the history table state that the change set was built from.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.errors import StaleChangeSetError
from lakeweir.functions.tags import tag_map
from lakeweir.operators import history as scd
from lakeweir.operators.history import RECORD_ID, VERSION_ID, HistorySpec
from lakeweir.operators.intervals import plan_repairs
from lakeweir.operators.metrics import count_changes
from lakeweir.operators.shape import (
    MONTH_COLUMN,
    YEAR_COLUMN,
    Run,
    add_calendar_columns,
    conform_to_schema,
    add_audit_columns,
)
from lakeweir.operators.skew import HotKeys, prefilter_by_broadcast_keys
from lakeweir.operators.versions import (
    CURRENT_FLAG,
    EFFECTIVE_TS,
    EXPIRATION_TS,
    build_versions,
)
from lakeweir.plans import consent_model as model
from lakeweir.plans.prepared import (
    has_record_ids,
    map_hot_keys_to_raw_phone,
    standardize,
    ensure_record_ids,
)
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources import filesystem
from lakeweir.sources.files import scan_batch, scan_batches, list_stored_batch_ids
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.sinks import (
    collect_batch_ids,
    create_single_batch_df,
    write_batch,
    write_rejects,
)

JOB_NAME = "consent_history"

# Nightly rules: compare each flag with the previous record in the batch, and disallow repeats of any earlier state.
NIGHTLY_SPEC = HistorySpec(
    (model.PHONE_COLUMN,),
    model.TRACKED_COLUMNS,
    model.CONSENT_FLAG_COLUMNS,
    regressions="previous",
    repeats="global",
)

# Safer rules: a known consent value may never regress to null, and reverting to an earlier state creates a new version.
STRICT_SPEC = replace(NIGHTLY_SPEC, regressions="last_known", repeats="adjacent")


def open_history_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open a history table partitioned by effective year and month.

    Inserted versions have no ``version_id``; they are identified by phone and effective timestamp.
    """
    key_columns = [model.PHONE_COLUMN, EFFECTIVE_TS, VERSION_ID]
    return KeyedTable(
        spark, root, key_columns, [YEAR_COLUMN, MONTH_COLUMN], model.TABLE_SCHEMA
    )


def read_history(
    spark: SparkSession, location: str, first_load: bool = False
) -> DataFrame:
    """Read the history from a keyed table (see ``open_history_table``), a plain Parquet folder or a catalog table.

    Raises:
        FileNotFoundError: No history exists at ``location`` and ``first_load`` is false.
        ValueError: The data is missing required history columns.
    """
    table = open_history_table(spark, location)
    if table.exists():
        return table.read()
    if set(filesystem.list_child_names(spark, location)) - {"data", "commits"}:
        df = spark.read.parquet(location)
    elif re.fullmatch(r"[\w.`]+", location) and spark.catalog.tableExists(location):
        df = spark.table(location)
    elif first_load:
        return table.read()
    else:
        raise FileNotFoundError(
            f"There is no history at {location}. To start an empty one, ask for a first load."
        )
    if missing_columns := {*model.HISTORY_COLUMNS, EXPIRATION_TS, CURRENT_FLAG} - {
        name.lower() for name in df.columns
    }:
        raise ValueError(
            f"{location} is no consent history: it lacks {sorted(missing_columns)}"
        )
    return conform_to_schema(df, model.TABLE_SCHEMA)


def open_history_for_write(
    spark: SparkSession, root: str, first_load: bool = False
) -> KeyedTable:
    """Open a history table for writing. The table must exist unless ``first_load`` is true."""
    table = open_history_table(spark, root)
    if not table.exists() and not read_history(spark, root, first_load).isEmpty():
        raise ValueError(
            f"{root} cannot take changes in one commit. Import it into a history table first."
        )
    return table


def import_history(history: DataFrame, root: str, by_month: bool = True) -> KeyedTable:
    """Create a history table from existing rows, unless the table already exists.

    A batch can expire versions from any month, so each commit writes a file per monthly partition. Disable
    ``by_month`` for a table that receives many small batches.
    """
    table = open_history_table(history.sparkSession, root)
    if not table.exists():
        (table if by_month else replace(table, partition_by=())).overwrite(
            conform_to_schema(history, model.TABLE_SCHEMA)
        )
    return table


def _to_table_rows(df: DataFrame, run: Run) -> DataFrame:
    return conform_to_schema(
        add_calendar_columns(add_audit_columns(df, run), EFFECTIVE_TS),
        model.TABLE_SCHEMA,
    )


def _is_keyed_by_phone(
    prepared: DataFrame, history: DataFrame, spec: HistorySpec
) -> bool:
    """Return whether the phone is the only key and has the same type in both inputs, so that it hashes identically."""
    if spec.keys != (model.PHONE_COLUMN,):
        return False
    return (
        prepared.select("phonenumber").schema[0].dataType
        == history.select(model.PHONE_COLUMN).schema[0].dataType
    )


def _number_and_route(
    prepared: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Assign record IDs and route changes. Both steps partition by phone, so they share one row count per phone.

    Slicing a hot key takes several passes over its rows, so they are materialized first to avoid rescanning the input.
    """

    def route_subset(
        events: DataFrame, stored_versions: DataFrame, hot: HotKeys
    ) -> DataFrame:
        return scd.route_changes(
            standardize(ensure_record_ids(events, map_hot_keys_to_raw_phone(hot))),
            stored_versions,
            spec,
            hot,
        )

    phone_counts = materialize(
        standardize(prepared).groupBy(model.PHONE_COLUMN).count()
    )
    hot_keys = scd.find_hot_keys(phone_counts, history, spec.keys, counted_in="count")
    current_versions = prefilter_by_broadcast_keys(
        history.filter(scd.is_marked_current()), phone_counts.select(model.PHONE_COLUMN)
    )
    if not hot_keys:
        return route_subset(prepared, current_versions, hot_keys)
    is_hot_event = map_hot_keys_to_raw_phone(hot_keys).is_hot
    routed_non_hot = route_subset(
        prepared.filter(~is_hot_event),
        current_versions.filter(~hot_keys.is_hot),
        HotKeys(spec.keys),
    )
    routed_hot = route_subset(
        materialize(prepared.filter(is_hot_event)),
        materialize(current_versions.filter(hot_keys.is_hot)),
        hot_keys,
    )
    return routed_non_hot.unionByName(routed_hot)


def route_prepared_records(
    prepared: DataFrame,
    history: DataFrame,
    spec: HistorySpec = NIGHTLY_SPEC,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Classify each prepared record, reading only the current history rows; see ``route_changes``."""
    if (
        hot is None
        and not has_record_ids(prepared)
        and _is_keyed_by_phone(prepared, history, spec)
    ):
        return _number_and_route(prepared, history, spec)
    return scd.route_changes(
        standardize(ensure_record_ids(prepared)), history, spec, hot
    )


def change_set(routed: DataFrame, run: Run) -> DataFrame:
    """Convert routed rows into the history rows to upsert."""
    return _to_table_rows(
        scd.extract_change_set(routed, [EFFECTIVE_TS, "update_ts"]), run
    )


def lineage_entries() -> list[dict[str, str]]:
    """Return a lineage entry for each derived column, excluding columns that are only renamed."""
    source_columns = {
        name: source_name for source_name, name in model.HISTORY_COLUMN_MAP.items()
    }
    transformations = {
        name: (
            "Flag as Y, N or null",
            f"'Y' if {source_columns[name]} is true, 'N' if false",
        )
        for name in model.FLAG_COLUMNS
    }
    transformations |= {
        name: ("Numeric id", f"{source_columns[name]} read as bigint")
        for name in model.ID_COLUMNS
    }
    transformations |= {
        name: ("UTC instant", f"{source_columns[name]} read as timestamp")
        for name in model.TIME_COLUMNS
    }
    transformations |= {
        "update_ts": (
            "When the sender last updated the event",
            "updatedat read as timestamp, cut to seconds",
        ),
        EFFECTIVE_TS: (
            "Start of the version",
            "updatedat if it is a time, else createdat; cut to seconds",
        ),
        EXPIRATION_TS: (
            "End of the version",
            "the phone's next effective_ts minus 1 ms; null on the last",
        ),
        CURRENT_FLAG: (
            "Whether this is the latest version",
            "'Y' on the phone's last version, else 'N'",
        ),
        "created_by": ("Run that inserted the row", "the run id; kept on stored rows"),
        "record_created_ts": (
            "When the row was inserted",
            "the run's local time; kept on stored rows",
        ),
        "update_by": ("Run that last touched the row", "the run id"),
        "record_update_ts": ("When the row was last touched", "the run's local time"),
        YEAR_COLUMN: ("Partition year", "UTC year of effective_ts"),
        MONTH_COLUMN: ("Partition month", "UTC month of effective_ts"),
    }
    return [
        {
            "transformed_column_name": name,
            "description": description,
            "transformation_logic": logic,
        }
        for name, (description, logic) in transformations.items()
    ]


def open_runs_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of job counts and ``output_tags``, which has one row per input batch."""
    return KeyedTable(spark, f"{root}/history_runs", ["job_name", "batch_id"])


def upsert_batch_counts(routed: DataFrame, root: str, tags: str = "") -> None:
    """Upsert each input batch's counts and output tags into the runs table."""
    counts = count_changes(
        routed, ["batch_id"], [model.PHONE_COLUMN]
    ).withColumnRenamed("n_keys_changed", "n_phones_changed")
    run_metrics = counts.select(
        F.lit(JOB_NAME).alias("job_name"),
        "*",
        tag_map(F.lit(tags)).alias("output_tags"),
    )
    open_runs_table(routed.sparkSession, root).upsert(run_metrics)


def save_rejects(routed: DataFrame, root: str, batch_id: str) -> None:
    """Overwrite the rejected records for the run identified by ``batch_id``."""
    rejects = scd.extract_rejects(
        routed, [RECORD_ID, *model.HISTORY_COLUMNS]
    ).withColumn("batch_id", F.lit(batch_id))
    write_rejects(
        rejects,
        f"{root}/history_rejects",
        create_single_batch_df(routed.sparkSession, batch_id),
    )


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected records for all runs."""
    schema = StructType(
        [model.TABLE_SCHEMA[name] for name in (RECORD_ID, *model.HISTORY_COLUMNS)]
    )
    schema = schema.add("batch_id", "string").add("reject_reason", "string")
    return scan_batches(spark, f"{root}/history_rejects", schema, "json")


def read_change_set(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """Read the change set written by the run identified by ``batch_id``."""
    return scan_batch(spark, f"{root}/change_sets", batch_id, model.TABLE_SCHEMA).drop(
        "batch_id"
    )


def _get_manifest_path(root: str, batch_id: str, file_name: str) -> str:
    return (
        filesystem.build_partition_path(f"{root}/manifests", {"batch_id": batch_id})
        + f"/{file_name}"
    )


def is_change_set_current(table: KeyedTable, root: str, batch_id: str) -> bool:
    """Return whether ``build_history`` completed this batch against the table's current state."""
    state_path = _get_manifest_path(root, batch_id, "built_on.txt")
    return (
        filesystem.exists(table.spark, state_path)
        and filesystem.read_text(table.spark, state_path) == table.state()
    )


def build_history(
    prepared: DataFrame,
    history: DataFrame,
    root: str,
    batch_id: str,
    run: Run,
    spec: HistorySpec = NIGHTLY_SPEC,
    tags: str = "",
    history_state: str = "",
) -> DataFrame:
    """Write the change set, rejects, counts and lineage for one batch, and return the stored change set.

    The history is not modified. A rerun overwrites this batch's outputs. To call ``merge_change_set`` afterwards, pass
    the source table's state as ``history_state``. It is written last, so a partially written change set is never merged.
    """
    spark = prepared.sparkSession
    state_path = _get_manifest_path(root, batch_id, "built_on.txt")
    events = (
        prepared
        if "batch_id" in prepared.columns
        else prepared.withColumn("batch_id", F.lit(batch_id))
    )
    routed = materialize(route_prepared_records(events, history, spec))
    filesystem.write_text(spark, state_path, "")
    run_concurrently(
        spark,
        lambda: write_batch(
            change_set(routed, run), f"{root}/change_sets", batch_id, "overwrite"
        ),
        lambda: save_rejects(routed, root, batch_id),
        lambda: upsert_batch_counts(routed, root, tags),
    )
    lineage = json.dumps(lineage_entries(), indent=2)
    filesystem.write_text(
        spark, _get_manifest_path(root, batch_id, "lineage.json"), lineage
    )
    filesystem.write_text(spark, state_path, history_state)
    return read_change_set(spark, root, batch_id)


def build_from_storage(
    spark: SparkSession,
    prepared_folder: str,
    history_location: str,
    root: str,
    batch_id: str,
    run: Run,
    spec: HistorySpec = NIGHTLY_SPEC,
    tags: str = "",
    first_load: bool = False,
) -> DataFrame:
    """Run ``build_history`` on stored events and history, which other tools may have written; see ``read_history``.

    ``prepared_folder`` contains either dated batch partitions (only ``batch_id`` is read) or one batch's Parquet files.
    """
    stored_batch_ids = list_stored_batch_ids(spark, prepared_folder)
    prepared = (
        scan_batch(spark, prepared_folder, batch_id)
        if stored_batch_ids
        else spark.read.parquet(prepared_folder)
    )
    history_state = open_history_table(spark, history_location).state()
    history = read_history(spark, history_location, first_load)
    return build_history(
        prepared, history, root, batch_id, run, spec, tags, history_state
    )


def merge_change_set(table: KeyedTable, root: str, batch_id: str) -> None:
    """Merge a stored change set in one commit, unless it has already been merged.

    Raises:
        StaleChangeSetError: The change set was not built from the table's current state, so merging it could
            leave a phone with two current rows.
    """
    if not table.has_label(batch_id):
        if not is_change_set_current(table, root, batch_id):
            raise StaleChangeSetError(
                f"Change set {batch_id} was not built on {table.state()}. Build it again."
            )
        table.upsert(read_change_set(table.spark, root, batch_id), label=batch_id)


def apply_batch(
    table: KeyedTable,
    prepared: DataFrame,
    root: str,
    batch_id: str,
    run_time: datetime,
    spec: HistorySpec = NIGHTLY_SPEC,
    current_markers: DataFrame | None = None,
) -> None:
    """Merge one batch in a single commit labelled ``batch_id``, committing only after the rejects are saved.

    If available, pass the result of ``select_current_markers`` as ``current_markers`` to avoid a table scan for hot keys.
    """
    affected_keys = standardize(prepared).select(*spec.keys)
    hot_keys = scd.find_hot_keys(
        affected_keys,
        table.read() if current_markers is None else current_markers,
        spec.keys,
    )
    routed = materialize(
        route_prepared_records(
            prepared, table.read(scd.is_marked_current(), affected_keys), spec, hot_keys
        )
    )
    changes = change_set(routed, Run(batch_id, run_time))
    table.upsert(
        changes,
        label=batch_id,
        alongside=[lambda: save_rejects(routed, root, batch_id)],
    )


def get_pending_batches(table: KeyedTable, batch_ids: Iterable[str]) -> list[str]:
    """Return the batch IDs not yet committed to the table, in the order they must be applied."""
    return sorted(
        batch_id for batch_id in set(batch_ids) if not table.has_label(batch_id)
    )


def apply_batches(
    table: KeyedTable,
    batch_ids: Iterable[str],
    read_batch: Callable[[str], DataFrame],
    root: str,
    clock: Callable[[], datetime],
    spec: HistorySpec = NIGHTLY_SPEC,
) -> None:
    """Apply the pending batches in order.

    A batch never adds a second current row for a key, so the markers read before the first batch can be reused.
    """
    pending_batch_ids = get_pending_batches(table, batch_ids)
    current_markers = (
        materialize(scd.select_current_markers(table.read(), spec.keys))
        if len(pending_batch_ids) > 1
        else None
    )
    for batch_id in pending_batch_ids:
        apply_batch(
            table, read_batch(batch_id), root, batch_id, clock(), spec, current_markers
        )


def replay_batches(
    table: KeyedTable,
    prepared: DataFrame,
    root: str,
    run_time: datetime,
    spec: HistorySpec = NIGHTLY_SPEC,
) -> None:
    """Apply a backlog one batch at a time. If interrupted, a rerun resumes from the first unapplied batch."""

    def read_batch(batch_id: str) -> DataFrame:
        return prepared.filter(F.col("batch_id") == batch_id)

    apply_batches(
        table, collect_batch_ids(prepared), read_batch, root, lambda: run_time, spec
    )


def initial_load(table: KeyedTable, prepared: DataFrame, run: Run) -> DataFrame:
    """Overwrite the table from events alone and return the numbered versions. A deletion creates its own version."""
    valid_events = standardize(prepared).filter(
        scd.has_key_and_event_time([model.PHONE_COLUMN])
    )
    versions = materialize(
        build_versions(
            valid_events,
            [model.PHONE_COLUMN],
            [EFFECTIVE_TS, RECORD_ID],
            [*model.TRACKED_COLUMNS, "delete_ts"],
        )
    )
    table.overwrite(_to_table_rows(versions, run))
    return versions


def backfill_late_events(table: KeyedTable, prepared: DataFrame, run: Run) -> DataFrame:
    """Rebuild the affected phones' history with late-arriving events in event-time order; return the upserted rows."""
    rebuilt_history = materialize(
        scd.rebuild_affected_history(standardize(prepared), table.read(), NIGHTLY_SPEC)
    )
    upserts = _to_table_rows(rebuilt_history.filter("is_kept"), run)
    table.upsert(
        upserts, deletes=rebuilt_history.filter("NOT is_kept AND NOT is_record")
    )
    return upserts


def repair(table: KeyedTable) -> DataFrame:
    """Delete redundant rows and correct validity intervals in one commit; return the changed rows."""
    repairs = materialize(
        plan_repairs(table.read(), [model.PHONE_COLUMN], model.TRACKED_COLUMNS)
    )
    table.upsert(
        repairs.filter("repair_action = 'update'"),
        deletes=repairs.filter("repair_action = 'delete'"),
    )
    return repairs
