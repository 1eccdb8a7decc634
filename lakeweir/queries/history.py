"""Queries that build, maintain and read the SCD Type 2 consent history."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.operators import intervals
from lakeweir.operators.history import RECORD_ID, VERSION_ID
from lakeweir.operators.versions import (
    CURRENT_FLAG,
    EFFECTIVE_TS,
    EXPIRATION_TS,
    build_versions,
)
from lakeweir.plans import consent_reports, history_job, purge
from lakeweir.plans.consent_chain import run_chain
from lakeweir.plans.consent_model import FLAG_COLUMNS, PHONE_COLUMN, TRACKED_COLUMNS
from lakeweir.plans.ingest import CONSENT_INGEST_SPEC
from lakeweir.plans.prepared import standardize
from lakeweir.queries.ingest import read_prepared_events, read_raw_lines
from lakeweir.queries.tables import RUN, read_for_parsing, read_table
from lakeweir.session import materialize, run_concurrently, new_work_folder
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.sinks import write_batches, write_table
from lakeweir.streaming.attempts import parse_attempts

YEAR_END = datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)

INTERVAL = (EFFECTIVE_TS, EXPIRATION_TS, CURRENT_FLAG)


def read_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored consent history."""
    return read_table(spark, data_dir, "consent_history")


def copy_history_table(
    spark: SparkSession, data_dir: str, root: str, by_month: bool = True
) -> KeyedTable:
    """Copy the stored history to a table that jobs can modify."""
    return history_job.import_history(
        read_stored_history(spark, data_dir), f"{root}/history", by_month
    )


def get_versions_with_source_line(table: KeyedTable) -> DataFrame:
    """Return a history built from raw lines, with the source line ID of each inserted version."""
    return table.read().select(
        F.col(RECORD_ID).alias("line_id"),
        VERSION_ID,
        PHONE_COLUMN,
        *INTERVAL,
        "created_by",
        *FLAG_COLUMNS,
    )


def _read_prepared_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "consent_prepared")


def _route_prepared_batch(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    spec = history_job.STRICT_SPEC if strict else history_job.NIGHTLY_SPEC
    return history_job.route_prepared_records(
        _read_prepared_batch(spark, data_dir),
        read_stored_history(spark, data_dir),
        spec,
    )


def consent_history_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history job on all prepared events as one batch, and return the written change set."""
    events = _read_prepared_batch(spark, data_dir)
    history = read_stored_history(spark, data_dir)
    root = new_work_folder(spark, "history")
    return history_job.build_history(
        events, history, root, RUN.batch_id, RUN, tags=CONSENT_INGEST_SPEC.tags
    )


def consent_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change set into a copy of the history in one commit, and return the full table."""
    table = copy_history_table(spark, data_dir, new_work_folder(spark, "merge"))
    table.upsert(
        history_job.change_set(_route_prepared_batch(spark, data_dir), RUN),
        label=RUN.batch_id,
    )
    return table.read()


def consent_lines_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, history and merge steps on the raw lines, and return the full table."""
    root = new_work_folder(spark, "chain")
    table = copy_history_table(spark, data_dir, root)
    run_chain(read_raw_lines(spark, data_dir), table, root, RUN.batch_id, RUN)
    return get_versions_with_source_line(table)


def history_record_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history job's routing outcome for each record, and quarantine rejected records."""
    routed = materialize(
        _route_prepared_batch(spark, data_dir)
        .filter("is_record")
        .drop(EXPIRATION_TS, CURRENT_FLAG)
    )
    history_job.save_rejects(routed, new_work_folder(spark, "routing"), RUN.batch_id)
    return routed.select(
        RECORD_ID,
        PHONE_COLUMN,
        F.col(EFFECTIVE_TS).alias("event_ts"),
        "outcome",
        "current_version_id",
    )


def history_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the counts of new, updated, unchanged and rejected records per arrival batch."""
    root = new_work_folder(spark, "history-counts")
    history_job.upsert_batch_counts(_route_prepared_batch(spark, data_dir), root)
    return history_job.open_runs_table(spark, root).read().drop("output_tags")


def history_change_set_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change set using the strict rules, and quarantine rejected records."""
    routed = materialize(_route_prepared_batch(spark, data_dir, strict=True))
    history_job.save_rejects(routed, new_work_folder(spark, "strict"), RUN.batch_id)
    return history_job.change_set(routed, RUN).select(
        RECORD_ID, VERSION_ID, PHONE_COLUMN, *INTERVAL, *FLAG_COLUMNS
    )


def null_regressions_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known consent values that incoming records would overwrite with null."""
    return consent_reports.find_null_regressions(
        standardize(read_prepared_events(spark, data_dir)),
        read_stored_history(spark, data_dir),
    )


def history_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an initial history using only the prepared events."""
    table = history_job.open_history_table(
        spark, new_work_folder(spark, "initial-load")
    )
    versions = history_job.initial_load(
        table, _read_prepared_batch(spark, data_dir), RUN
    )
    return versions.select(
        PHONE_COLUMN, "version_no", RECORD_ID, *INTERVAL, "delete_ts", *FLAG_COLUMNS
    )


def history_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prepared batches sequentially on a copy of the history, and return the full table."""
    root = new_work_folder(spark, "replay")
    table = copy_history_table(spark, data_dir, root, by_month=False)
    history_job.replay_batches(
        table, read_prepared_events(spark, data_dir), root, RUN.run_time
    )
    return table.read().select(
        RECORD_ID,
        VERSION_ID,
        PHONE_COLUMN,
        *INTERVAL,
        "created_by",
        "update_by",
        *FLAG_COLUMNS,
    )


def history_splice_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events, including late arrivals, into a copy of the history by event time; return affected phones' rows."""
    table = copy_history_table(spark, data_dir, new_work_folder(spark, "splice"))
    backfilled = history_job.backfill_late_events(
        table, _read_prepared_batch(spark, data_dir), RUN
    )
    return backfilled.select(
        PHONE_COLUMN,
        EFFECTIVE_TS,
        RECORD_ID,
        VERSION_ID,
        EXPIRATION_TS,
        CURRENT_FLAG,
        *FLAG_COLUMNS,
    )


def user_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's state history from the generic events table, with end-exclusive intervals."""
    order_columns = ["ts", "event_id", "event_type"]
    events = (
        read_table(spark, data_dir, "events")
        .select("user_id", *order_columns)
        .dropna(subset=["user_id", "ts"])
    )
    versions = build_versions(
        events,
        ["user_id"],
        order_columns,
        ["event_type"],
        grain=None,
        gap=timedelta(0),
        distinct=True,
    )
    return versions.select("user_id", "version_no", "event_id", "event_type", *INTERVAL)


def history_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each phone's stored versions and report when each was superseded."""
    return consent_reports.build_version_report(read_stored_history(spark, data_dir))


def duplicate_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored rows with the same phone and effective timestamp, distinguishing duplicates from conflicts."""
    return consent_reports.find_duplicate_start_times(
        read_stored_history(spark, data_dir)
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history's gaps, overlaps, incorrect current flags and other integrity violations."""
    violations = intervals.find_faults(
        read_stored_history(spark, data_dir), [PHONE_COLUMN], TRACKED_COLUMNS
    )
    return write_table(violations, new_work_folder(spark, "history-faults"))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the history, and return the repair action for each affected row."""
    repairs = history_job.repair(
        copy_history_table(spark, data_dir, new_work_folder(spark, "repair"))
    )
    is_update = F.col("repair_action") == "update"
    new_values = [
        F.when(is_update, F.col(name)).alias(f"new_{name}")
        for name in (EXPIRATION_TS, CURRENT_FLAG)
    ]
    return repairs.select(VERSION_ID, PHONE_COLUMN, "repair_action", *new_values)


def purge_deleted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted phones from copies of the raw, prepared and history tables, and return the purge report."""
    root = new_work_folder(spark, "purge")

    def copy_table(name: str) -> str:
        df = read_table(spark, data_dir, name)
        write_batches(df, f"{root}/{name}", df.select("batch_id"))
        return f"{root}/{name}"

    copies = run_concurrently(
        spark,
        lambda: copy_table("consent_lines"),
        lambda: copy_table("consent_prepared"),
        lambda: copy_history_table(spark, data_dir, root),
    )
    return purge.purge_deleted(purge.ConsentStores(*copies), root, RUN.run_id)


def consent_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's consent as of the end of 2024, and whether it has changed since."""
    return consent_reports.get_consent_as_of(
        read_stored_history(spark, data_dir), YEAR_END
    )


def contact_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the allow and suppression lists for each purpose and channel."""
    permissions = consent_reports.compute_contact_permissions(
        read_stored_history(spark, data_dir)
    )
    return write_table(
        permissions, new_work_folder(spark, "permissions"), "purpose", "channel"
    )


def contact_consent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every call and text against the consent in effect at the time of the attempt."""
    messages = read_for_parsing(spark, data_dir, "topic_messages")
    schemas = read_table(spark, data_dir, "feed_schemas")
    attempts = materialize(parse_attempts(messages, schemas).distinct())
    return consent_reports.check_contact_attempts(
        attempts, read_stored_history(spark, data_dir)
    )


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked columns that changed in each version, with their old and new values."""
    return intervals.column_changes(
        read_stored_history(spark, data_dir), [PHONE_COLUMN], TRACKED_COLUMNS
    )


def daily_consent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consenting audience, opt-ins and opt-outs for each day of the history."""
    return consent_reports.count_daily_audience(read_stored_history(spark, data_dir))


def linked_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked phones so that an opt-out can be considered for the whole group."""
    return consent_reports.group_linked_phones(read_stored_history(spark, data_dir))
