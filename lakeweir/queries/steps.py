"""Individual job steps, run standalone over full tables to inspect intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.json_schema import iter_declared_fields
from lakeweir.functions.json_values import get_at_path, string_value
from lakeweir.operators import (
    contracts,
    dedupe,
    governance,
    history,
    metrics,
    shape,
    skew,
    validate,
    versions,
)
from lakeweir.operators.history import RECORD_ID, VERSION_ID
from lakeweir.operators.intervals import only_versions, version_timeline
from lakeweir.operators.records import join_layouts
from lakeweir.operators.timeline import Timeline
from lakeweir.operators.versions import EFFECTIVE_TS
from lakeweir.plans import consent_model as model
from lakeweir.plans import ingest
from lakeweir.plans.consent_model import (
    CONSENT_FLAG_COLUMNS,
    FLAG_COLUMNS,
    PHONE_COLUMN,
)
from lakeweir.plans.consent_reports import get_current_consent
from lakeweir.plans.prepared import standardize
from lakeweir.queries.governance import read_webhook_events
from lakeweir.queries.history import read_stored_history
from lakeweir.queries.ingest import read_prepared_events, read_raw_lines
from lakeweir.queries.landing import LandingArea
from lakeweir.queries.tables import RUN, read_table

_RECORD = (RECORD_ID, PHONE_COLUMN, EFFECTIVE_TS)
_VERSION = (VERSION_ID, PHONE_COLUMN, EFFECTIVE_TS)


def _find_lines_failing_rule(
    spark: SparkSession, data_dir: str, rule: validate.Rule
) -> DataFrame:
    rules = [validate.require_object(F.col("document")), rule]
    routed_df = validate.route_records(
        ingest.parse_lines(read_raw_lines(spark, data_dir)), rules
    )
    return routed_df.filter(F.col("reject_reason") == rule.reason).select(
        "line_id", "source_file", "line_no"
    )


def lines_with_empty_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where a required field is missing or empty."""
    return _find_lines_failing_rule(
        spark,
        data_dir,
        validate.require_fields(F.col("document"), model.REQUIRED_FIELDS),
    )


def lines_with_zero_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose event ID is the all-zero UUID, regardless of other validation failures."""
    event_id = string_value(get_at_path(F.col("document"), "id"))
    return _find_lines_failing_rule(
        spark,
        data_dir,
        validate.reject_sentinels(event_id, [model.ZERO_UUID], "zero_id"),
    )


def lines_failing_strict_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that fail schema validation with date-time format checks enabled."""
    rule = validate.validate_json(
        F.col("document"), model.EVENT_SCHEMA, check_formats=True
    )
    return _find_lines_failing_rule(spark, data_dir, rule)


def screened_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with the first validation rule it fails, if any, before deduplication."""
    validated_df = ingest.validate_lines(
        read_raw_lines(spark, data_dir), ingest.CONSENT_INGEST_SPEC
    )
    return validated_df.select("line_id", "batch_id", "source_file", "reject_reason")


def file_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each consent file's reject rate exceeds 20%."""
    return metrics.check_reject_rate(
        screened_lines(spark, data_dir), ["batch_id", "source_file"]
    )


def batches_with_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each consent batch has at least one valid event."""
    return metrics.check_any_valid(screened_lines(spark, data_dir), ["batch_id"])


def _parse_nested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = ingest.validate_lines(
        read_raw_lines(spark, data_dir), ingest.CONSENT_INGEST_SPEC
    ).filter(F.isnull("reject_reason"))
    return ingest.parse_typed_events(valid_df, ingest.CONSENT_INGEST_SPEC).select(
        "line_id", *model.EVENT_SCHEMA["properties"]
    )


def nested_consent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the twelve nested consent fields of each valid event into top-level columns."""
    paths = [
        field.path
        for field in iter_declared_fields(model.EVENT_SCHEMA)
        if field.is_leaf and len(field.path) > 1
    ]
    return shape.normalize_column_names(
        shape.flatten_paths(
            _parse_nested_events(spark, data_dir), [["line_id"], *paths]
        ),
        "lower",
    )


def flat_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid events, including duplicates, without normalizing the source field names."""
    return shape.flatten_structs(_parse_nested_events(spark, data_dir), "_")


def upper_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the load audit's column names to match the warehouse convention."""
    return shape.normalize_column_names(read_table(spark, data_dir, "load_audit"))


def renamed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the prepared event columns to their warehouse names, leaving values unchanged."""
    return shape.rename_columns(
        read_prepared_events(spark, data_dir), model.HISTORY_COLUMN_MAP
    )


def event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three ID columns of the prepared events to integers."""
    id_columns = model.to_prepared_names(model.ID_COLUMNS)
    return shape.cast_integers(
        read_prepared_events(spark, data_dir).select(RECORD_ID, *id_columns), id_columns
    )


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the eleven time columns of the prepared events to timestamps."""
    time_columns = model.to_prepared_names(model.TIME_COLUMNS)
    return shape.cast_timestamps(
        read_prepared_events(spark, data_dir).select(RECORD_ID, *time_columns),
        time_columns,
    )


def event_effective_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each prepared event's effective timestamp from its update time, falling back to its creation time."""
    candidate_columns = ingest.CONSENT_INGEST_SPEC.event_times
    return shape.effective_time(
        event_times(spark, data_dir).select(RECORD_ID, *candidate_columns),
        candidate_columns,
        EFFECTIVE_TS,
    )


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the seven flag columns of the prepared events as Y, N or null."""
    flag_columns = model.to_prepared_names(FLAG_COLUMNS)
    return shape.encode_flags(
        read_prepared_events(spark, data_dir).select(RECORD_ID, *flag_columns),
        flag_columns,
    )


def _read_standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(read_prepared_events(spark, data_dir))


def events_as_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the prepared events to the history table schema, leaving its metadata columns null."""
    return shape.conform_to_schema(
        _read_standardized_records(spark, data_dir), model.TABLE_SCHEMA
    )


def event_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each event's effective and update timestamps to seconds, matching the history table."""
    time_columns = [EFFECTIVE_TS, "update_ts"]
    return shape.truncate_timestamps(
        _read_standardized_records(spark, data_dir).select(RECORD_ID, *time_columns),
        time_columns,
        "second",
    )


def event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's year and month partition in the history table."""
    return shape.add_calendar_columns(
        _read_standardized_records(spark, data_dir).select(RECORD_ID, EFFECTIVE_TS),
        EFFECTIVE_TS,
    )


def restamped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit columns that each stored row would have if this run updated it."""
    return shape.add_audit_columns(
        read_stored_history(spark, data_dir).select(
            VERSION_ID, "created_by", "record_created_ts"
        ),
        RUN,
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all string columns of the prepared events and strip invisible characters."""
    return shape.clean_strings(read_prepared_events(spark, data_dir))


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def tickets_lacking_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets with a null or a placeholder in any column."""
    return validate.find_missing_rows(_read_tickets(spark, data_dir))


def tickets_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a null in any column, filling null strings with empty strings."""
    return validate.find_null_rows(_read_tickets(spark, data_dir))


def complete_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tickets flagged as having missing values."""
    return validate.drop_flagged(
        _read_tickets(spark, data_dir),
        tickets_lacking_values(spark, data_dir),
        ["ticket_id"],
    )


def blank_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file listing rows with a null or empty value in any column."""
    return validate.find_blank_rows(read_table(spark, data_dir, "landed_files"))


def classified_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file listing row by its type of missing value, if any: null, empty or placeholder."""
    return validate.classify_incomplete(read_table(spark, data_dir, "landed_files"))


def lines_ragged_for_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV lines, including headers, whose field count does not match their contract."""
    landing = LandingArea(spark, data_dir)
    csv_files_df = landing.contracted().filter(
        "file_format = 'csv' AND contract IS NOT NULL"
    )
    expected_counts_df = csv_files_df.selectExpr(
        "file_id", "first_line_no", "last_line_no", "size(contract) AS n_expected"
    )
    lines_df = join_layouts(landing.contents.lines, expected_counts_df)
    mismatched_df = validate.find_ragged_rows(
        lines_df, "line_text", F.col("n_expected")
    )
    return mismatched_df.select(
        "file_id", "line_no", "problem", "n_fields", "n_expected"
    )


def observed_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file's observed columns, taken from its header or from all its JSON records."""
    layouts_df = LandingArea(spark, data_dir).observed()
    return layouts_df.select(
        "file_id", "file_format", F.explode("columns").alias("column_name")
    )


def files_without_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV and JSON files that contain no records."""
    return contracts.check_not_empty(LandingArea(spark, data_dir).described()).select(
        "file_id", "file_path", "size_bytes"
    )


def distinct_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the load audit across all columns."""
    return dedupe.get_distinct_rows(read_table(spark, data_dir, "load_audit"))


def repeated_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load audit rows dropped by deduplication, one per removed duplicate."""
    audit_df = read_table(spark, data_dir, "load_audit")
    return dedupe.find_removed_rows(
        audit_df, distinct_loads(spark, data_dir), keep_counts=True
    )


def latest_record_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each prepared record to the latest record with the same event ID."""
    records_df = _read_standardized_records(spark, data_dir).select(
        RECORD_ID, "id", EFFECTIVE_TS
    )
    return dedupe.dedupe_latest(
        records_df, ["id"], [EFFECTIVE_TS], RECORD_ID, "kept_record_id"
    )


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's current version with all its columns."""
    return history.get_current_versions(
        read_stored_history(spark, data_dir), [PHONE_COLUMN]
    )


def _read_batch_and_current_versions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    current_df = get_current_consent(read_stored_history(spark, data_dir))
    return _read_standardized_records(spark, data_dir).select(
        *_RECORD
    ), current_df.select(*_VERSION)


def touched_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions of phones that appear in the prepared events."""
    batch_df, current_df = _read_batch_and_current_versions(spark, data_dir)
    return history.filter_to_batch_keys(current_df, batch_df, [PHONE_COLUMN]).select(
        *_VERSION
    )


def newer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are newer than their phone's current version."""
    return history.get_newer_records(
        *_read_batch_and_current_versions(spark, data_dir), [PHONE_COLUMN]
    )


def backdated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that take effect at or before the start of their phone's current version."""
    return history.get_backdated_records(
        *_read_batch_and_current_versions(spark, data_dir), [PHONE_COLUMN]
    )


def events_of_new_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose phone has no current version."""
    return history.get_new_key_records(
        *_read_batch_and_current_versions(spark, data_dir), [PHONE_COLUMN]
    )


def events_with_touched_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the prepared events with the affected current versions to form the history job's full input."""
    return history.union_versions(
        _read_batch_and_current_versions(spark, data_dir)[0],
        touched_versions(spark, data_dir),
    )


def unplaceable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that cannot be appended to the stored history, each with its reject reason."""
    batch_df = _read_batch_and_current_versions(spark, data_dir)[0]
    return validate.union_rejects(
        {
            "no_key": batch_df.filter(F.isnull(PHONE_COLUMN)),
            "no_event_time": batch_df.filter(
                F.isnotnull(PHONE_COLUMN) & F.isnull(EFFECTIVE_TS)
            ),
            "backdated": backdated_events(spark, data_dir),
        }
    )


def _plan_event_timeline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Timeline]:
    records_df = _read_standardized_records(spark, data_dir)
    return records_df.filter(
        history.has_key_and_event_time([PHONE_COLUMN])
    ), Timeline.plan(records_df, [PHONE_COLUMN], [EFFECTIVE_TS, RECORD_ID])


def events_losing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each usable event for a null consent flag that was non-null in the phone's previous event."""
    flagged_df = versions.flag_null_regressions(
        *_plan_event_timeline(spark, data_dir), CONSENT_FLAG_COLUMNS, "previous"
    )
    return flagged_df.select(*_RECORD, "null_regression")


def first_event_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest usable event for each phone and distinct combination of tracked column values."""
    return versions.drop_unchanged(
        *_plan_event_timeline(spark, data_dir), model.TRACKED_COLUMNS, "global"
    ).select(*_RECORD)


def numbered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign version numbers to each phone's usable events in event-time order."""
    return versions.number_versions(*_plan_event_timeline(spark, data_dir)).select(
        *_RECORD, "version_no"
    )


def _plan_version_timeline(
    spark: SparkSession, data_dir: str, *more: str
) -> tuple[DataFrame, Timeline]:
    versions_df = only_versions(read_stored_history(spark, data_dir)).select(
        *_VERSION, *more
    )
    return versions_df, version_timeline(versions_df, [PHONE_COLUMN])


def recomputed_current_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute which version of each phone is current, ignoring the stored flag."""
    return versions.mark_current(*_plan_version_timeline(spark, data_dir))


def recomputed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each version's expiration timestamp, ignoring the stored value."""
    return versions.close_intervals(*_plan_version_timeline(spark, data_dir))


def recomputed_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored version's update timestamp from the next version's creation time."""
    created_ts_column = "record_created_ts"
    return versions.add_update_time(
        *_plan_version_timeline(spark, data_dir, created_ts_column),
        created_ts_column,
        "record_update_ts",
    )


def versions_with_latest_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the phone's latest effective timestamp to each stored row."""
    return skew.add_group_max(
        read_stored_history(spark, data_dir).select(*_VERSION),
        [PHONE_COLUMN],
        EFFECTIVE_TS,
        "latest_start",
    )


def ticket_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ticket's requested tags, even if it has no webhook event. A ticket without tags has a null key."""
    requests_df = governance.parse_tag_requests(_read_tickets(spark, data_dir))
    tags = F.explode_outer("tags").alias("tag_key", "tag_value")
    return requests_df.select("ticket_id", "database_name", "table_name", tags)


def webhook_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each webhook event to its ticket, or report why it was rejected."""
    tickets_df = _read_tickets(spark, data_dir).select("ticket_id")
    return governance.join_ticket_events(
        read_webhook_events(spark, data_dir), tickets_df
    ).drop("message_value")
