"""Queries over raw consent lines and prepared events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.operators.shape import add_calendar_columns, add_row_numbers
from lakeweir.operators.validate import drop_flagged
from lakeweir.operators.versions import EFFECTIVE_TS
from lakeweir.plans import ingest, prepared
from lakeweir.plans.consent_model import INGESTED_SCHEMA, PREPARED_SCHEMA
from lakeweir.queries.tables import read_for_parsing, read_table
from lakeweir.session import materialize, new_work_folder
from lakeweir.sources.files import scan_batches, list_stored_batch_ids
from lakeweir.sources.sinks import write_batches, write_rejects


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw consent lines."""
    return read_for_parsing(spark, data_dir, "consent_lines")


def read_prepared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened events staged for the history job."""
    return read_table(spark, data_dir, "consent_prepared")


def consent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on every landed batch and return the prepared events."""
    root = new_work_folder(spark, "ingest")
    ingest.ingest(read_raw_lines(spark, data_dir), root)
    return scan_batches(spark, ingest.get_prepared_folder(root), INGESTED_SCHEMA)


def consent_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return each with the first validation rule it fails."""
    root = new_work_folder(spark, "quarantine")
    ingest.write_quarantine(
        ingest.label_lines(
            read_raw_lines(spark, data_dir), ingest.CONSENT_INGEST_SPEC, ["line_text"]
        ),
        root,
    )
    return ingest.read_quarantine(spark, root).drop("source_file", "line_no")


def consent_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's field-level schema violations so they can be fixed at the source."""
    return ingest.schema_violations(read_raw_lines(spark, data_dir))


def consent_time_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamp strings that pass validation but parse to null."""
    return ingest.find_unparseable_timestamps(read_raw_lines(spark, data_dir))


def ingest_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each batch by outcome: accepted, or rejected with a given reason."""
    return ingest.label_lines(
        read_raw_lines(spark, data_dir), ingest.CONSENT_INGEST_SPEC, []
    ).summary()


def number_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive record numbers across the files of each batch, for use in error reports."""
    lines = read_table(spark, data_dir, "consent_lines").drop("line_text")
    return add_row_numbers(
        lines, ["source_file", "line_no", "line_id"], "record_no", within=["batch_id"]
    )


def consent_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each observed field path and JSON type: when it was first seen and whether the schema declares it."""
    return ingest.profile_field_types(read_raw_lines(spark, data_dir))


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five rejected lines per batch and reason for manual review."""
    labelled_lines = ingest.label_lines(
        read_raw_lines(spark, data_dir), ingest.CONSENT_INGEST_SPEC, ["line_text"]
    )
    return ingest.sample_rejects(materialize(labelled_lines.rejected()))


def dedupe_consent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consent statements across batches, keeping the latest and quarantining the duplicates."""
    events = read_for_parsing(spark, data_dir, "consent_prepared")
    latest_statements = materialize(prepared.get_latest_statements(events))
    duplicates = drop_flagged(
        read_prepared_events(spark, data_dir), latest_statements, ["record_id"]
    )
    rejects = duplicates.withColumn("reject_reason", F.lit("duplicate_statement"))
    write_rejects(
        rejects, new_work_folder(spark, "statement-copies"), events.select("batch_id")
    )
    return latest_statements


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate event IDs as redeliveries (same payload) or conflicts (different payloads)."""
    return prepared.find_duplicate_ids(
        read_for_parsing(spark, data_dir, "consent_prepared")
    )


def batch_folder_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events to dated batch folders, reprocess the latest batch in place, and return all batches."""
    root = new_work_folder(spark, "batch-folders")
    events = read_prepared_events(spark, data_dir)
    write_batches(events, root, events.select("batch_id"), overwrite=False)
    if batch_ids := list_stored_batch_ids(spark, root):
        prepared.drop_unusable_from_batch(spark, root, batch_ids[-1])
    return scan_batches(spark, root, PREPARED_SCHEMA)


def standardize_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prepared events to the warehouse's column names, types and flags, and add calendar columns."""
    events = read_for_parsing(spark, data_dir, "consent_prepared").drop("batch_id")
    return add_calendar_columns(prepared.standardize(events), EFFECTIVE_TS)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ID and timestamp cast failures per source and column, with an example value for each."""
    return prepared.count_cast_failures(
        read_for_parsing(spark, data_dir, "consent_prepared")
    )


def approx_distinct_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct phone number count per batch and source, with subtotals."""
    return prepared.estimate_distinct_phones(read_prepared_events(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the event arrival lag per source."""
    return prepared.estimate_arrival_lags(read_prepared_events(spark, data_dir))


def approx_hot_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that account for more than 0.1% of all events, usually placeholder numbers."""
    return prepared.find_heavy_hitter_phones(read_prepared_events(spark, data_dir))
