"""Queries over landed files: quality gates, individual checks, profiling and downstream feed processing."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.operators import contracts, profiling, records
from lakeweir.operators.governance import parse_tags
from lakeweir.operators.verdicts import (
    HARD_POLICY,
    GatePolicy,
    batch_verdicts,
    build_empty_column_findings,
)
from lakeweir.plans import email_prefs, gate, inventory, loans, redrive
from lakeweir.queries.tables import RUN, read_for_parsing, read_table
from lakeweir.session import materialize, new_work_folder
from lakeweir.sources.files import filter_modified_since
from lakeweir.sources.sinks import write_findings, write_soft_rejects, write_table

# Cutoff times for the previous run's file listing and the initial load of the loan table.
LAST_LISTING = datetime(2025, 1, 15, tzinfo=UTC)
FIRST_LOAN_LOAD = datetime(2025, 2, 15, tzinfo=UTC)


class LandingArea:
    """The landing area's file listing, lines and schema contracts, optionally filtered to one feed.

    Set ``read_again`` if the JSON files are read for both column inference and record parsing.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feed: str | None = None,
        read_again: bool = False,
    ) -> None:
        listing = read_table(spark, data_dir, "landed_files").drop("object_tags")
        self.listing = (
            listing if feed is None else listing.filter(F.col("feed") == feed)
        )
        self.files = records.landed_files(self.listing)
        self.lines = read_for_parsing(spark, data_dir, "landed_lines")
        self.schemas = read_table(spark, data_dir, "feed_schemas")
        self._read_again = read_again

    @cached_property
    def contents(self) -> records.FileContents:
        """The landed files and their lines."""
        return records.FileContents(self.files, self.lines, self._read_again)

    def described(self) -> DataFrame:
        """Return the layout of each file, inferred from its first line only."""
        return records.describe_files(self.contents)

    def contracted(self) -> DataFrame:
        """Return the file layouts joined to their schema contracts."""
        return contracts.join_contracts(self.described(), self.schemas)

    def observed(self) -> DataFrame:
        """Return the file layouts, including the inferred columns of JSON files."""
        return records.observe_columns(self.contents)

    def records(self, *formats: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Return the parsed records, optionally limited to the given file formats and columns."""
        layouts = (
            self.described()
            if columns is None
            else records.select_layout_columns(self.described(), list(columns))
        )
        return records.parse_file_records(
            layouts, self.contents, formats or records.FORMATS
        )

    def judged(self, policy: GatePolicy = HARD_POLICY) -> gate.GateResult:
        """Evaluate the files against a quality gate policy."""
        return gate.evaluate_files(self.listing, self.lines, self.schemas, policy)


def landed_hard_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hard gate on all landed files, write findings, rejects and clean records, and return the verdicts."""
    landing = LandingArea(spark, data_dir)
    root = new_work_folder(spark, "gate")
    verdicts = gate.run_quality_gate(
        landing.listing, landing.lines, landing.schemas, root, RUN.run_id
    )
    return verdicts.select(
        "file_id",
        "feed",
        "batch_id",
        "verdict",
        "n_records",
        "n_rejected",
        "n_published",
    )


def landed_soft_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every landed file without publishing anything, and return the verdicts."""
    landing = LandingArea(spark, data_dir)
    root = new_work_folder(spark, "audit")
    verdicts = gate.run_quality_audit(
        landing.listing, landing.lines, landing.schemas, root, RUN.run_id
    )
    return verdicts.select(
        "file_id",
        "feed",
        "batch_id",
        "verdict",
        "n_records",
        "n_malformed",
        "n_incomplete",
    )


def gate_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all files in each feed and batch pass the hard gate, and list those that fail."""
    return batch_verdicts(LandingArea(spark, data_dir).judged().verdicts)


def redrive_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess files that fail the hard gate only on layout checks, and report on all failed files."""
    landing = LandingArea(spark, data_dir)
    return redrive.redrive(
        landing.judged(), landing.schemas, new_work_folder(spark, "gate"), RUN.run_id
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each landed file's actual size and fingerprint, and any earlier file it duplicates."""
    landing = LandingArea(spark, data_dir)
    return inventory.refresh_inventory(
        landing.files, landing.lines, new_work_folder(spark, "inventory")
    ).drop("modified_at")


def list_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files modified since the last run, for incremental processing."""
    landing = LandingArea(spark, data_dir)
    line_counts = (
        read_table(spark, data_dir, "landed_lines")
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"))
    )
    files = (
        filter_modified_since(landing.files, LAST_LISTING)
        .join(line_counts, "file_id", "left")
        .fillna(0, ["n_lines"])
    )
    file_name = F.substring_index("file_path", "/", -1).alias("file_name")
    return files.select(
        "file_id",
        "feed",
        "batch_id",
        file_name,
        "file_format",
        "size_bytes",
        "modified_at",
        "n_lines",
    )


def object_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed file's object tags into one row per key."""
    files = records.landed_files(read_table(spark, data_dir, "landed_files"))
    return parse_tags(files.select("file_id", "object_tags"), "object_tags")


def infer_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every JSON file."""
    return profiling.infer_json_types(LandingArea(spark, data_dir).records("json"))


def flatten_landed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all well-formed email preference records to typed columns, bypassing the quality gate."""
    parsed_records = LandingArea(spark, data_dir, email_prefs.FEED).records(
        "json", columns=email_prefs.FIELDS
    )
    return email_prefs.flatten(records.filter_well_formed(parsed_records))


def fill_absent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing fields so that each JSON record has every field found in its file."""
    landing = LandingArea(spark, data_dir, read_again=True)
    return records.fill_absent_fields(
        records.parse_file_records(landing.observed(), landing.contents, ["json"])
    )


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ragged, truncated and unparseable lines that a permissive reader would pad, trim or drop."""
    malformed = (
        LandingArea(spark, data_dir).records(columns=[]).filter(F.isnotnull("problem"))
    )
    return malformed.select(
        "file_id", "line_no", "problem", "n_fields", "n_expected", "line_text"
    )


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records with missing values, listing the affected columns."""
    landing = LandingArea(spark, data_dir, read_again=True)
    detail_columns = [
        "reject_class",
        "null_columns",
        "empty_columns",
        "placeholder_columns",
        "filled_values",
    ]
    parsed_records = records.parse_file_records(
        records.sort_layout_columns(landing.observed()), landing.contents
    )
    incomplete = materialize(
        profiling.find_incomplete_records(parsed_records).select(
            "batch_id", "file_id", "line_no", *detail_columns
        )
    )
    write_soft_rejects(
        incomplete,
        new_work_folder(spark, "incomplete"),
        landing.files.select("batch_id"),
        sparse=True,
    )
    return incomplete.drop("batch_id")


def clean_landed_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write all well-formed records, and return the values that changed."""
    cleaned = profiling.clean_records(LandingArea(spark, data_dir).records())
    raw_if_changed = F.when(
        F.col("values") != F.col("clean_values"), F.col("values")
    ).alias("values")
    output_df = cleaned.select(
        "file_id", "line_no", "columns", "clean_values", raw_if_changed
    )
    return profiling.find_cleaning_changes(
        write_table(output_df, new_work_folder(spark, "clean-records"))
    )


def distinct_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from each feed, within and across files."""
    landing = LandingArea(spark, data_dir)
    return profiling.deduplicate_records(
        records.parse_file_records(
            records.sort_layout_columns(landing.described()), landing.contents
        )
    )


def landed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each feed and suggest a contract definition for it."""
    landing = LandingArea(spark, data_dir, read_again=True)
    return profiling.profile_columns(
        records.parse_file_records(landing.observed(), landing.contents)
    )


def check_column_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV files whose column count differs from their contract."""
    return contracts.check_column_count(LandingArea(spark, data_dir).contracted())


def check_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, unexpected and duplicate columns in each file."""
    landing = LandingArea(spark, data_dir)
    return contracts.check_column_set(
        contracts.join_contracts(landing.observed(), landing.schemas)
    )


def check_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every position at which a CSV header differs from its contract."""
    return contracts.check_column_order(LandingArea(spark, data_dir).contracted())


def check_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file, the columns with values that do not match their declared type."""
    landing = LandingArea(spark, data_dir)
    return contracts.check_types(
        landing.contracted(), landing.contents, HARD_POLICY.placeholders
    )


def check_nullability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file, the non-nullable columns that contain nulls."""
    landing = LandingArea(spark, data_dir)
    return contracts.check_nullability(landing.contracted(), landing.contents)


def find_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the all-null columns in each file and write a hard reject for each affected file."""
    landing = LandingArea(spark, data_dir)
    empty_columns = materialize(contracts.find_empty_columns(landing.records()))
    files = landing.files.select(
        "file_id", "file_path", "feed", "batch_id", F.lit(RUN.run_id).alias("run_id")
    )
    findings = build_empty_column_findings(empty_columns).join(files, "file_id")
    write_findings(
        findings,
        new_work_folder(spark, "empty-columns"),
        files.select("feed", "run_id"),
    )
    return empty_columns


def header_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing each feed's CSV headers over time with its latest contract."""
    landing = LandingArea(spark, data_dir)
    return profiling.profile_headers(
        landing.described(), contracts.get_latest_contracts(landing.schemas)
    )


def _get_published_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return LandingArea(spark, data_dir, loans.FEED).judged().published()


def published_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key fields of the loan records that the hard gate publishes."""
    fields = [column.alias(name) for name, column in loans.get_loan_fields().items()]
    return _get_published_loans(spark, data_dir).select("file_id", "line_no", *fields)


def loan_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older published loan records into a table, upsert the rest, and return each loan's latest state."""
    loan_states = materialize(
        loans.extract_loan_states(_get_published_loans(spark, data_dir))
    )
    table = loans.open_latest_state_table(spark, new_work_folder(spark, "latest-loans"))
    is_initial_load = F.col("modified_at") < F.lit(FIRST_LOAN_LOAD)
    loans.upsert_latest(table, loan_states.filter(is_initial_load))
    loans.upsert_latest(table, loan_states.filter(~is_initial_load))
    return table.read().drop("modified_at")


def loan_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added loans, removed loans and status changes between month-end reports."""
    return loans.diff_loan_reports(
        LandingArea(spark, data_dir, loans.FEED).records("csv", columns=loans.FIELDS)
    )


def loan_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with conflicting records for the same report date."""
    return loans.find_key_conflicts(
        LandingArea(spark, data_dir, loans.FEED).records("csv")
    )


def loan_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loan counts and balances across landed, published and unpublished records."""
    gate_result = LandingArea(spark, data_dir, loans.FEED).judged()
    return loans.compute_control_totals(
        records.parse_file_records(gate_result.verdicts, gate_result.contents, ["csv"])
    )


def approx_loan_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each numeric loan column per report date."""
    landing = LandingArea(spark, data_dir, loans.FEED)
    return loans.summarize_distributions(
        landing.described(), landing.contents, landing.schemas
    )


def email_prefs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the hard gate to the email preference feed, then write and return its history per address."""
    published = LandingArea(spark, data_dir, email_prefs.FEED).judged().published()
    return write_table(
        email_prefs.build_preference_history(published),
        new_work_folder(spark, "email-history"),
    )
