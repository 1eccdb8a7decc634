"""Queries for the data catalog, tags, lineage and table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.operators import catalog
from lakeweir.operators.governance import extract_created_table
from lakeweir.operators.metrics import check_freshness
from lakeweir.plans import lineage, loads, tagging
from lakeweir.plans.consent_reports import get_current_consent
from lakeweir.queries.tables import CHECK_TIME, RUN, read_table
from lakeweir.session import new_work_folder
from lakeweir.sources.sinks import write_table


def read_catalog_export(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the catalog's assets and relations."""
    return read_table(spark, data_dir, "catalog_assets"), read_table(
        spark, data_dir, "catalog_relations"
    )


def read_ddl_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the DDL scripts."""
    return read_table(spark, data_dir, "governance_files").filter("file_kind = 'ddl'")


def read_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lineage manifests."""
    return read_table(spark, data_dir, "governance_files").filter(
        "file_kind = 'manifest'"
    )


def read_webhook_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticket system's webhook events."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        "topic = 'ticket-hooks'"
    )
    return messages.select("partition_no", "offset_no", "message_value")


def _read_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.get_catalog_tables(read_table(spark, data_dir, "catalog_assets"))


def _read_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.get_catalog_columns(*read_catalog_export(spark, data_dir))


def catalog_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered column contract for every catalog table."""
    return write_table(
        catalog.build_contract(*read_catalog_export(spark, data_dir)),
        new_work_folder(spark, "contracts"),
    )


def tag_columns_from_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tagging job, and return each masked column's tag and whether it was applied."""
    return tagging.tag_columns(
        read_ddl_scripts(spark, data_dir),
        _read_catalog_columns(spark, data_dir),
        new_work_folder(spark, "tagging"),
    )


def flat_ddl_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match scripts to the tables they create, update the tags, and return the changes in each table's latest script."""
    scripts = tagging.with_owner_table(
        read_ddl_scripts(spark, data_dir), extract_created_table(F.col("file_text"))
    )
    return tagging.track_tag_changes(
        scripts,
        _read_catalog_columns(spark, data_dir),
        new_work_folder(spark, "tagging"),
    )


def masking_policy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every masking clause, including those that produce no tag."""
    return tagging.extract_masking_policies(read_ddl_scripts(spark, data_dir))


def sensitivity_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one sensitivity per column name, and flag conflicts between tables."""
    return tagging.resolve_tags_by_column_name(
        tagging.resolve_column_tags(read_ddl_scripts(spark, data_dir))
    )


def propagate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lineage from every sensitive column to find untagged downstream columns."""
    tags = tagging.resolve_column_tags(read_ddl_scripts(spark, data_dir))
    return tagging.find_sensitive_downstream_columns(
        tags, *read_catalog_export(spark, data_dir)
    )


def ticket_webhook_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the webhook job, and return each event's status code and tagging request."""
    tickets = read_table(spark, data_dir, "tickets")
    root = new_work_folder(spark, "webhook")
    responses = tagging.process_webhooks(
        read_webhook_events(spark, data_dir), tickets, root, RUN.run_id
    )
    tags = F.transform(
        F.map_entries("tags"), lambda tag: F.concat_ws(":", tag["key"], tag["value"])
    )
    request_columns = [
        "ticket_id",
        "ticket_number",
        "priority",
        "requested_by",
        "database_name",
        "table_name",
    ]
    return responses.select(
        "partition_no",
        "offset_no",
        "status_code",
        *request_columns,
        F.sort_array(tags).alias("tags"),
    )


def effective_table_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the accepted tickets in order, and return each catalog table's current tags."""
    root = new_work_folder(spark, "table-tags")
    tickets = read_table(spark, data_dir, "tickets")
    tagging.apply_table_tags(
        read_webhook_events(spark, data_dir),
        tickets,
        _read_catalog_tables(spark, data_dir),
        root,
    )
    return tagging.open_table_tag_table(spark, root).read()


def lineage_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lineage manifests into one table, matched to the catalog's columns."""
    root = new_work_folder(spark, "lineage")
    return lineage.load_lineage(
        read_manifest_files(spark, data_dir),
        _read_catalog_columns(spark, data_dir),
        root,
    )


def lineage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derivations added, removed or modified between consecutive manifests."""
    return lineage.find_derivation_changes(read_manifest_files(spark, data_dir))


def governance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column-level tag and documentation coverage for each catalog table."""
    tags = tagging.resolve_column_tags(read_ddl_scripts(spark, data_dir))
    return lineage.compute_metadata_coverage(
        _read_catalog_tables(spark, data_dir),
        _read_catalog_columns(spark, data_dir),
        tags,
        read_manifest_files(spark, data_dir),
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each catalog table was loaded on the current business date."""
    audit = read_table(spark, data_dir, "load_audit")
    return check_freshness(
        audit, _read_catalog_tables(spark, data_dir), CHECK_TIME, loads.BUSINESS_ZONE
    )


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business date ranges in which a table was not loaded, for planning backfills."""
    return loads.find_load_gaps(read_table(spark, data_dir, "load_audit"))


def stale_table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every table downstream of a table that missed today's load."""
    return loads.find_stale_downstream_tables(
        load_freshness(spark, data_dir).filter("NOT is_fresh"),
        *read_catalog_export(spark, data_dir),
    )


def fresh_dated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current consent if the history was loaded today, and return the export."""
    root = new_work_folder(spark, "export")
    audit = read_table(spark, data_dir, "load_audit")
    current_consent = get_current_consent(
        read_table(spark, data_dir, "consent_history")
    )
    loads.export_if_fresh(
        current_consent, audit, ("refined", "CONSENT_HISTORY"), root, CHECK_TIME
    )
    return loads.read_exports(spark, root, current_consent.schema)
