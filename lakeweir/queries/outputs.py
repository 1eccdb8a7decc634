"""Queries that write and read back job side outputs: rejects, findings, dated folders and tag tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.operators.catalog import get_catalog_columns
from lakeweir.operators.verdicts import SOFT_POLICY
from lakeweir.plans import gate, history_job, loads, tagging
from lakeweir.plans.consent_model import PREPARED_SCHEMA
from lakeweir.queries.governance import (
    read_catalog_export,
    read_ddl_scripts,
    load_freshness,
)
from lakeweir.queries.history import read_stored_history
from lakeweir.queries.ingest import read_prepared_events
from lakeweir.queries.landing import LandingArea
from lakeweir.queries.tables import CHECK_TIME, RUN
from lakeweir.session import new_work_folder
from lakeweir.sources.files import scan_batch
from lakeweir.sources.sinks import export_dated, write_batch


def consolidated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all prepared events to a single batch folder for this run and read them back."""
    root = new_work_folder(spark, "consolidated")
    write_batch(read_prepared_events(spark, data_dir), root, RUN.batch_id)
    return scan_batch(spark, root, RUN.batch_id, PREPARED_SCHEMA)


def stored_history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by the history job and read them back."""
    root = new_work_folder(spark, "history-rejects")
    routed = history_job.route_prepared_records(
        read_prepared_events(spark, data_dir), read_stored_history(spark, data_dir)
    )
    history_job.save_rejects(routed, root, RUN.batch_id)
    return history_job.read_rejects(spark, root)


def _prepare_audit(spark: SparkSession, data_dir: str) -> tuple[gate.GateResult, str]:
    return LandingArea(spark, data_dir).judged(SOFT_POLICY), new_work_folder(
        spark, "audit"
    )


def stored_audit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by the report-only gate and read them back."""
    gate_result, root = _prepare_audit(spark, data_dir)
    gate.save_rejects(gate_result, root, RUN.run_id)
    return gate.read_rejects(spark, root).drop("run_id")


def stored_audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a finding for each check a file fails in the report-only gate and read the findings back."""
    gate_result, root = _prepare_audit(spark, data_dir)
    gate.save_findings(gate_result, root, RUN.run_id)
    return gate.read_findings(spark, root).drop("run_id")


def exported_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the freshness report to the business date's folder and read the exports back."""
    root = new_work_folder(spark, "freshness")
    report = load_freshness(spark, data_dir)
    export_dated(report, root, CHECK_TIME, loads.BUSINESS_ZONE)
    return loads.read_exports(spark, root, report.schema)


def stored_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tagging job and return the table of applied column tags."""
    root = new_work_folder(spark, "tagging")
    tagging.tag_columns(
        read_ddl_scripts(spark, data_dir),
        get_catalog_columns(*read_catalog_export(spark, data_dir)),
        root,
    )
    return tagging.open_column_tag_table(spark, root).read()
