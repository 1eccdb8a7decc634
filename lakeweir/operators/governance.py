"""Extracting governance data from text: masking clauses, tag lists, tickets and lineage manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.functions.json_values import (
    is_empty_value,
    is_object,
    get_at_path,
    parse_strict,
    string_value,
)
from lakeweir.functions.tags import tag_map
from lakeweir.functions.text import extract_after_label, trim_whitespace, decode_utf8
from lakeweir.operators.catalog import COLUMN_KEY, flag_known_columns
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.operators.shape import evaluate_once
from lakeweir.operators.skew import join_lookup
from lakeweir.session import materialize

MASKING_CLAUSE = "WITH MASKING POLICY"
SENSITIVITY_TAG = "Sensitivity"
SENSITIVE = "SENSITIVE"
NON_SENSITIVE = "NON_SENSITIVE"

# Policy name substrings and their sensitivity labels, checked in order. The first match takes precedence.
SENSITIVITY_MARKERS = (("_NPII_", NON_SENSITIVE), ("_SPII_", SENSITIVE))

# Matches a CREATE TABLE statement and captures the dot-separated table name, if present.
_CREATE_TABLE_PATTERN = (
    r"(?i)create (?:or replace )?table ((?:\w++(?:\.\w++)*+)?)".replace(
        " ", r"[ \t\r\n]++"
    )
)


def extract_created_table(script: Column) -> Column:
    """Return the schema and name of the first table that a DDL script creates, or null if either is missing."""
    parts = F.split(F.regexp_extract(script, _CREATE_TABLE_PATTERN, 1), r"\.")
    return F.when(F.size(parts) >= 2, F.slice(parts, -2, 2))


def extract_masking_policies(lines: DataFrame) -> DataFrame:
    """Return the DDL lines that have a masking clause, with their ``column_token`` and ``policy_text``."""
    line = F.col("line_text")
    parts = F.split(line, MASKING_CLAUSE, 2)
    policy_columns = {
        "column_token": F.regexp_substr(parts[0], F.lit(r"[^ \t\r\n]+")),
        "policy_text": trim_whitespace(F.substring_index(parts[1], "COMMENT", 1)),
    }
    return (
        lines.filter(line.contains(MASKING_CLAUSE))
        .withColumns(policy_columns)
        .drop("line_text")
    )


def classify_sensitivity(
    policies: DataFrame, markers: Sequence[tuple[str, str]] = SENSITIVITY_MARKERS
) -> DataFrame:
    """Add a ``sensitivity`` label derived from ``policy_text``, or null if no marker matches."""
    cases = [
        (label, F.col("policy_text").contains(marker)) for marker, label in markers
    ]
    return policies.withColumn("sensitivity", case_when(cases))


def resolve_column_tags(classified: DataFrame) -> DataFrame:
    """Return one tag per table column, from its last classified line by file path and line number."""
    tags = classified.filter(
        "column_token IS NOT NULL AND sensitivity IS NOT NULL"
    ).withColumns(
        {"column_name": F.upper("column_token"), "tag_key": F.lit(SENSITIVITY_TAG)}
    )
    order_by = ["file_path", "line_no"]
    return keep_last_per_key(
        tags.select(*COLUMN_KEY, "tag_key", "sensitivity", *order_by),
        COLUMN_KEY,
        order_by,
    )


def parse_tags(df: DataFrame, tags_col: str) -> DataFrame:
    """Explode a column of ``key:value`` lists into one row per ``tag_key`` and ``tag_value``."""
    return df.select(
        "*", F.explode(tag_map(F.col(tags_col))).alias("tag_key", "tag_value")
    ).drop(tags_col)


def parse_tag_requests(tickets: DataFrame) -> DataFrame:
    """Parse the target table and requested ``tags`` from each ticket's description."""
    description = F.col("description")
    return tickets.select(
        "ticket_id",
        "ticket_number",
        "priority",
        F.col("sys_created_by").alias("requested_by"),
        "opened_at",
        extract_after_label(description, "Database:").alias("database_name"),
        extract_after_label(description, "Table:").alias("table_name"),
        tag_map(extract_after_label(description, "Tags:")).alias("tags"),
    )


def _extract_event_payload(event: Column) -> Column:
    """Unwrap a gateway event's ``body`` (an object or a JSON string). Direct calls have no envelope to unwrap."""
    body = get_at_path(event, "body")
    body_text = string_value(body)
    return (
        F.when(body.isNull(), event)
        .when(body_text.isNotNull(), parse_strict(body_text))
        .otherwise(body)
    )


def join_ticket_events(
    events: DataFrame, tickets: DataFrame, value_col: str = "message_value"
) -> DataFrame:
    """Parse each webhook event from JSON bytes and join it to ``tickets`` by ticket id.

    Every event gets a ``status_code``: 200, 400 if it has no ticket id, or 500 if it cannot be parsed or
    the ticket is unknown. Rejected events have an ``error`` and null ticket columns.
    """
    payload = F.col("_payload")
    ticket_id = get_at_path(F.col("_payload"), "ticket_id")
    parsed = evaluate_once(events, _event=parse_strict(decode_utf8(F.col(value_col))))
    parsed = evaluate_once(parsed, _payload=_extract_event_payload(F.col("_event")))
    payload_error = case_when(
        [
            ("unreadable_event", ~is_object(payload)),
            ("no_ticket_id", is_empty_value(ticket_id)),
        ]
    )
    requests = evaluate_once(
        parsed, _problem=payload_error, _wanted=string_value(ticket_id)
    ).drop("_event", "_payload")

    error = F.coalesce(
        "_problem", F.when(F.col("ticket_id").isNull(), "unknown_ticket")
    )
    status = (
        F.when(error.isNull(), 200).when(error == "no_ticket_id", 400).otherwise(500)
    )
    ticket_lookup = tickets.withColumn("_wanted", F.col("ticket_id")).dropna(
        subset="_wanted"
    )
    joined = join_lookup(
        materialize(requests), ticket_lookup, ["_wanted"], events.columns
    )
    return joined.withColumns({"status_code": status, "error": error}).drop(
        "_problem", "_wanted"
    )


def parse_manifests(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with the manifest's ``entries``, which is null if the manifest cannot be parsed.

    A manifest is a JSON array, at the top level or under the key ``_1``. Its entries are the objects that have a
    string ``transformed_column_name``; each keeps its original array index as ``entry_no``.
    """

    def parse_entry(item: Column, index: Column) -> Column:
        return F.struct(
            index.alias("entry_no"),
            string_value(get_at_path(item, "transformed_column_name")).alias(
                "column_name"
            ),
            string_value(get_at_path(item, "description")).alias("description"),
            string_value(get_at_path(item, "transformation_logic")).alias(
                "transformation_logic"
            ),
        )

    items = F.coalesce(
        *[
            F.try_variant_get("_document", path, "array<variant>")
            for path in ("$", "$._1")
        ]
    )
    entries = F.filter(
        F.transform(items, parse_entry), lambda entry: entry["column_name"].isNotNull()
    )
    parsed = evaluate_once(files, _document=parse_strict(F.col("file_text")))
    return evaluate_once(parsed, entries=entries).drop("_document", "file_text")


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Explode the result of ``parse_manifests`` into one row per entry."""
    return manifests.select("*", F.inline("entries")).drop("entries")


def build_lineage_table(manifests: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Return all manifest entries, with ``in_catalog`` indicating whether the column exists in its catalog table."""
    entry_fields = ["column_name", "description", "transformation_logic"]
    entries = explode_manifest_entries(manifests).select(
        "file_path", "entry_no", "schema_name", "table_name", *entry_fields
    )
    return flag_known_columns(entries, catalog_columns, "in_catalog")
