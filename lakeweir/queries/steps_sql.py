"""DuckDB queries for the individual job steps that need no JSON or CSV parsing."""

from __future__ import annotations

from collections.abc import Callable

from lakeweir.plans import consent_model as model
from lakeweir.queries.sql_parts import (
    CALENDAR,
    WITH_CONSENT,
    as_bigint,
    as_flag,
    as_time,
)

_RECORD = "record_id, phone_no, effective_ts"
_VERSION = "version_id, phone_no, effective_ts"
_EVENT_ORDER = "WINDOW w AS (PARTITION BY phone_no ORDER BY effective_ts, record_id)"
_VERSION_ORDER = "WINDOW w AS (PARTITION BY phone_no ORDER BY effective_ts, version_id)"
_IS_LAST = (
    "CASE WHEN lead(version_id) OVER w IS NULL THEN 'Y' ELSE 'N' END AS current_yn"
)
_TICKET_COLUMNS = (
    "ticket_id ticket_number priority sys_created_by opened_at description"
)
_FILE_COLUMNS = (
    "file_id feed schema_version batch_id file_path size_bytes modified_at object_tags"
)
_INVISIBLE_CHARS_PATTERN = (
    r"[\x00-\x1F\x7F\x{200B}-\x{200F}\x{2028}\x{2029}\x{202F}\x{205F}\x{2060}\x{FEFF}]"
)


def _build_conversion_query(
    convert: Callable[[str], str], history_columns: tuple[str, ...]
) -> str:
    select_list = ", ".join(
        f"{convert(name)} AS {name}"
        for name in model.to_prepared_names(history_columns)
    )
    return f"SELECT record_id, {select_list} FROM consent_prepared"


def _any_null_or_in(columns: str, *texts: str) -> str:
    """Build a SQL predicate that is true if any of the space-separated ``columns`` is null or in ``texts``."""
    templates = ["{} IS NULL", *(f"{{}}::VARCHAR = '{text}'" for text in texts)]
    return (
        "("
        + " OR ".join(
            template.format(name) for name in columns.split() for template in templates
        )
        + ")"
    )


def _build_event_filter_query(condition: str) -> str:
    return f"""
    SELECT {_RECORD} FROM usable
    LEFT JOIN (SELECT phone_no, effective_ts AS current_start FROM current_versions) USING (phone_no)
    WHERE {condition}"""


EVENT_IDS = _build_conversion_query(as_bigint, model.ID_COLUMNS)
EVENT_TIMES = _build_conversion_query(as_time, model.TIME_COLUMNS)
EVENT_FLAGS = _build_conversion_query(as_flag, model.FLAG_COLUMNS)

EVENT_EFFECTIVE_TIMES = f"""
SELECT record_id, updatedat, createdat, coalesce(updatedat, createdat) AS effective_ts FROM ({EVENT_TIMES})
"""

RENAMED_EVENTS = f"""
SELECT record_id, batch_id, {", ".join(f"{old} AS {new}" for old, new in model.HISTORY_COLUMN_MAP.items())}
FROM consent_prepared
"""

UPPER_CASE_AUDIT = """
SELECT * FROM load_audit AS audit(LOAD_ID, SCHEMA_NAME, TABLE_NAME, LOAD_START_TIME, LOAD_END_TIME, ROWS_LOADED)
"""

EVENTS_AS_TABLE_ROWS = f"""{WITH_CONSENT}
SELECT NULL::BIGINT AS record_id, * FROM consent_history WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id) FROM records
"""

EVENT_SECONDS = f"""{WITH_CONSENT}
SELECT record_id, date_trunc('second', effective_ts) AS effective_ts, date_trunc('second', update_ts) AS update_ts
FROM records
"""

EVENT_PARTITIONS = (
    f"{WITH_CONSENT} SELECT record_id, effective_ts, {CALENDAR} FROM records"
)

RESTAMPED_HISTORY = """
SELECT version_id, created_by, record_created_ts, 'run-1' AS update_by,
       TIMESTAMPTZ '2025-03-14 07:00:00+00' AS record_update_ts
FROM consent_history
"""

_CLEAN_TEXTS = ", ".join(
    f"regexp_replace(trim({field.name}, ' '), '{_INVISIBLE_CHARS_PATTERN}', '', 'g') AS {field.name}"
    for field in model.PREPARED_SCHEMA
    if field.dataType.typeName() == "string"
)

CLEAN_EVENTS = f"SELECT * REPLACE ({_CLEAN_TEXTS}) FROM consent_prepared"

TICKETS_LACKING_VALUES = (
    f"SELECT * FROM tickets WHERE {_any_null_or_in(_TICKET_COLUMNS, '', ' ', 'None')}"
)
COMPLETE_TICKETS = f"SELECT * FROM tickets WHERE NOT {_any_null_or_in(_TICKET_COLUMNS, '', ' ', 'None')}"
BLANK_LISTING_ROWS = (
    f"SELECT * FROM landed_files WHERE {_any_null_or_in(_FILE_COLUMNS, '')}"
)

TICKETS_WITH_NULLS = f"""
SELECT * REPLACE (coalesce(priority, '') AS priority, coalesce(sys_created_by, '') AS sys_created_by,
                  coalesce(description, '') AS description)
FROM tickets WHERE {_any_null_or_in(_TICKET_COLUMNS)}
"""

CLASSIFIED_LISTING_ROWS = f"""
SELECT *, CASE WHEN {_any_null_or_in(_FILE_COLUMNS)} THEN 'null' WHEN {_any_null_or_in(_FILE_COLUMNS, "")} THEN 'empty'
               WHEN {_any_null_or_in(_FILE_COLUMNS, " ", "None")} THEN 'placeholder' END AS reject_class
FROM landed_files
"""

DISTINCT_LOADS = "SELECT DISTINCT * FROM load_audit"
REPEATED_LOAD_ROWS = f"SELECT * FROM load_audit EXCEPT ALL {DISTINCT_LOADS}"

LATEST_RECORD_PER_EVENT = f"""{WITH_CONSENT}
SELECT record_id, id, effective_ts,
       first_value(record_id) OVER (PARTITION BY id ORDER BY effective_ts DESC NULLS LAST, record_id DESC)
           AS kept_record_id
FROM records
"""

CURRENT_VERSIONS = f"{WITH_CONSENT} SELECT * EXCLUDE (state) FROM current_versions"

_TOUCHED = f"SELECT {_VERSION} FROM current_versions WHERE phone_no IN (SELECT phone_no FROM records)"

TOUCHED_VERSIONS = f"{WITH_CONSENT} {_TOUCHED}"
NEWER_EVENTS = WITH_CONSENT + _build_event_filter_query("start_ts > current_start")
BACKDATED_EVENTS = WITH_CONSENT + _build_event_filter_query("start_ts <= current_start")
EVENTS_OF_NEW_PHONES = WITH_CONSENT + _build_event_filter_query("current_start IS NULL")

EVENTS_WITH_TOUCHED_VERSIONS = f"""{WITH_CONSENT}
SELECT {_RECORD}, true AS is_record FROM records UNION ALL BY NAME SELECT *, false AS is_record FROM ({_TOUCHED})
"""

UNPLACEABLE_EVENTS = f"""{WITH_CONSENT}
SELECT {_RECORD}, CASE WHEN phone_no IS NULL THEN 'no_key' ELSE 'no_event_time' END AS reject_reason
FROM records ANTI JOIN usable USING (record_id)
UNION ALL
SELECT *, 'backdated' FROM ({_build_event_filter_query("start_ts <= current_start")})
"""

EVENTS_LOSING_FLAGS = f"""{WITH_CONSENT}
SELECT {_RECORD},
       {" OR ".join(f"({flag} IS NULL AND lag({flag}) OVER w IS NOT NULL)" for flag in model.CONSENT_FLAG_COLUMNS)}
           AS null_regression
FROM usable {_EVENT_ORDER}
"""

FIRST_EVENT_PER_STATE = f"""{WITH_CONSENT}
SELECT {_RECORD} FROM usable
QUALIFY row_number() OVER (PARTITION BY phone_no, state ORDER BY effective_ts, record_id) = 1
"""

NUMBERED_EVENTS = f"{WITH_CONSENT} SELECT {_RECORD}, row_number() OVER w AS version_no FROM usable {_EVENT_ORDER}"

RECOMPUTED_CURRENT_FLAGS = (
    f"{WITH_CONSENT} SELECT {_VERSION}, {_IS_LAST} FROM versions {_VERSION_ORDER}"
)

RECOMPUTED_INTERVALS = f"""{WITH_CONSENT}
SELECT {_VERSION}, lead(effective_ts) OVER w - INTERVAL 1 MILLISECOND AS expiration_ts, {_IS_LAST}
FROM versions {_VERSION_ORDER}
"""

RECOMPUTED_UPDATE_TIMES = f"""{WITH_CONSENT}
SELECT {_VERSION}, record_created_ts, coalesce(lead(record_created_ts) OVER w, record_created_ts) AS record_update_ts
FROM versions {_VERSION_ORDER}
"""

VERSIONS_WITH_LATEST_START = f"""
SELECT {_VERSION}, max(effective_ts) OVER (PARTITION BY phone_no) AS latest_start FROM consent_history
"""
