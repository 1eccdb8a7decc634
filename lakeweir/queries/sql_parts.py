"""Shared pieces of the DuckDB statements that restate some queries. Tests compare the queries with those."""

from __future__ import annotations

from lakeweir.plans import consent_model as model

_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def as_time(text: str) -> str:
    """Read a text expression as an instant, cut to microseconds."""
    cut = rf"regexp_replace({text}, '(\.\d{{6}})\d+', '\1')"
    is_time = (
        f"regexp_full_match({text}, '{_TIME_PATTERN}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_time} THEN try_cast({cut} AS TIMESTAMPTZ) END"


def as_bigint(text: str) -> str:
    """Read a text expression as a 64-bit integer."""
    return rf"CASE WHEN regexp_full_match({text}, '-?\d+') THEN try_cast({text} AS BIGINT) END"


def as_flag(indicator: str) -> str:
    """Encode a boolean expression as Y, N or null."""
    return f"CASE {indicator} WHEN true THEN 'Y' WHEN false THEN 'N' END"


def trim_whitespace(text: str) -> str:
    """Remove white space from both ends of a text expression."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def _to_history_value(prepared: str, name: str) -> str:
    if name == "effective_ts":
        return f"coalesce({as_time('updatedat')}, {as_time(prepared)})"
    if name in model.TIME_COLUMNS:
        return as_time(prepared)
    if name in model.ID_COLUMNS:
        return as_bigint(prepared)
    return as_flag(prepared) if name in model.FLAG_COLUMNS else prepared


_HISTORY_PROJECTION = ", ".join(
    f"{_to_history_value(old, new)} AS {new}"
    for old, new in model.HISTORY_COLUMN_MAP.items()
)

FLAGS = ", ".join(model.FLAG_COLUMNS)
STATE = f"json_array({', '.join(model.TRACKED_COLUMNS)})::VARCHAR"
CALENDAR = (
    "year(effective_ts AT TIME ZONE 'UTC')::INT AS year_effective_timestamp, "
    "month(effective_ts AT TIME ZONE 'UTC')::INT AS month_effective_timestamp"
)
INTERVAL_END = """
    lead(effective_ts) OVER (PARTITION BY phone_no ORDER BY effective_ts) - INTERVAL 1 MILLISECOND AS expiration_ts,
    CASE WHEN effective_ts = max(effective_ts) OVER (PARTITION BY phone_no) THEN 'Y' ELSE 'N' END AS current_yn"""

# Prepared records in history form, the usable ones, the stored versions and each phone's current version.
WITH_CONSENT = f"""
WITH records AS (SELECT record_id, batch_id, {_HISTORY_PROJECTION} FROM consent_prepared),
usable AS (
    SELECT *, date_trunc('second', effective_ts) AS start_ts, {STATE} AS state
    FROM records WHERE phone_no IS NOT NULL AND effective_ts IS NOT NULL),
versions AS (SELECT *, {STATE} AS state FROM consent_history WHERE effective_ts IS NOT NULL),
current_versions AS (
    SELECT * FROM versions WHERE current_yn = 'Y'
    QUALIFY row_number() OVER (PARTITION BY phone_no ORDER BY effective_ts DESC, version_id DESC) = 1)"""
