"""DuckDB reference SQL for the queries that build and read the consent history."""

from __future__ import annotations

from lakeweir.plans import consent_model as model
from lakeweir.queries.sql_parts import CALENDAR, FLAGS, INTERVAL_END, WITH_CONSENT

_EVENT_ORDER = "PARTITION BY phone_no ORDER BY effective_ts, record_id"
_VERSION_ORDER = "PARTITION BY phone_no ORDER BY effective_ts, version_id"
_IS_LATEST_IN_SECOND = "row_number() OVER (PARTITION BY phone_no, start_ts ORDER BY effective_ts DESC, record_id DESC) = 1"
_RUN_TIME = "TIMESTAMPTZ '2025-03-14 07:00:00+00'"

_HAS_NULL_REGRESSION = " OR ".join(
    f"({flag} IS NULL AND lag({flag}) OVER ({_EVENT_ORDER}) IS NOT NULL)"
    for flag in model.CONSENT_FLAG_COLUMNS
)

_WITH_ROUTING = f"""{WITH_CONSENT},
stating AS (SELECT * FROM usable QUALIFY NOT ({_HAS_NULL_REGRESSION})),
timely AS (
    SELECT * FROM stating s
    WHERE NOT EXISTS (FROM current_versions c WHERE c.phone_no = s.phone_no AND s.start_ts <= c.effective_ts)),
last_of_second AS (SELECT * FROM timely QUALIFY {_IS_LATEST_IN_SECOND}),
survivors AS (
    SELECT * FROM last_of_second s
    WHERE NOT EXISTS (FROM current_versions c WHERE c.phone_no = s.phone_no AND c.state = s.state)
    QUALIFY row_number() OVER (PARTITION BY phone_no, state ORDER BY effective_ts) = 1),
routed AS (
    SELECT r.*, c.version_id AS current_version_id, CASE
        WHEN r.phone_no IS NULL THEN 'no_key'
        WHEN r.effective_ts IS NULL THEN 'no_event_time'
        WHEN record_id NOT IN (SELECT record_id FROM stating) THEN 'null_regression'
        WHEN record_id NOT IN (SELECT record_id FROM timely) THEN 'backdated'
        WHEN record_id NOT IN (SELECT record_id FROM last_of_second) THEN 'same_instant'
        WHEN record_id NOT IN (SELECT record_id FROM survivors) THEN 'unchanged'
        WHEN c.version_id IS NOT NULL THEN 'update'
        ELSE 'new' END AS outcome
    FROM records r LEFT JOIN current_versions c ON c.phone_no = r.phone_no)"""

HISTORY_RECORD_ROUTING = f"""{_WITH_ROUTING}
SELECT record_id, phone_no, effective_ts AS event_ts, outcome, current_version_id FROM routed
"""

STORED_HISTORY_REJECTS = f"""{_WITH_ROUTING}
SELECT * EXCLUDE (batch_id, current_version_id, outcome), '20250314120000' AS batch_id, outcome AS reject_reason
FROM routed WHERE outcome NOT IN ('new', 'update', 'unchanged')
"""

HISTORY_CHANGE_COUNTS = f"""{_WITH_ROUTING}
SELECT 'consent_history' AS job_name, batch_id, count(*) AS n_records,
       count(*) FILTER (outcome = 'new') AS n_new,
       count(*) FILTER (outcome = 'update') AS n_update,
       count(*) FILTER (outcome = 'unchanged') AS n_unchanged,
       count(*) FILTER (outcome = 'backdated') AS n_backdated,
       n_records - n_new - n_update - n_unchanged - n_backdated AS n_other_rejects,
       count(DISTINCT phone_no) FILTER (outcome IN ('new', 'update')) AS n_phones_changed
FROM routed GROUP BY batch_id
"""

CONSENT_HISTORY_CHANGE_SET = f"""{_WITH_ROUTING},
changed AS (
    SELECT * REPLACE (start_ts AS effective_ts, date_trunc('second', update_ts) AS update_ts),
           'run-1' AS created_by, {_RUN_TIME} AS record_created_ts
    FROM survivors
    UNION ALL BY NAME
    SELECT * FROM current_versions WHERE phone_no IN (SELECT phone_no FROM usable))
SELECT record_id, version_id, {", ".join(model.HISTORY_COLUMNS)}, created_by, record_created_ts,
       'run-1' AS update_by, {_RUN_TIME} AS record_update_ts, {INTERVAL_END}, {CALENDAR}
FROM changed
"""

CONSENT_HISTORY_MERGE = f"""
WITH change_set AS ({CONSENT_HISTORY_CHANGE_SET})
SELECT * FROM change_set
UNION ALL BY NAME
SELECT * FROM consent_history ANTI JOIN change_set USING (version_id)
"""

_WITH_NULL_REGRESSIONS = f"""{WITH_CONSENT},
timely AS (
    SELECT * FROM usable s
    WHERE NOT EXISTS (FROM current_versions c WHERE c.phone_no = s.phone_no AND s.start_ts <= c.effective_ts)),
flag_values AS (
    FROM (SELECT record_id, phone_no, effective_ts, {FLAGS} FROM (FROM timely UNION ALL BY NAME FROM current_versions))
    UNPIVOT INCLUDE NULLS (flag FOR flag_name IN ({", ".join(model.CONSENT_FLAG_COLUMNS)}))),
losses AS (
    SELECT record_id, flag_name, phone_no, last_value(flag IGNORE NULLS) OVER so_far AS last_known_yn,
           nullif(last_value(CASE WHEN flag IS NOT NULL THEN coalesce(record_id::VARCHAR, '') END IGNORE NULLS)
                  OVER so_far, '')::BIGINT AS known_from_record_id
    FROM flag_values
    WINDOW so_far AS (PARTITION BY phone_no, flag_name ORDER BY effective_ts, record_id)
    QUALIFY flag IS NULL AND last_known_yn IS NOT NULL)"""

NULL_REGRESSIONS_LAST_KNOWN = f"{_WITH_NULL_REGRESSIONS} SELECT * FROM losses"

HISTORY_CHANGE_SET_STRICT = f"""{_WITH_NULL_REGRESSIONS},
last_of_second AS (SELECT * FROM timely ANTI JOIN losses USING (record_id) QUALIFY {_IS_LATEST_IN_SECOND}),
placed AS (
    SELECT * REPLACE (start_ts AS effective_ts) FROM last_of_second
    UNION ALL BY NAME
    SELECT * FROM current_versions WHERE phone_no IN (SELECT phone_no FROM usable)),
changed AS (SELECT * FROM placed QUALIFY state IS DISTINCT FROM lag(state) OVER ({_EVENT_ORDER}))
SELECT record_id, version_id, phone_no, effective_ts, {INTERVAL_END}, {FLAGS} FROM changed
"""

HISTORY_INITIAL_LOAD = f"""{WITH_CONSENT},
last_of_second AS (SELECT * FROM usable QUALIFY {_IS_LATEST_IN_SECOND}),
changed AS (SELECT * FROM last_of_second
    QUALIFY row_number() OVER ({_EVENT_ORDER}) = 1 OR state != lag(state) OVER ({_EVENT_ORDER})
         OR delete_ts IS DISTINCT FROM lag(delete_ts) OVER ({_EVENT_ORDER}))
SELECT phone_no, row_number() OVER ({_EVENT_ORDER}) AS version_no, record_id, effective_ts, {INTERVAL_END},
       delete_ts, {FLAGS}
FROM (SELECT * REPLACE (start_ts AS effective_ts) FROM changed)
"""

HISTORY_SPLICE_LATE = f"""{WITH_CONSENT},
timeline AS (
    SELECT * REPLACE (start_ts AS effective_ts), effective_ts AS event_ts FROM usable
    UNION ALL BY NAME
    SELECT * FROM versions WHERE phone_no IN (SELECT phone_no FROM usable)),
one_per_start AS (
    SELECT * FROM timeline QUALIFY row_number() OVER (
        PARTITION BY phone_no, effective_ts ORDER BY version_id DESC NULLS LAST, event_ts DESC, record_id DESC) = 1),
changed AS (
    SELECT * FROM one_per_start
    QUALIFY version_id IS NOT NULL OR state IS DISTINCT FROM lag(state) OVER ({_EVENT_ORDER}))
SELECT phone_no, effective_ts, record_id, version_id, {INTERVAL_END}, {FLAGS} FROM changed
"""

USER_STATE_HISTORY = """
WITH seen AS (
    SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
changed AS (
    SELECT * FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER w)
SELECT user_id, row_number() OVER w AS version_no, event_id, event_type, ts AS effective_ts,
       lead(ts) OVER w AS expiration_ts, CASE WHEN lead(ts) OVER w IS NULL THEN 'Y' ELSE 'N' END AS current_yn
FROM changed WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
"""

HISTORY_VERSION_NUMBERS = f"""
SELECT version_id, phone_no, row_number() OVER w AS version_no, count(*) OVER (PARTITION BY phone_no) AS n_versions,
       version_no = n_versions AS is_latest,
       coalesce(lead(record_created_ts) OVER w, record_created_ts) AS last_touched_ts
FROM consent_history WHERE effective_ts IS NOT NULL WINDOW w AS ({_VERSION_ORDER})
"""

DUPLICATE_VERSION_KEYS = f"""{WITH_CONSENT}
SELECT version_id, phone_no, effective_ts, count(*) OVER w AS n_rows, count(DISTINCT state) OVER w AS n_states,
       version_id = max(version_id) OVER w AS is_last
FROM versions WINDOW w AS (PARTITION BY phone_no, effective_ts) QUALIFY n_rows > 1
"""

HISTORY_INTEGRITY_AUDIT = f"""{WITH_CONSENT},
neighbours AS (
    SELECT *, lag(state) OVER w AS state_before, lead(effective_ts) OVER w - INTERVAL 1 MILLISECOND AS proper_end
    FROM versions WINDOW w AS ({_VERSION_ORDER})),
faults AS (
    SELECT version_id, unnest([
        CASE WHEN expiration_ts < effective_ts THEN 'inverted' END,
        CASE WHEN state = state_before THEN 'unchanged' END,
        CASE WHEN expiration_ts < proper_end THEN 'gap' WHEN expiration_ts > proper_end THEN 'overlap' END,
        CASE WHEN proper_end IS NOT NULL AND expiration_ts IS NULL THEN 'unclosed' END,
        CASE WHEN proper_end IS NOT NULL AND current_yn = 'Y' THEN 'stale_current' END,
        CASE WHEN proper_end IS NULL AND (current_yn != 'Y' OR expiration_ts IS NOT NULL) THEN 'not_current' END
    ]) AS fault, phone_no FROM neighbours)
SELECT * FROM faults WHERE fault IS NOT NULL
UNION ALL
SELECT version_id, 'no_start', phone_no FROM consent_history WHERE effective_ts IS NULL
"""

HISTORY_REPAIR = f"""{WITH_CONSENT},
one_per_start AS (
    SELECT * FROM versions QUALIFY version_id = max(version_id) OVER (PARTITION BY phone_no, effective_ts)),
survivors AS (SELECT * FROM one_per_start QUALIFY state IS DISTINCT FROM lag(state) OVER ({_VERSION_ORDER})),
sound AS (SELECT version_id, {INTERVAL_END} FROM survivors)
SELECT h.version_id, h.phone_no, CASE WHEN s.version_id IS NULL THEN 'delete' ELSE 'update' END AS repair_action,
       s.expiration_ts AS new_expiration_ts, s.current_yn AS new_current_yn
FROM consent_history h LEFT JOIN sound s ON s.version_id = h.version_id
WHERE s.current_yn IS DISTINCT FROM h.current_yn OR s.expiration_ts IS DISTINCT FROM h.expiration_ts
"""

CONSENT_SNAPSHOT_AS_OF = f"""{WITH_CONSENT},
begun AS (
    SELECT * FROM versions WHERE effective_ts <= TIMESTAMPTZ '2024-12-31 23:59:59+00'
    QUALIFY lead(version_id) OVER ({_VERSION_ORDER}) IS NULL)
SELECT phone_no, version_id, effective_ts, {FLAGS}, json_array({FLAGS})::VARCHAR != flags_now AS changed_since
FROM begun LEFT JOIN (SELECT phone_no, json_array({FLAGS})::VARCHAR AS flags_now FROM current_versions) USING (phone_no)
WHERE expiration_ts IS NULL OR expiration_ts >= TIMESTAMPTZ '2024-12-31 23:59:59+00'
"""

CONTACT_PERMISSIONS = WITH_CONSENT + " UNION ALL ".join(
    f"""
    SELECT phone_no, '{purpose}' AS purpose, '{channel}' AS channel, CASE
        WHEN delete_ts IS NOT NULL THEN 'deleted'
        WHEN purpose = 'promo' AND national_dnc_yn = 'Y' THEN 'do_not_call'
        WHEN 'N' IN ({purpose}_consent_yn, {purpose}_{channel}_consent_yn) THEN 'refused'
        WHEN {purpose}_consent_yn = 'Y' AND {purpose}_{channel}_consent_yn = 'Y' THEN 'allowed'
        ELSE 'unknown' END AS decision, version_id
    FROM current_versions""" for purpose in model.PURPOSES for channel in model.CHANNELS
)

HISTORY_COLUMN_CHANGES = f"""{WITH_CONSENT},
cells AS (
    FROM (SELECT version_id, phone_no, effective_ts, {", ".join(f"{name}::VARCHAR AS {name}" for name in model.TRACKED_COLUMNS)}
          FROM versions)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({", ".join(model.TRACKED_COLUMNS)})))
SELECT version_id, column_name, phone_no, effective_ts, lag(new_value) OVER w AS old_value, new_value
FROM cells WINDOW w AS (PARTITION BY phone_no, column_name ORDER BY effective_ts, version_id)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
"""

DAILY_CONSENT_COUNTS = f"""{WITH_CONSENT},
spans AS (
    SELECT *, effective_ts AT TIME ZONE 'UTC' AS begins, expiration_ts AT TIME ZONE 'UTC' AS expires,
           lead(effective_ts AT TIME ZONE 'UTC') OVER w AS next_begins, lag(promo_consent_yn) OVER w AS promo_before
    FROM versions WINDOW w AS ({_VERSION_ORDER})),
days AS (SELECT unnest(generate_series(min(begins)::DATE, max(begins)::DATE, INTERVAL 1 DAY)) AS midnight FROM spans)
SELECT midnight::DATE AS calendar_day, count(version_id) AS n_phones,
       count(*) FILTER (promo_consent_yn = 'Y') AS n_promo,
       count(*) FILTER (servicing_consent_yn = 'Y') AS n_servicing,
       count(*) FILTER (national_dnc_yn = 'Y') AS n_dnc,
       (SELECT count(*) FROM spans WHERE begins::DATE = midnight AND promo_before || promo_consent_yn = 'NY')
           AS n_opt_ins,
       (SELECT count(*) FROM spans WHERE begins::DATE = midnight AND promo_before || promo_consent_yn = 'YN')
           AS n_opt_outs
FROM days LEFT JOIN spans
  ON begins <= midnight AND coalesce(next_begins > midnight, true) AND coalesce(expires >= midnight, true)
GROUP BY midnight
"""
