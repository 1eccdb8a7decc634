"""DuckDB reference SQL for the queries over raw lines and prepared events."""

from __future__ import annotations

from lakeweir.plans import consent_model as model
from lakeweir.queries.sql_parts import CALENDAR, FLAGS, WITH_CONSENT, as_bigint, as_time
from lakeweir.queries.tables import RUN

NUMBER_BATCH_RECORDS = """
SELECT line_id, batch_id, source_file, line_no,
       row_number() OVER (PARTITION BY batch_id ORDER BY source_file, line_no, line_id) AS record_no
FROM consent_lines
"""

STANDARDIZE_PREPARED = (
    f"{WITH_CONSENT} SELECT * EXCLUDE (batch_id), {CALENDAR} FROM records"
)

DEDUPE_CONSENT_STATEMENTS = f"""{WITH_CONSENT}
SELECT record_id, batch_id, phone_no, effective_ts, count(*) OVER same AS n_copies
FROM records
WINDOW same AS (PARTITION BY phone_no, effective_ts, {FLAGS}, {", ".join(model.CONSENT_TIME_COLUMNS)})
QUALIFY row_number() OVER (same ORDER BY update_ts DESC NULLS LAST, record_id DESC) = 1
"""

REPEATED_EVENT_IDS = f"""
SELECT id, count(*) AS n_records, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT json_array({", ".join(model.EVENT_COLUMNS)})) AS n_variants,
       min(record_id) AS first_record_id,
       CASE WHEN n_variants = 1 THEN 'redelivery' ELSE 'conflict' END AS repeat_kind
FROM consent_prepared WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

BATCH_FOLDER_RELOAD = f"""{WITH_CONSENT}
SELECT * FROM consent_prepared
WHERE batch_id < (SELECT max(batch_id) FROM consent_prepared) OR record_id IN (SELECT record_id FROM usable)
"""

CONSOLIDATED_BATCH = (
    f"SELECT * REPLACE ('{RUN.batch_id}' AS batch_id) FROM consent_prepared"
)

_CASTS = {
    name: as_bigint(name) for name in model.to_prepared_names(model.ID_COLUMNS)
} | {name: as_time(name) for name in model.to_prepared_names(model.TIME_COLUMNS)}

CAST_LOSS_REPORT = " UNION ALL ".join(f"""
    SELECT source, '{name}' AS column_name, count({name}) AS n_values,
           count({name}) FILTER ({cast_expr} IS NULL) AS n_lost, min({name}) FILTER ({cast_expr} IS NULL) AS example
    FROM consent_prepared GROUP BY source""" for name, cast_expr in _CASTS.items())
