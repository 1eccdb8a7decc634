"""DuckDB SQL for the catalog, DDL script and load audit queries."""

from __future__ import annotations

from lakeweir.queries.sql_parts import FLAGS, WITH_CONSENT, trim_whitespace

_CHECK_TIME = "TIMESTAMPTZ '2025-03-12 03:30:00+00'"
_LOAD_DATE = "(load_end_time AT TIME ZONE 'America/Chicago')::DATE"

CATALOG_CONTRACTS = """
WITH registered AS (
    SELECT community, schema_name, asset_name AS table_name, min(asset_id) AS target_id
    FROM catalog_assets WHERE asset_type = 'Table' GROUP BY ALL),
members AS (
    SELECT source_id, target_id, min(sort_order) AS sort_order
    FROM catalog_relations WHERE relation_type = 'column_of' GROUP BY ALL)
SELECT t.community, t.schema_name, t.table_name,
       (row_number() OVER (PARTITION BY target_id ORDER BY sort_order NULLS LAST, asset_id) - 1)::INT
           AS column_position,
       asset_id AS column_id, upper(asset_name) AS column_name,
       coalesce([a.attribute_value FOR a IN asset_attributes IF a.type_name = 'Technical Data Type'][-1],
                'Data type missing') AS data_type,
       CASE lower([a.attribute_value FOR a IN asset_attributes IF a.type_name = 'Is Nullable'][-1])
            WHEN 'true' THEN true WHEN 'false' THEN false END AS is_nullable
FROM registered t JOIN members USING (target_id) JOIN catalog_assets ON asset_id = source_id AND asset_type = 'Column'
"""

MASKING_POLICY_LINES = rf"""
WITH scripts AS (SELECT *, string_split(file_text, chr(10)) AS texts FROM governance_files WHERE file_kind = 'ddl'),
numbered AS (SELECT *, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no FROM scripts),
clauses AS (SELECT *, instr(line, 'WITH MASKING POLICY') AS place FROM numbered WHERE place > 0)
SELECT file_path, line_no, schema_name, table_name,
       nullif(regexp_extract(left(line, place - 1), '[^ \t\r\n]+'), '') AS column_token,
       {trim_whitespace("split_part(substr(line, place + length('WITH MASKING POLICY')), 'COMMENT', 1)")} AS policy_text,
       CASE WHEN contains(policy_text, '_NPII_') THEN 'NON_SENSITIVE'
            WHEN contains(policy_text, '_SPII_') THEN 'SENSITIVE' END AS sensitivity
FROM clauses
"""

TAG_COLUMNS_FROM_DDL = f"""
WITH tags AS (
    SELECT schema_name, table_name, upper(column_token) AS column_name, 'Sensitivity' AS tag_key, sensitivity,
           file_path, line_no
    FROM ({MASKING_POLICY_LINES}) WHERE column_token IS NOT NULL AND sensitivity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY schema_name, table_name, column_name ORDER BY file_path DESC, line_no DESC) = 1)
SELECT *, EXISTS (
    FROM catalog_relations
    JOIN catalog_assets c ON c.asset_id = source_id AND c.asset_type = 'Column'
    JOIN catalog_assets t ON t.asset_id = target_id AND t.asset_type = 'Table'
    WHERE relation_type = 'column_of' AND t.schema_name = tags.schema_name AND t.asset_name = tags.table_name
      AND upper(c.asset_name) = tags.column_name) AS applied
FROM tags
"""

STORED_COLUMN_TAGS = (
    f"SELECT * EXCLUDE (applied) FROM ({TAG_COLUMNS_FROM_DDL}) WHERE applied"
)

SENSITIVITY_BY_COLUMN_NAME = f"""
SELECT column_name, last(sensitivity ORDER BY file_path, line_no) AS last_sensitivity,
       count(*) FILTER (sensitivity = 'SENSITIVE') AS n_sensitive,
       count(*) FILTER (sensitivity = 'NON_SENSITIVE') AS n_non_sensitive,
       n_sensitive > 0 AND n_non_sensitive > 0 AS conflicting
FROM ({TAG_COLUMNS_FROM_DDL}) GROUP BY column_name
"""

LOAD_FRESHNESS = f"""
WITH expected AS (SELECT DISTINCT schema_name, asset_name AS table_name FROM catalog_assets WHERE asset_type = 'Table'),
loads AS (SELECT DISTINCT *, {_LOAD_DATE} AS load_date FROM load_audit WHERE load_end_time <= {_CHECK_TIME})
SELECT schema_name, table_name, count(*) FILTER (load_date = DATE '2025-03-11') AS n_loads_today,
       n_loads_today > 0 AS is_fresh, max(load_end_time) AS last_load_end,
       (DATE '2025-03-11' - max(load_date))::INT AS days_behind
FROM expected LEFT JOIN loads USING (schema_name, table_name) GROUP BY schema_name, table_name
"""

EXPORTED_FRESHNESS = f"SELECT '20250311' AS export_date, * FROM ({LOAD_FRESHNESS})"

LOAD_GAPS = f"""
WITH loaded AS (SELECT DISTINCT schema_name, table_name, {_LOAD_DATE} AS load_date FROM load_audit),
horizon AS (SELECT max(load_date) FROM loaded),
due AS (
    SELECT schema_name, table_name,
           unnest(generate_series(min(load_date), (FROM horizon), INTERVAL 1 DAY))::DATE AS load_date
    FROM loaded GROUP BY schema_name, table_name),
missed AS (
    SELECT *, load_date - row_number() OVER (PARTITION BY schema_name, table_name ORDER BY load_date)::INT AS stretch
    FROM (FROM due EXCEPT FROM loaded))
SELECT schema_name, table_name, min(load_date) AS gap_start, max(load_date) AS gap_end, count(*)::INT AS n_days,
       gap_end = (FROM horizon) AS still_open
FROM missed GROUP BY schema_name, table_name, stretch
"""

FRESH_DATED_EXPORT = f"""{WITH_CONSENT}
SELECT '20250311' AS export_date, phone_no, version_id, effective_ts, {FLAGS} FROM current_versions
WHERE EXISTS (FROM load_audit WHERE schema_name = 'refined' AND table_name = 'CONSENT_HISTORY'
              AND load_end_time <= {_CHECK_TIME} AND {_LOAD_DATE} = DATE '2025-03-11')
"""
