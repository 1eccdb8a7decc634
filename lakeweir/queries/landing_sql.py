"""DuckDB reference SQL for the queries over the landing area's file listing."""

from __future__ import annotations

from lakeweir.queries.sql_parts import trim_whitespace

LIST_NEW_FILES = """
SELECT file_id, feed, batch_id, string_split(file_path, '/')[-1] AS file_name,
       CASE WHEN file_path ILIKE '%.csv' THEN 'csv' WHEN file_path ILIKE '%.json' THEN 'json'
            ELSE 'unsupported' END AS file_format,
       size_bytes, modified_at, (SELECT count(*) FROM landed_lines l WHERE l.file_id = f.file_id) AS n_lines
FROM landed_files f
WHERE file_path NOT LIKE '%/' AND modified_at > TIMESTAMPTZ '2025-01-15 00:00:00+00'
"""

OBJECT_TAG_PAIRS = f"""
WITH lists AS (
    SELECT file_id, string_split(object_tags, ',') AS pieces FROM landed_files WHERE file_path NOT LIKE '%/'),
pieces AS (SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM lists)
SELECT file_id, {trim_whitespace("split_part(piece, ':', 1)")} AS tag_key,
       arg_max({trim_whitespace("substr(piece, instr(piece, ':') + 1)")}, place) AS tag_value
FROM pieces WHERE contains(piece, ':') GROUP BY ALL
"""
