"""DuckDB queries for the final results of the streaming jobs that need no decoding."""

from __future__ import annotations

from lakeweir.plans.consent_model import FLAG_COLUMNS
from lakeweir.queries.sql_parts import WITH_CONSENT

TOPIC_PUBLISH = f"""{WITH_CONSENT}
SELECT feed AS topic, phone_no AS key_text, registry_no,
       json_object('phone_no', phone_no, 'promo_consent_yn', promo_consent_yn,
                   'servicing_consent_yn', servicing_consent_yn, 'national_dnc_yn', national_dnc_yn,
                   'effective_ts', strftime(effective_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'))::VARCHAR AS payload
FROM (SELECT *, 'consent-current' AS feed, 1 AS schema_version FROM current_versions)
JOIN feed_schemas USING (feed, schema_version)
"""

STREAM_TOPIC_LATEST = """
SELECT topic, partition_no, lower(hex(message_key)) AS key_hex, offset_no, message_ts,
       lower(hex(message_value)) AS value_hex
FROM topic_messages WHERE message_key IS NOT NULL
QUALIFY offset_no = max(offset_no) OVER (PARTITION BY topic, partition_no, message_key) AND message_value IS NOT NULL
"""

_LATEST_FLAGS = ", ".join(
    f"last({flag} ORDER BY effective_ts, record_id) FILTER ({flag} IS NOT NULL) AS {flag}"
    for flag in FLAG_COLUMNS
)

STREAM_CURRENT_CONSENT = f"""{WITH_CONSENT}
SELECT phone_no, last(record_id ORDER BY effective_ts, record_id) AS record_id, max(effective_ts) AS effective_ts,
       {_LATEST_FLAGS}
FROM usable GROUP BY phone_no
"""
