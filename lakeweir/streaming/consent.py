"""Streaming consent jobs: history, latest flags per phone, reject rates and the outgoing topic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import pack_struct
from lakeweir.functions.instants import format_utc
from lakeweir.functions.json_values import get_at_path, string_value
from lakeweir.operators.history import RECORD_ID, has_key_and_event_time
from lakeweir.operators.metrics import check_reject_rate
from lakeweir.operators.versions import EFFECTIVE_TS
from lakeweir.plans import history_job, ingest
from lakeweir.plans.consent_model import FLAG_COLUMNS, INGESTED_SCHEMA, PHONE_COLUMN
from lakeweir.plans.consent_reports import get_current_consent
from lakeweir.plans.prepared import standardize
from lakeweir.sources.files import scan_batch, list_stored_batch_ids
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.streaming.codec import encode_json
from lakeweir.streaming.runner import upsert_stream_aggregates, run_micro_batches

CURRENT_TOPIC = "consent-current"


def build_current_consent_messages(
    history: DataFrame, schemas: DataFrame, schema_version: int = 1
) -> DataFrame:
    """Build one message per phone with its current consent, keyed by phone number."""
    consent_columns = [
        F.col(name)
        for name in (
            PHONE_COLUMN,
            "promo_consent_yn",
            "servicing_consent_yn",
            "national_dnc_yn",
        )
    ]
    payload = [*consent_columns, format_utc(F.col(EFFECTIVE_TS)).alias(EFFECTIVE_TS)]
    return encode_json(
        get_current_consent(history),
        schemas,
        CURRENT_TOPIC,
        schema_version,
        PHONE_COLUMN,
        payload,
    )


def keep_history(
    lines: DataFrame,
    table: KeyedTable,
    root: str,
    clock: Callable[[], datetime],
    every: str | None = None,
) -> None:
    """Ingest a stream of raw lines and merge each batch into the history table exactly once.

    A source batch must not span micro-batches. The table is the only state, so an event's lateness
    is determined by the current version for its phone, not by a watermark.
    """
    spark = lines.sparkSession
    prepared_path = ingest.get_prepared_folder(root)

    def read_batch(batch_id: str) -> DataFrame:
        return scan_batch(spark, prepared_path, batch_id, INGESTED_SCHEMA)

    def process_batch(micro_batch: DataFrame, _: int) -> None:
        ingest.ingest(micro_batch, root)
        history_job.apply_batches(
            table, list_stored_batch_ids(spark, prepared_path), read_batch, root, clock
        )

    run_micro_batches(lines, root, process_batch, every)


def keep_newest_consent(
    prepared: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the latest non-null flags per phone from an unordered stream of prepared events.

    The state tracks which record set each flag, so late and duplicate events are handled correctly.
    """
    sort_key = pack_struct([EFFECTIVE_TS, RECORD_ID])
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
        for name in (RECORD_ID, EFFECTIVE_TS, *FLAG_COLUMNS)
    ]
    events = standardize(prepared).filter(has_key_and_event_time([PHONE_COLUMN]))
    return upsert_stream_aggregates(
        events.groupBy(PHONE_COLUMN).agg(*latest_values), [PHONE_COLUMN], root, every
    )


def watch_reject_rates(
    lines: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Maintain and return running line and reject counts per batch and sender, with an ``alert`` flag."""
    group_keys = ["batch_id", "sender"]
    validated = ingest.validate_lines(lines, ingest.CONSENT_INGEST_SPEC)
    rejected_line_sender = string_value(get_at_path(F.col("document"), "source"))
    sender = F.when(
        F.isnull("reject_reason"), F.get_json_object("json_text", "$.source")
    ).otherwise(rejected_line_sender)
    rates = check_reject_rate(validated.withColumn("sender", sender), group_keys)
    return upsert_stream_aggregates(
        rates.withColumnsRenamed({"n_rows": "n_lines", "failed": "alert"}),
        group_keys,
        root,
        every,
    )
