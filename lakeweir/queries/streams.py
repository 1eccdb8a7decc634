"""Streaming jobs that each run until their input table is fully processed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.frames import extract_payload, extract_schema_id
from lakeweir.functions.text import to_lower_hex
from lakeweir.queries.history import (
    copy_history_table,
    read_stored_history,
    get_versions_with_source_line,
)
from lakeweir.queries.tables import (
    RUN,
    read_for_parsing,
    read_table,
    stream_for_parsing,
    stream_path,
    stream_table,
)
from lakeweir.session import new_work_folder
from lakeweir.sources.files import scan_batches
from lakeweir.streaming import attempts, codec, consent, topics
from lakeweir.streaming.file_gate import gate_arrivals

# Field names and types of a site update message.
SITE_FIELDS = {
    "site_id": "bigint",
    "site_name": "string",
    "region": "string",
    "active": "boolean",
    "capacity": "bigint",
}


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.read_topic(spark, stream_path(data_dir, "topic_messages"))


def _stream_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return stream_for_parsing(spark, data_dir, "topic_messages").filter(
        F.col("topic") == topic
    )


def _read_schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_schemas")


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all topics from the earliest offset into a human-readable log, and return the log."""
    return topics.log_messages(
        _stream_messages(spark, data_dir), new_work_folder(spark, "consumer")
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each phone's current consent, and read the messages back from the sink."""
    sink_path = new_work_folder(spark, "topic")
    message_value = F.col("message_value")
    messages_df = consent.build_current_consent_messages(
        read_stored_history(spark, data_dir), _read_schema_registry(spark, data_dir)
    )
    topics.write_topic(messages_df, sink_path, RUN.run_id)
    return scan_batches(spark, sink_path, topics.OUTGOING_SCHEMA).select(
        "topic",
        F.col("message_key").cast("string").alias("key_text"),
        extract_schema_id(message_value).alias("registry_no"),
        extract_payload(message_value).cast("string").alias("payload"),
    )


def _decode_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    data_format: str,
    fields: Mapping[str, str],
) -> DataFrame:
    decoded_df = codec.decode_messages(
        _stream_topic(spark, data_dir, topic),
        _read_schema_registry(spark, data_dir),
        data_format,
        fields,
    )
    stored_df = codec.store_decoded(decoded_df, new_work_folder(spark, topic))
    return stored_df.select(
        "partition_no", "offset_no", "decode_status", "registry_no", *fields
    )


def stream_decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the contact attempts across schema versions, with a dead-letter output."""
    return _decode_topic(
        spark,
        data_dir,
        attempts.TOPIC,
        "json",
        {**attempts.FIELDS, "campaign_id": "string"},
    )


def stream_decode_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each site update using its Avro writer schema, with a dead-letter output."""
    return _decode_topic(spark, data_dir, "site-updates", "avro", SITE_FIELDS)


def stream_topic_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the keyed topics into a table of the latest value per key, applying tombstones as deletes."""
    latest_df = topics.keep_latest_values(
        _stream_messages(spark, data_dir), new_work_folder(spark, "latest-values")
    )
    key_hex, value_hex = (
        to_lower_hex(F.col(f"message_{part}")).alias(f"{part}_hex")
        for part in ("key", "value")
    )
    return latest_df.select(
        "topic", "partition_no", key_hex, "offset_no", "message_ts", value_hex
    )


def stream_attempt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contact attempts and phones per hour of event time, after deduplicating retries."""
    messages_df = _stream_topic(spark, data_dir, attempts.TOPIC)
    return attempts.keep_hourly_counts(
        messages_df,
        _read_schema_registry(spark, data_dir),
        new_work_folder(spark, "attempt-counts"),
    )


def stream_consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into a copy of the history table, batch by batch, and return the full table."""
    work_dir = new_work_folder(spark, "history-stream")
    history_table = copy_history_table(spark, data_dir, work_dir, by_month=False)
    consent.keep_history(
        stream_for_parsing(spark, data_dir, "consent_lines"),
        history_table,
        work_dir,
        lambda: RUN.run_time,
    )
    return get_versions_with_source_line(history_table)


def stream_current_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each phone's latest non-null flags from events that may arrive out of order."""
    events_df = stream_table(spark, data_dir, "consent_prepared")
    return consent.keep_newest_consent(
        events_df, new_work_folder(spark, "newest-consent")
    )


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the reject rate per batch and sender, and alert when it exceeds 20%."""
    lines_df = stream_for_parsing(spark, data_dir, "consent_lines")
    return consent.watch_reject_rates(lines_df, new_work_folder(spark, "reject-rates"))


def stream_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate files as they appear in the file listing, and return the daily scorecard per feed."""
    arrivals_df = stream_table(spark, data_dir, "landed_files")
    read_lines = partial(read_for_parsing, spark, data_dir, "landed_lines")
    return gate_arrivals(
        arrivals_df,
        read_lines,
        _read_schema_registry(spark, data_dir),
        new_work_folder(spark, "file-gate"),
    )
