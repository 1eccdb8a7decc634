"""Parsing and hourly aggregation of contact attempts: the calls and texts that campaigns publish to a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.instants import truncate_timestamp, utc_date
from lakeweir.functions.json_values import get_at_path, parse_strict, string_value
from lakeweir.functions.text import decode_utf8
from lakeweir.functions.values import try_parse_as
from lakeweir.operators.shape import evaluate_once
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources.files import scan_batches
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.sinks import build_sized_writer
from lakeweir.streaming.codec import with_writer_schema
from lakeweir.streaming.runner import run_micro_batches

TOPIC = "contact-attempts"

# Required fields of a contact attempt, mapped to their data types.
FIELDS = {
    "attempt_id": "string",
    "phone_no": "string",
    "purpose": "string",
    "channel": "string",
    "attempted_at": "timestamp",
}

_HOUR_KEY = ["window_start", "purpose", "channel"]


def parse_attempts(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Parse attempts from messages that have every required field as a JSON string. Retries are not deduplicated."""
    payloads_df = with_writer_schema(
        messages.filter(F.col("topic") == TOPIC), schemas, "json"
    ).dropna(subset="schema_fields")
    parsed_df = evaluate_once(
        payloads_df, document=parse_strict(decode_utf8(F.col("payload")))
    )
    field_exprs = {
        name: try_parse_as(
            string_value(get_at_path(F.col("document"), name)), data_type
        )
        for name, data_type in FIELDS.items()
    }
    return evaluate_once(parsed_df, **field_exprs).select(*FIELDS).dropna()


def _attempt_hour() -> Column:
    return truncate_timestamp(F.col("attempted_at"), "hour")


def count_hourly_attempts(attempts_df: DataFrame) -> DataFrame:
    """Count distinct attempts and phone numbers per UTC hour, purpose and channel."""
    return (
        attempts_df.distinct()
        .withColumn("window_start", _attempt_hour())
        .groupBy(*_HOUR_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_distinct("phone_no").alias("n_phones"),
        )
    )


def keep_hourly_counts(
    messages: DataFrame, schemas: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Maintain and return exact hourly attempt counts, regardless of how late messages or their retries arrive.

    A watermark would drop late messages, and without one the streaming state would grow unbounded. Instead,
    attempts are stored in daily partitions and each micro-batch recomputes the affected hours. A retried
    micro-batch appends duplicate attempts, which do not affect the counts.
    """
    spark = messages.sparkSession
    attempts_path = f"{root}/attempts"
    attempts_df = parse_attempts(messages, schemas).withColumn(
        "day", utc_date(F.col("attempted_at"))
    )
    counts_table = KeyedTable(
        spark,
        f"{root}/hourly_counts",
        _HOUR_KEY,
        schema=count_hourly_attempts(attempts_df).schema,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(batch_df.distinct())

        # Safe to collect and broadcast: distinct days and hours are bounded by the time range, not the row count.
        affected_days = [
            row.day for row in incoming_df.select("day").distinct().collect()
        ]
        affected_hours_df = incoming_df.select(_attempt_hour().alias("hour")).distinct()
        history_df = scan_batches(spark, attempts_path, incoming_df.schema).filter(
            F.col("day").isin(affected_days)
        )
        existing_df = history_df.join(
            F.broadcast(affected_hours_df),
            _attempt_hour() == F.col("hour"),
            "left_semi",
        )
        run_concurrently(
            spark,
            lambda: counts_table.upsert(
                count_hourly_attempts(incoming_df.unionByName(existing_df))
            ),
            lambda: build_sized_writer(incoming_df, "day")
            .mode("append")
            .save(attempts_path),
        )

    run_micro_batches(attempts_df, root, process_batch, every)
    return counts_table.read()
