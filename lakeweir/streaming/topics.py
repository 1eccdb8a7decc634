"""Read and write message topics backed by a Kafka cluster or a directory of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.text import to_lower_hex
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.sources.files import scan_batches
from lakeweir.sources.sinks import write_batch
from lakeweir.streaming.runner import (
    upsert_stream_aggregates,
    run_stream,
    stream_folder,
)

_HEADERS = "array<struct<header_key:string,header_value:binary>>"

MESSAGE_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, message_ts timestamp, "
    f"message_key binary, message_value binary, headers {_HEADERS}"
)
OUTGOING_SCHEMA = "topic string, message_key binary, message_value binary"

_MESSAGE_KEY = ["message_key", "topic", "partition_no"]


@dataclass(frozen=True)
class KafkaCluster:
    """Connection details for a Kafka cluster. ``settings`` are client properties, such as those for TLS and SASL.

    Requires Spark's ``spark-sql-kafka`` package on the classpath.
    """

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's Kafka connector."""
        return {
            f"kafka.{name}": value
            for name, value in {
                "bootstrap.servers": self.servers,
                **self.settings,
            }.items()
        }

    def subscription(self, topics: Sequence[str] = ()) -> dict[str, str]:
        """Return options to read ``topics`` (all by default) from the earliest offset, including headers."""
        topic_options = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        return {
            **self.options(),
            **topic_options,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


def rename_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``MESSAGE_SCHEMA``."""
    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "timestamp AS message_ts",
        "key AS message_key",
        "value AS message_value",
        f"CAST(headers AS {_HEADERS}) AS headers",
    )


def read_topic(
    spark: SparkSession, source: KafkaCluster | str, topics: Sequence[str] = ()
) -> DataFrame:
    """Stream messages from ``topics`` (all by default), starting at the earliest offset."""
    if isinstance(source, KafkaCluster):
        return rename_kafka_columns(
            spark.readStream.format("kafka")
            .options(**source.subscription(topics))
            .load()
        )
    messages = stream_folder(spark, source, MESSAGE_SCHEMA)
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def write_topic(messages: DataFrame, sink: KafkaCluster | str, run_id: str) -> None:
    """Write messages matching ``OUTGOING_SCHEMA`` to the sink.

    With a file sink, a retried run overwrites its own messages. Kafka delivery is at least once, so each Kafka
    message carries a ``run_id`` header that consumers can combine with the message key to deduplicate.
    """
    if isinstance(sink, KafkaCluster):
        header = F.struct(
            F.lit("run_id").alias("key"), F.lit(run_id).cast("binary").alias("value")
        )
        records = messages.selectExpr(
            "topic", "message_key AS key", "message_value AS value"
        )
        records.withColumn("headers", F.array(header)).write.format("kafka").options(
            **sink.options()
        ).save()
    else:
        write_batch(messages, sink, run_id, "overwrite")


def render_messages(messages: DataFrame) -> DataFrame:
    """Format messages for display: the key as text, and the value and header values as hex."""
    headers = F.transform(
        "headers",
        lambda header: F.concat_ws(
            "", header["header_key"], F.lit("="), to_lower_hex(header["header_value"])
        ),
    )
    return messages.select(
        "topic",
        "partition_no",
        "offset_no",
        F.make_valid_utf8(F.col("message_key").cast("string")).alias("key_text"),
        to_lower_hex(F.col("message_value")).alias("value_hex"),
        headers.alias("header_texts"),
    )


def log_messages(messages: DataFrame, root: str, every: str | None = None) -> DataFrame:
    """Append each message of a stream to a human-readable log exactly once, and return the log."""
    rendered = render_messages(messages)
    log_path = f"{root}/log"
    run_stream(
        rendered.writeStream.format("parquet").option("path", log_path), root, every
    )
    return scan_batches(messages.sparkSession, log_path, rendered.schema)


def keep_latest_values(
    messages: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of the highest-offset message per partition and key, and return it without tombstones.

    A tombstone (null value) deletes its key. Its offset stays in the table, so an older message cannot restore the key.
    """
    keyed_messages = messages.filter(F.isnotnull("message_key")).drop("headers")
    latest = upsert_stream_aggregates(
        keep_last_per_key(keyed_messages, _MESSAGE_KEY, ["offset_no"]),
        _MESSAGE_KEY,
        root,
        every,
    )
    return latest.filter(F.isnotnull("message_value"))
