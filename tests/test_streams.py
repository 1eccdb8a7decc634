"""Tests that streaming jobs match the batch result after incremental input, a crash and a restart."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from lakeweir.plans import gate, history_job
from lakeweir.queries import streams_sql
from lakeweir.queries.history import copy_history_table, get_versions_with_source_line
from lakeweir.queries.streams import SITE_FIELDS
from lakeweir.queries.tables import RUN, SCHEMAS, read_table
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.local import as_struct, create_local_df
from lakeweir.streaming import attempts, codec, consent, file_gate, topics
from lakeweir.streaming.runner import stream_folder
from tests.brute_force import consent as plain_consent
from tests.brute_force import landing as plain_landing
from tests.brute_force import topics as plain_topics
from tests.support import assert_rows_equal, failing, write_rows


@pytest.fixture
def in_two_runs(spark, awkward, tmp_path):
    """Return a helper that runs a job on half of a table, adds the rest, then crashes the job once and restarts it."""

    def run_with_restart(
        table_name, job, batches=None, crash_in=(KeyedTable, "upsert")
    ):
        rows = random.Random(5).sample(awkward[table_name], len(awkward[table_name]))
        first_batch, second_batch = batches or (rows[::2], rows[1::2])
        write_rows(f"{tmp_path}/in/early.parquet", table_name, first_batch)
        stream = stream_folder(spark, f"{tmp_path}/in", SCHEMAS[table_name])
        job(stream)
        write_rows(f"{tmp_path}/in/late.parquet", table_name, second_batch)
        with failing(*crash_in, once_done=True):
            job(stream)
        return job(stream)

    return run_with_restart


@pytest.fixture
def schemas(spark, awkward):
    return read_table(spark, awkward.path, "feed_schemas")


def test_each_message_is_logged_once(in_two_runs, awkward, root):
    log_df = in_two_runs(
        "topic_messages",
        partial(topics.log_messages, root=root),
        crash_in=(topics, "run_stream"),
    )
    assert_rows_equal(log_df, plain_topics.topic_consume(awkward))


def test_out_of_order_message_does_not_restore_deleted_key(in_two_runs, awkward, root):
    latest_df = in_two_runs(
        "topic_messages", partial(topics.keep_latest_values, root=root)
    )
    assert_rows_equal(
        latest_df.select("topic", "partition_no", "offset_no"),
        awkward.sql(streams_sql.STREAM_TOPIC_LATEST).to_pylist(),
    )


def test_undecodable_messages_retain_raw_payload(in_two_runs, awkward, schemas, root):
    def decode_and_store(messages_df):
        updates_df = messages_df.filter("topic = 'site-updates'")
        return codec.store_decoded(
            codec.decode_messages(updates_df, schemas, "avro", SITE_FIELDS), root
        )

    stored_df = in_two_runs(
        "topic_messages", decode_and_store, crash_in=(codec, "write_batch")
    )
    actual_df = stored_df.select(
        "partition_no", "offset_no", "decode_status", "registry_no", *SITE_FIELDS
    )
    assert_rows_equal(actual_df, plain_topics.stream_decode_avro(awkward))
    assert stored_df.filter(
        F.col("decode_status").isin("ok", "tombstone") != F.isnull("message_value")
    ).isEmpty()


def test_late_and_retried_attempts_are_counted_once_by_event_hour(
    in_two_runs, awkward, schemas, root
):
    counts_df = in_two_runs(
        "topic_messages",
        partial(attempts.keep_hourly_counts, schemas=schemas, root=root),
    )
    assert_rows_equal(counts_df, plain_topics.stream_attempt_counts(awkward))


def test_late_events_do_not_overwrite_newer_consent(in_two_runs, awkward, root):
    latest_df = in_two_runs(
        "consent_prepared", partial(consent.keep_newest_consent, root=root)
    )
    assert_rows_equal(
        latest_df, awkward.sql(streams_sql.STREAM_CURRENT_CONSENT).to_pylist()
    )


def test_reject_counts_persist_across_restart(in_two_runs, awkward, root):
    rates_df = in_two_runs(
        "consent_lines", partial(consent.watch_reject_rates, root=root)
    )
    assert_rows_equal(rates_df, plain_consent.stream_reject_monitor(awkward))


def test_redelivered_batch_is_merged_once(spark, in_two_runs, awkward, root):
    table = copy_history_table(spark, awkward.path, root)
    lines = awkward["consent_lines"]
    first_batch = [line for line in lines if line["batch_id"] == "20250102020000"]
    job = partial(
        consent.keep_history, table=table, root=root, clock=lambda: RUN.run_time
    )
    in_two_runs(
        "consent_lines",
        job,
        (first_batch, lines),
        crash_in=(history_job, "apply_batch"),
    )
    assert_rows_equal(
        get_versions_with_source_line(table),
        plain_consent.stream_consent_history(awkward),
    )


def test_file_with_duplicate_notifications_is_published_once(
    spark, in_two_runs, awkward, schemas, root
):
    read_lines = partial(read_table, spark, awkward.path, "landed_lines")
    files = awkward["landed_files"]
    job = partial(
        file_gate.gate_arrivals, read_lines=read_lines, schemas=schemas, root=root
    )
    assert_rows_equal(
        in_two_runs("landed_files", job, (files[::2], files)),
        plain_landing.stream_file_gate(awkward),
    )
    for feed in ("loan_tape", "email_prefs"):
        feed_files = [
            file for file in plain_landing.files(awkward) if file.feed == feed
        ]
        expected = [
            plain_landing.origin(record)
            for file in feed_files
            for record in plain_landing.published(file)
        ]
        assert_rows_equal(
            spark.read.parquet(gate.get_published_folder(root, feed)).select(
                "_file_id", "_line_no"
            ),
            expected,
        )


def test_kafka_source_starts_at_earliest_offset_and_maps_to_message_schema(spark):
    options = topics.KafkaCluster(
        "broker.example:9093", {"security.protocol": "SASL_SSL"}
    ).subscription(["a", "b"])
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SASL_SSL",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    assert topics.rename_kafka_columns(
        create_local_df(spark, [], kafka_schema)
    ).schema == as_struct(topics.MESSAGE_SCHEMA)
