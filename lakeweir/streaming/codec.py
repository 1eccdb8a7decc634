"""Encode and decode messages framed with a schema registry ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.avro import decode_avro_as_strings
from lakeweir.functions.columns import case_when
from lakeweir.functions.frames import encode_frame, extract_payload, extract_schema_id
from lakeweir.functions.json_values import is_object, to_json_object, parse_strict
from lakeweir.functions.text import decode_utf8
from lakeweir.functions.values import is_valid_for_declared_type, try_parse_as
from lakeweir.operators.shape import evaluate_once, union_all
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources.files import scan_batches
from lakeweir.sources.sinks import write_batch
from lakeweir.streaming.runner import run_micro_batches


def encode_json(
    df: DataFrame,
    schemas: DataFrame,
    topic: str,
    schema_version: int,
    key: str,
    payload: Sequence[Column],
) -> DataFrame:
    """Encode each row as a keyed, framed JSON message. Return no rows if the topic has no such schema version."""
    matching_schemas = schemas.filter(
        (F.col("feed") == topic) & (F.col("schema_version") == schema_version)
    )
    schema_id = F.lit(matching_schemas.agg(F.max("registry_no")).first()[0]).cast(
        "bigint"
    )
    return df.filter(schema_id.isNotNull()).select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("binary").alias("message_key"),
        encode_frame(schema_id, to_json_object(payload)).alias("message_value"),
    )


def with_writer_schema(
    messages: DataFrame, schemas: DataFrame, data_format: str
) -> DataFrame:
    """Add each frame's ``registry_no`` and ``payload``, plus ``schema_fields`` if registered for this format.

    The registry has one row per schema version and does not grow with the data, so it is broadcast.
    """
    value = F.col("message_value")
    registry = schemas.filter(F.col("data_format") == data_format).select(
        "registry_no", "schema_fields"
    )
    framed = messages.withColumns(
        {"registry_no": extract_schema_id(value), "payload": extract_payload(value)}
    )
    return framed.join(F.broadcast(registry), "registry_no", "left")


def _with_json_texts(framed: DataFrame) -> DataFrame:
    """Add ``texts``, the field values as strings. Decimals are read from the variant to avoid scientific notation."""
    json_text = decode_utf8(F.col("payload"))
    document = F.col("_document")
    parsed = evaluate_once(
        framed,
        _document=parse_strict(json_text),
        _members=F.from_json(json_text, "map<string,string>"),
    )

    def get_field_text(field: Column) -> Column:
        members = F.when(
            field["field_type"] == "decimal", document.try_cast("map<string,string>")
        )
        return members.otherwise(F.col("_members"))[field["field_name"]]

    return evaluate_once(
        parsed,
        texts=F.when(is_object(document), F.transform("schema_fields", get_field_text)),
    )


def _with_avro_texts(framed: DataFrame) -> DataFrame:
    return evaluate_once(
        framed, texts=decode_avro_as_strings(F.col("payload"), F.col("schema_fields"))
    )


def decode_messages(
    messages: DataFrame,
    schemas: DataFrame,
    data_format: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Decode each ``json`` or ``avro`` frame with its writer schema. Supports batch and streaming input.

    Adds ``decode_status``, ``registry_no`` and the requested ``columns``, a mapping of name to field type.
    A requested column is null unless the status is ``ok`` and the writer schema has the field.
    """
    with_texts = {"json": _with_json_texts, "avro": _with_avro_texts}[data_format]
    fields = F.col("schema_fields")
    texts = F.col("texts")

    def is_valid_field(text: Column, field: Column) -> Column:
        return F.when(text.isNull(), field["is_nullable"]).otherwise(
            is_valid_for_declared_type(text, field["field_type"])
        )

    status_conditions = [
        ("tombstone", F.isnull("message_value")),
        ("bad_frame", F.isnull("registry_no")),
        ("unknown_schema", fields.isNull()),
        ("bad_payload", texts.isNull()),
        ("invalid", F.array_contains(F.zip_with(texts, fields, is_valid_field), False)),
    ]
    parsed = with_texts(with_writer_schema(messages, schemas, data_format))
    validated = evaluate_once(parsed, decode_status=case_when(status_conditions, "ok"))
    record = F.when(
        F.col("decode_status") == "ok", F.map_from_arrays(fields["field_name"], texts)
    )
    typed_columns = [
        try_parse_as(F.col("_record")[name], field_type).alias(name)
        for name, field_type in columns.items()
    ]
    return validated.withColumn("_record", record).select(
        *messages.columns, "decode_status", "registry_no", *typed_columns
    )


def store_decoded(decoded: DataFrame, root: str, every: str | None = None) -> DataFrame:
    """Append decoded messages to ``decoded`` and failures, with raw bytes, to ``dead_letters``; return their union.

    Each micro-batch overwrites its own partition in both outputs, so retries are idempotent.
    """
    spark = decoded.sparkSession
    is_decoded = F.col("decode_status").isin("ok", "tombstone")
    output_paths = {"good": f"{root}/decoded", "bad": f"{root}/dead_letters"}

    def process_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        messages = materialize(micro_batch)
        valid_messages = messages.filter(is_decoded).drop("message_value")
        dead_letters = messages.filter(~is_decoded)
        run_concurrently(
            spark,
            lambda: write_batch(
                valid_messages, output_paths["good"], str(micro_batch_id), "overwrite"
            ),
            lambda: write_batch(
                dead_letters, output_paths["bad"], str(micro_batch_id), "overwrite"
            ),
        )

    run_micro_batches(decoded, root, process_batch, every)
    return union_all(
        scan_batches(spark, path, decoded.schema) for path in output_paths.values()
    )
