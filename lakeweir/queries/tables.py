"""Schemas and readers for the input tables (``NAME.parquet`` under a data directory), and fixed run timestamps."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.operators.shape import Run
from lakeweir.plans.consent_model import HISTORY_SCHEMA, PREPARED_SCHEMA
from lakeweir.sources import filesystem
from lakeweir.streaming.runner import stream_folder
from lakeweir.streaming.topics import MESSAGE_SCHEMA

# Run metadata for the history audit columns, and the reference timestamp for load checks.
RUN = Run("run-1", datetime(2025, 3, 14, 12, tzinfo=UTC))
CHECK_TIME = datetime(2025, 3, 12, 3, 30, tzinfo=UTC)

SCHEMAS = {
    "consent_lines": "line_id bigint, batch_id string, source_file string, line_no int, line_text string",
    "consent_prepared": PREPARED_SCHEMA,
    "consent_history": HISTORY_SCHEMA,
    "landed_files": (
        "file_id bigint, feed string, schema_version int, batch_id string, file_path string, size_bytes bigint, "
        "modified_at timestamp, object_tags string"
    ),
    "landed_lines": "file_id bigint, line_no int, line_text string",
    "feed_schemas": (
        "registry_no bigint, feed string, schema_version int, data_format string, "
        "schema_fields array<struct<field_name:string,field_type:string,is_nullable:boolean>>"
    ),
    "catalog_assets": (
        "asset_id bigint, asset_type string, asset_name string, schema_name string, community string, "
        "asset_attributes array<struct<type_name:string,attribute_value:string>>"
    ),
    "catalog_relations": "source_id bigint, target_id bigint, relation_type string, sort_order int",
    "governance_files": (
        "file_path string, file_kind string, schema_name string, table_name string, modified_at timestamp, "
        "file_text string"
    ),
    "tickets": (
        "ticket_id string, ticket_number string, priority string, sys_created_by string, opened_at timestamp, "
        "description string"
    ),
    "load_audit": (
        "load_id bigint, schema_name string, table_name string, load_start_time timestamp, load_end_time timestamp, "
        "rows_loaded bigint"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

# Spark cannot split a Parquet row group, and one may be this large.
_ROW_GROUP_BYTES = 128 * 2**20

# Repartition keys for tables that are expensive to parse. Each key keeps a small group of rows in one partition.
_REPARTITION_KEYS = {
    "consent_lines": "line_id",
    "consent_prepared": "record_id",
    "landed_lines": "file_id, line_no div 128",
    "topic_messages": "partition_no, offset_no",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, because a streaming file source accepts a single file only in that form."""
    return f"{data_dir}/{{{name}}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _ensure_parallelism(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = filesystem.get_content_summary(
        df.sparkSession, table_path(data_dir, name)
    )
    has_enough_splits = max(n_files, n_bytes // _ROW_GROUP_BYTES) * 2 > n_cores
    return (
        df
        if has_enough_splits
        else df.repartition(n_cores, F.expr(f"hash({_REPARTITION_KEYS[name]})"))
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning only if the scan would leave most cores idle."""
    return _ensure_parallelism(read_table(spark, data_dir, name), data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream."""
    return stream_folder(spark, stream_path(data_dir, name), SCHEMAS[name])


def stream_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with the same repartitioning as ``read_for_parsing``."""
    return _ensure_parallelism(stream_table(spark, data_dir, name), data_dir, name)
