"""Run streaming queries. Each query checkpoints under its job's root and resumes from there on restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeweir.sources.keyed_table import KeyedTable


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive under a path as a stream, oldest first."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def run_stream(writer: DataStreamWriter, root: str, every: str | None = None) -> None:
    """Process all available input and return, or keep running on a trigger interval such as ``every="1 minute"``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.option("checkpointLocation", f"{root}/progress").trigger(
        **trigger
    ).start().awaitTermination()


def run_micro_batches(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent to allow retries.

    For a streaming aggregation, a micro-batch contains only the updated groups.
    """
    run_stream(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), root, every
    )


def upsert_stream_aggregates(
    aggregates: DataFrame, keys: Sequence[str], root: str, every: str | None = None
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation into ``<root>/table`` and return the table.

    Aggregates are held in Spark's state store, so a micro-batch's cost depends only on the groups it updates.
    """
    table = KeyedTable(
        aggregates.sparkSession, f"{root}/table", keys, schema=aggregates.schema
    )
    run_micro_batches(aggregates, root, lambda updates, _: table.upsert(updates), every)
    return table.read()
