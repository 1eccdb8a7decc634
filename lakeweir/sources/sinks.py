"""Writers for date-partitioned batch directories. Each run overwrites only the partitions of its own batches."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.columns import pack_struct
from lakeweir.functions.instants import date_in_zone
from lakeweir.session import run_concurrently
from lakeweir.sources import filesystem
from lakeweir.sources.files import scan_batches
from lakeweir.sources.local import create_local_df

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}


def build_sized_writer(
    df: DataFrame,
    *partition_by: str,
    data_format: str = "parquet",
    sparse: bool = False,
    piece: str | None = None,
) -> DataFrameWriter:
    """Return a writer that produces one file per small partition and splits large partitions across tasks.

    By default, tasks are sized by bytes. A ``sparse`` output has few rows across many partitions, so file creation
    dominates its cost and it is spread over all cores regardless of size. The same applies when the caller knows
    the partition sizes and supplies a ``piece`` column that assigns each row to a bucket within its partition.
    """
    if piece:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        balanced_df = df.repartition(num_partitions, *partition_by, piece).drop(piece)
    elif sparse:
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        balanced_df = df.repartitionByRange(
            num_partitions, *partition_by, F.xxhash64(pack_struct(df.columns))
        )
    else:
        balanced_df = df.hint("rebalance", *partition_by)
    return (
        balanced_df.write.format(data_format)
        .options(**_FORMAT_OPTIONS[data_format])
        .partitionBy(*partition_by)
    )


def create_single_batch_df(spark: SparkSession, batch_id: str) -> DataFrame:
    """Create the ``batches`` DataFrame for a single-batch run."""
    return create_local_df(spark, [(batch_id,)], "batch_id string")


def collect_batch_ids(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct batch IDs in ``df``. The result is bounded by the number of batch partitions."""
    return sorted(row.batch_id for row in df.select("batch_id").distinct().collect())


def _any_batch_exists(root: str, batches: DataFrame) -> bool:
    """Return whether any batch already has a partition, which detects a rerun without computing the output."""
    spark = batches.sparkSession
    if not filesystem.exists(spark, root):
        return False
    batch_paths = (
        filesystem.build_partition_path(root, row.asDict())
        for row in batches.distinct().toLocalIterator()
    )
    return any(filesystem.exists(spark, path) for path in batch_paths)


def _list_existing_partitions(
    df: DataFrame, root: str, batches: DataFrame, split_by: str | None
) -> Iterator[tuple[str, bool]]:
    """Yield the path of each existing leaf partition of ``batches``, and whether ``df`` has rows for it."""
    spark = df.sparkSession
    subpartition_values = F.collect_set(
        F.coalesce(F.col(split_by).cast("string"), F.lit("")) if split_by else F.lit("")
    )
    incoming_partitions_df = df.groupBy(*batches.columns).agg(
        subpartition_values.alias("_parts")
    )
    for *batch_values, incoming_values in (
        batches.distinct()
        .join(incoming_partitions_df, batches.columns, "left")
        .toLocalIterator()
    ):
        batch_path = filesystem.build_partition_path(
            root, dict(zip(batches.columns, batch_values, strict=True))
        )
        if split_by:
            for value in filesystem.list_partition_values(spark, batch_path, split_by):
                yield filesystem.build_partition_path(
                    batch_path, {split_by: value}
                ), value in (incoming_values or ())
        elif filesystem.list_child_names(spark, batch_path):
            yield batch_path, bool(incoming_values)


def _overwrite_with_empty(spark: SparkSession, folder: str) -> None:
    """Clear a directory by overwriting it with an empty DataFrame. Partitioning avoids writing an empty data file."""
    writer = (
        create_local_df(spark, [], "value int, part int")
        .write.partitionBy("part")
        .mode("overwrite")
    )
    writer.save(folder, "parquet", partitionOverwriteMode="static")


def write_batches(
    df: DataFrame,
    root: str,
    batches: DataFrame,
    *,
    split_by: str | None = None,
    data_format: str = "parquet",
    overwrite: bool = True,
    sparse: bool = False,
    piece: str | None = None,
) -> None:
    """Write any number of batches in one pass, each to its own partition. Empty batches create no directory.

    Args:
        batches: The batches that this run is responsible for, whether or not they have rows in ``df``. Its
            columns, such as ``batch_id``, are the partition columns.
        split_by: A column that subpartitions each batch.
        overwrite: Whether to replace existing output for these batches. If false, it raises ``FileExistsError``.
        sparse: Whether most partitions receive only a few rows; see ``build_sized_writer``.
        piece: A column that splits each partition into files and is not written; see ``build_sized_writer``.
    """
    spark, cleanup_tasks = df.sparkSession, []
    if _any_batch_exists(root, batches):
        for partition_path, has_incoming_rows in _list_existing_partitions(
            df, root, batches, split_by
        ):
            if not overwrite:
                raise FileExistsError(partition_path)
            if not has_incoming_rows:
                cleanup_tasks.append(
                    partial(_overwrite_with_empty, spark, partition_path)
                )

    # Dynamic partition overwrite only replaces partitions that receive rows, so clear stale ones explicitly.
    run_concurrently(spark, *cleanup_tasks)
    partition_cols = [*batches.columns, *([split_by] if split_by else [])]
    writer = build_sized_writer(
        df, *partition_cols, data_format=data_format, sparse=sparse, piece=piece
    )
    writer.mode("overwrite").save(root, partitionOverwriteMode="dynamic")


def write_batch(
    df: DataFrame, root: str, batch_id: str, mode: str = "errorifexists"
) -> str:
    """Write one Parquet batch partition, even if ``df`` is empty, and return its path. ``mode`` is a Spark save mode."""
    batch_path = filesystem.build_partition_path(root, {"batch_id": batch_id})
    df.drop("batch_id").write.mode(mode).parquet(batch_path)
    return batch_path


def write_rejects(rejects_df: DataFrame, root: str, batches: DataFrame) -> None:
    """Quarantine rejected rows as JSON Lines, partitioned by batch and ``reject_reason``."""
    write_batches(
        rejects_df, root, batches, split_by="reject_reason", data_format="json"
    )


def write_soft_rejects(
    rejects_df: DataFrame, root: str, batches: DataFrame, sparse: bool = False
) -> None:
    """Quarantine rejected rows as Parquet, partitioned by batch only, with all reject classes stored together."""
    write_batches(rejects_df, root, batches, sparse=sparse)


def write_findings(findings_df: DataFrame, root: str, batches: DataFrame) -> None:
    """Write failed checks as JSON Lines, partitioned by batch and ``severity``."""
    write_batches(findings_df, root, batches, split_by="severity", data_format="json")


def export_dated(df: DataFrame, root: str, as_of: datetime, time_zone: str) -> str:
    """Overwrite the ``export_date`` partition for the date of ``as_of`` in ``time_zone``, and return its path."""
    export_path = filesystem.build_partition_path(
        root, {"export_date": f"{date_in_zone(as_of, time_zone):%Y%m%d}"}
    )
    df.write.mode("overwrite").parquet(export_path)
    return export_path


def write_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite a full-refresh Parquet table and return it as read back from storage."""
    writer = (
        build_sized_writer(df, *partition_by)
        if partition_by
        else df.write.format("parquet")
    )
    writer.mode("overwrite").save(folder, partitionOverwriteMode="static")
    return scan_batches(df.sparkSession, folder, df.schema)
