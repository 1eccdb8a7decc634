"""Readers for landing files and date-partitioned batch directories.

Landing files are never skipped based on name, depth or size. The only non-data files are *job markers*, which
Hadoop and Spark write to their output directories: ``_SUCCESS`` and ``.NAME.crc`` checksums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lakeweir.functions.columns import any_of
from lakeweir.functions.csv_fields import split_csv
from lakeweir.functions.instants import timestamp_lit
from lakeweir.functions.json_values import is_object, parse_strict
from lakeweir.functions.text import decode_utf8
from lakeweir.operators.shape import (
    conform_to_schema,
    evaluate_once,
    add_row_numbers,
    split_lines,
    union_all,
)
from lakeweir.operators.skew import broadcast_if_small, hint_broadcast_by_size
from lakeweir.session import materialize
from lakeweir.sources import filesystem, objects
from lakeweir.sources.local import as_struct, create_local_df
from lakeweir.workers import ship_library

SPLIT_BYTES_SETTING = "spark.lakeweir.fileSplitBytes"
DEFAULT_SPLIT_BYTES = 64 * 2**20

_JOB_MARKER_PATTERN = r"/(?:_SUCCESS|\.[^/]+\.crc)$"
_MAX_OFFSET = 2**63 - 1


def _repartition_file_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that each represent a file's worth of work but are so small that Spark would use one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _list_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the files at or under ``paths`` on the executors. Wide directory trees take several passes."""
    ship_library(spark)
    pending_df = create_local_df(spark, [(path,) for path in paths], "file_path string")
    listing_dfs = []
    while True:
        listing_dfs.append(
            materialize(
                pending_df.mapInArrow(
                    objects.visit_paths, from_arrow_schema(objects.LISTING_ENTRY_SCHEMA)
                )
            )
        )
        dirs_df = listing_dfs[-1].where("is_folder")
        if dirs_df.isEmpty():
            return union_all(listing_dfs).where("NOT is_folder").drop("is_folder")
        pending_df = _repartition_file_tasks(dirs_df, "file_path")


def list_files(
    spark: SparkSession, root: str, modified_after: datetime | None = None
) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` for every file under ``root``, without reading it."""
    files_df = _list_paths(
        spark,
        (
            [filesystem.qualify_path(spark, root)]
            if filesystem.exists(spark, root)
            else []
        ),
    )
    return (
        files_df
        if modified_after is None
        else filter_modified_since(files_df, modified_after)
    )


def exclude_job_markers(files_df: DataFrame) -> DataFrame:
    """Filter ``_SUCCESS`` and checksum files out of a file listing."""
    return files_df.where(~F.col("file_path").rlike(_JOB_MARKER_PATTERN))


def extract_relative_folders(spark: SparkSession, root: str) -> Column:
    """Return an array of the directory names between ``root`` and ``file_path``, outermost first."""
    qualified_root = filesystem.qualify_path(spark, root).rstrip("/")
    return F.regexp_extract_all(
        F.substr("file_path", F.lit(len(qualified_root) + 1)), F.lit("([^/]+)/"), 1
    )


def filter_modified_since(files_df: DataFrame, watermark: datetime) -> DataFrame:
    """Filter a file listing to files modified strictly after ``watermark``."""
    return files_df.where(F.col("modified_at") > timestamp_lit(watermark))


def resolve_input_files(
    spark: SparkSession, paths: Sequence[str], extension: str = ""
) -> DataFrame:
    """Expand file and directory paths into a deduplicated file listing.

    Every path must exist and every file must end in ``extension``. Job markers are excluded unless named explicitly.
    """
    if not paths:
        raise ValueError("There are no files to read")
    if missing_paths := [path for path in paths if not filesystem.exists(spark, path)]:
        raise FileNotFoundError(f"No such files: {missing_paths}")
    qualified_paths = [filesystem.qualify_path(spark, path) for path in paths]
    path_col = F.col("file_path")
    is_data_file = ~path_col.rlike(_JOB_MARKER_PATTERN) | path_col.isin(
        [path for path in qualified_paths if re.search(_JOB_MARKER_PATTERN, path)]
    )
    files_df = (
        _list_paths(spark, qualified_paths)
        .where(is_data_file)
        .dropDuplicates(["file_path"])
    )
    if extension and (
        invalid_file := files_df.where(~F.lower(path_col).endswith(extension)).first()
    ):
        raise ValueError(f"Not {extension} files, such as {invalid_file.file_path}")
    return files_df


def with_read_errors(files_df: DataFrame) -> DataFrame:
    """Try to open each listed file and add a ``read_error`` column, which is null for readable files."""
    ship_library(files_df.sparkSession)
    read_error = F.arrow_udf(objects.open_errors, "string")("file_path")
    return materialize(
        _repartition_file_tasks(files_df, "file_path").withColumn(
            "read_error", read_error
        )
    )


def _plan_splits(files_df: DataFrame, verbatim: bool) -> DataFrame:
    """Divide files into byte-range splits with line offsets. Lines are pre-counted in all but a file's last split."""
    split_bytes = int(
        files_df.sparkSession.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))
    )
    is_compressed = any_of(
        F.col("file_path").endswith(extension)
        for extension in objects.COMPRESSED_EXTENSIONS
        if not verbatim
    )
    start_offsets = F.sequence(
        F.lit(0),
        F.when(is_compressed, 0).otherwise(F.col("size_bytes") - 1),
        F.lit(split_bytes),
    )
    end_offset = F.when(is_compressed, _MAX_OFFSET).otherwise(
        F.least(F.col("start") + split_bytes, "size_bytes")
    )
    splits_df = (
        files_df.where("size_bytes > 0")
        .withColumn("start", F.explode(start_offsets))
        .withColumn("end", end_offset)
    )

    non_final_splits_df = _repartition_file_tasks(
        splits_df.where("end < size_bytes"), "file_path", "start"
    )
    line_counts_df = non_final_splits_df.withColumn(
        "n_lines",
        F.arrow_udf(objects.count_lines, "bigint")("file_path", "start", "end"),
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    line_offsets_df = line_counts_df.withColumn(
        "lines_before", cumulative_lines
    ).selectExpr("file_path", "end AS start", "lines_before")
    split_plan_df = splits_df.join(
        line_offsets_df, ["file_path", "start"], "left"
    ).fillna(0, ["lines_before"])
    return materialize(
        _repartition_file_tasks(
            split_plan_df.select("file_path", "start", "end", "lines_before"),
            "start",
            "file_path",
        )
    )


def scan_lines(files_df: DataFrame, verbatim: bool = False) -> DataFrame:
    """Read listed files of any size as ``file_path``, 1-based ``line_no`` and ``line_text``, without shuffling lines.

    LF is the only line delimiter. Unless ``verbatim`` is set, one trailing CR per line and the byte order mark are
    stripped, and compressed files are decompressed. An unreadable file fails the scan.
    """
    ship_library(files_df.sparkSession)
    read_splits = partial(objects.read_splits, verbatim=verbatim)
    lines_df = _plan_splits(files_df, verbatim).mapInArrow(
        read_splits, "file_path string, line_no int, line_text binary"
    )
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


def _scan_nonblank_lines(
    spark: SparkSession, paths: Sequence[str], extension: str = ""
) -> DataFrame:
    lines_df = scan_lines(resolve_input_files(spark, paths, extension)).where(
        "line_text != ''"
    )
    return lines_df.withColumnRenamed("file_path", "source_file")


def _with_header_flag(lines_df: DataFrame) -> DataFrame:
    """Add an ``is_header`` column that is true for the lowest-numbered line of each file."""
    header_lines_df = broadcast_if_small(
        lines_df.groupBy("source_file").agg(F.min("line_no").alias("header_no"))
    )
    return lines_df.join(header_lines_df, "source_file").withColumn(
        "is_header", F.expr("line_no = header_no")
    )


def scan_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``.csv`` files that share a header, as string columns plus ``source_file``.

    Short rows are padded and long rows are truncated; use ``scan_wellformed`` to drop them instead. A file with a
    mismatched header fails the scan rather than having its columns matched by position.
    """
    lines_df = _with_header_flag(_scan_nonblank_lines(spark, paths, ".csv"))
    headers = [
        row[0]
        for row in lines_df.where("is_header")
        .select(split_csv(F.col("line_text")))
        .distinct()
        .take(2)
    ]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(f"The files do not share one readable header: {headers}")
    positional_schema = ", ".join(
        f"field{index} string" for index in range(len(headers[0]))
    )
    parsed_df = evaluate_once(
        lines_df.where("NOT is_header"),
        record=F.from_csv("line_text", positional_schema, {"escape": '"'}),
    )
    return parsed_df.select("record.*", "source_file").toDF(*headers[0], "source_file")


def _parse_json_objects(lines_df: DataFrame) -> DataFrame:
    return evaluate_once(lines_df, parsed=parse_strict(F.col("line_text"))).where(
        is_object(F.col("parsed"))
    )


def _infer_merged_schema(parsed_df: DataFrame) -> str:
    """Infer the merged struct schema of all parsed JSON objects. All-null fields are typed as strings."""
    variant_schema = parsed_df.agg(F.schema_of_variant_agg("parsed")).first()[0]
    type_mapping = {"OBJECT": "STRUCT", "VOID": "STRING"}
    struct_ddl = re.sub(
        r"`[^`]*`|\w+:|\w+",
        lambda match: type_mapping.get(match[0], match[0]),
        variant_schema,
    )
    return struct_ddl if struct_ddl.startswith("STRUCT") else "STRUCT<>"


def scan_json(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read newline-delimited ``.json`` files and add ``source_file``. A malformed line produces a row of nulls.

    If no schema is given, it is inferred from all lines.
    """
    lines_df = _scan_nonblank_lines(spark, paths, ".json")
    record = F.from_json(
        "line_text", schema or _infer_merged_schema(_parse_json_objects(lines_df))
    )
    return evaluate_once(lines_df, record=record).select("record.*", "source_file")


def scan_wellformed(
    spark: SparkSession,
    paths: Sequence[str],
    data_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read ``csv`` or ``json`` files with a known schema, dropping malformed records and CSV headers.

    Spark's ``DROPMALFORMED`` mode validates only the columns a query selects, whereas this always
    validates the whole line. A value that cannot be cast to its column's type becomes null.
    """
    if data_format not in ("csv", "json"):
        raise ValueError(f"Unknown format {data_format!r}")
    struct_type = as_struct(schema)
    lines_df = _scan_nonblank_lines(spark, paths)
    parsed_col = F.col("parsed")
    if data_format == "json":
        return (
            _parse_json_objects(lines_df)
            .withColumn("record", parsed_col.try_cast(struct_type))
            .select("record.*", "source_file")
        )

    def cast_field(index: int) -> Column:
        return (
            F.nullif(parsed_col[index], F.lit(""))
            .try_cast(struct_type[index].dataType)
            .alias(struct_type[index].name)
        )

    parsed_df = evaluate_once(
        _with_header_flag(lines_df).where("NOT is_header"),
        parsed=split_csv(F.col("line_text")),
    )
    return parsed_df.where(F.size(parsed_col) == len(struct_type)).select(
        *map(cast_field, range(len(struct_type))), "source_file"
    )


def scan_json_lines(
    spark: SparkSession, paths: Sequence[str], batch_id: str
) -> DataFrame:
    """Read a batch of JSON Lines files as unparsed lines. Raises ``ValueError`` if ``paths`` is empty.

    ``line_id`` is unique within the batch and is ordered by file path, then line number.
    """
    files_df = materialize(
        add_row_numbers(resolve_input_files(spark, paths), ["file_path"], "file_no")
    )
    return (
        scan_lines(files_df)
        .join(
            hint_broadcast_by_size(files_df.select("file_path", "file_no")), "file_path"
        )
        .select(
            (F.shiftleft(F.col("file_no") - 1, 32) + F.col("line_no")).alias("line_id"),
            F.lit(batch_id).alias("batch_id"),
            F.col("file_path").alias("source_file"),
            "line_no",
            "line_text",
        )
    )


def scan_whole_texts(spark: SparkSession, root: str) -> DataFrame:
    """Read each data file under ``root`` into one ``file_text`` value, null if the file is unreadable or not UTF-8."""

    def append_file_content(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, content in enumerate(
                objects.read_whole_files(batch["file_path"])
            ):
                yield batch.slice(row_index, 1).append_column(
                    "file_text", pa.array([content], pa.binary())
                )

    files_df = _repartition_file_tasks(
        exclude_job_markers(list_files(spark, root)), "file_path"
    )
    contents_df = files_df.mapInArrow(
        append_file_content, StructType([*files_df.schema]).add("file_text", "binary")
    )
    return contents_df.withColumn("file_text", decode_utf8(F.col("file_text")))


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read small text files under ``root`` as LF-delimited lines. Unreadable files produce no rows."""
    return split_lines(
        scan_whole_texts(spark, root).select("file_path", "file_text"), "file_text"
    )


def list_stored_batch_ids(spark: SparkSession, root: str) -> list[str]:
    """List the ``batch_id`` partition values under ``root``, in ascending order."""
    return sorted(filesystem.list_partition_values(spark, root, "batch_id"))


def read_stored_schema(spark: SparkSession, root: str) -> StructType | None:
    """Return the merged Parquet schema under ``root``, with ``batch_id`` as a string, or None if there are no files."""
    partition_paths = (
        filesystem.build_partition_path(root, {"batch_id": batch_id})
        for batch_id in list_stored_batch_ids(spark, root)
    )
    if not any(filesystem.list_child_names(spark, path) for path in partition_paths):
        return None
    return (
        spark.read.parquet(root, mergeSchema=True)
        .withColumn("batch_id", F.lit(""))
        .schema.toNullable()
    )


def scan_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a single Parquet batch partition, without listing or reading the others."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    batch_df = reader.parquet(
        filesystem.build_partition_path(root, {"batch_id": batch_id})
    )
    return batch_df.withColumn("batch_id", F.lit(batch_id))


def scan_batches(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    data_format: str = "parquet",
) -> DataFrame:
    """Read all partitions under ``root`` in schema column order, or return an empty DataFrame if ``root`` is missing.

    The schema is required because partition type inference would read a date-based ``batch_id`` as a number.
    """
    struct_type = as_struct(schema)
    if not filesystem.exists(spark, root):
        return create_local_df(spark, [], struct_type)
    return conform_to_schema(
        spark.read.schema(struct_type).format(data_format).load(root), struct_type
    )
