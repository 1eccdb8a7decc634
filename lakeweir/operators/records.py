"""Parse landed files in bulk, using each file's own header.

The inputs are a file listing (``file_id``, ``file_path``, ...) and the files' lines (``file_id``, ``line_no``,
``line_text``). The first pass derives a *layout* per file. The second joins each line to its layout and
produces *records*, in which ``values`` and ``columns`` are parallel arrays. CSV and JSON lines are parsed
in separate branches into a common schema, so one plan handles any number of files with any headers.

A layout's ``columns`` define which columns are read and in what order, so a job can prune or reorder them.
If ``columns`` is null, as for JSON files that have not been scanned, each record uses its own field names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.functions.csv_fields import split_csv
from lakeweir.functions.json_walk import object_nodes
from lakeweir.functions.text import normal_name
from lakeweir.operators.shape import evaluate_once, union_all
from lakeweir.operators.skew import broadcast_if_small, get_hot_row_threshold
from lakeweir.operators.validate import get_csv_error
from lakeweir.session import materialize, materialize_as_table, run_concurrently

FORMATS = ("csv", "json")

_HEADER_KEY = ["file_id", "first_line_no"]


def landed_files(listing: DataFrame) -> DataFrame:
    """Drop directory markers and add ``file_format`` (csv, json or unsupported) from the case-insensitive extension."""
    path = F.col("file_path")
    format_cases = [(name, path.rlike(rf"(?i)\.{name}\z")) for name in FORMATS]
    return listing.filter(~path.endswith("/")).withColumn(
        "file_format", case_when(format_cases, "unsupported")
    )


class FileContents:
    """A set of ``files``, each with its ``n_records`` and line range, and their non-empty ``lines``.

    Unsupported files have no records. JSON lines are parsed in Python, so set ``read_again`` if they will be
    reused: the result is then materialized and no line is parsed twice.
    """

    def __init__(
        self, files: DataFrame, lines: DataFrame, read_again: bool = False
    ) -> None:
        self._read_again = read_again
        self.lines = lines.filter("line_text != ''")
        line_ranges = self.lines.groupBy("file_id").agg(
            F.count("*").alias("n_records"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        n_records = F.expr(
            "coalesce(CASE file_format WHEN 'csv' THEN n_records - 1 WHEN 'json' THEN n_records END, 0)"
        )
        self.files = materialize(
            files.join(line_ranges, "file_id", "left").withColumn(
                "n_records", n_records
            )
        )

    @cached_property
    def json_lines(self) -> DataFrame:
        """The lines of the JSON files with their parsed ``_nodes``, which are null if a line is not a JSON object."""
        line_ranges = self.files.filter("file_format = 'json'").select(
            "file_id", "first_line_no", "last_line_no"
        )
        nodes = object_nodes(F.col("line_text")).alias("_nodes")
        parsed_df = join_layouts(self.lines, line_ranges).select(
            "file_id", "line_no", "line_text", nodes
        )
        return materialize_as_table(parsed_df) if self._read_again else parsed_df


def get_file_formats(files: DataFrame) -> Sequence[str]:
    """Return the supported formats present in ``files``, defaulting to CSV.

    Most feeds use a single format, which halves the size of every downstream plan.
    """
    present_formats = {
        row.file_format for row in files.select("file_format").distinct().collect()
    }
    return [name for name in FORMATS if name in present_formats] or FORMATS[:1]


def describe_files(contents: FileContents) -> DataFrame:
    """Return each file's layout based only on its first line.

    For a CSV file with a header, ``raw_names`` holds the header fields and ``columns`` the distinct names,
    trimmed and upper-cased. A header with invalid quoting yields no names.
    """
    files = contents.files
    is_csv = F.col("file_format") == "csv"
    max_header_line_no = files.filter(is_csv).select(F.max("first_line_no")).scalar()
    header_candidates = contents.lines.filter(F.col("line_no") <= max_header_line_no)
    files_with_headers = files.join(
        header_candidates.selectExpr(
            "file_id", "line_no AS first_line_no", "line_text"
        ),
        _HEADER_KEY,
        "left",
    )

    # Spark sizes partitions by bytes and headers compress well, so repartition to avoid processing all layouts in one task.
    repartitioned_df = files_with_headers.repartition(
        files.sparkSession.sparkContext.defaultParallelism, F.hash("file_id")
    )
    raw_names = F.when(
        is_csv & F.isnotnull("line_text"),
        F.coalesce(split_csv(F.col("line_text")), F.array()),
    )
    layouts = evaluate_once(repartitioned_df, raw_names=raw_names).drop("line_text")
    return layouts.withColumn("columns", F.array_distinct(_normalize_header_names()))


def _normalize_header_names() -> Column:
    return F.transform("raw_names", normal_name)


def observe_columns(contents: FileContents) -> DataFrame:
    """Like ``describe_files``, but also scan all JSON records to infer each JSON file's ``columns``.

    These are the dotted paths of all non-object values in any well-formed record, sorted by name.
    """
    json_names = (
        contents.json_lines.select("file_id", F.explode("_nodes.paths").alias("path"))
        .distinct()
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_set(normal_name(F.col("path")))).alias("_json_names")
        )
    )
    layouts = describe_files(contents).join(json_names, "file_id", "left")
    return layouts.withColumn(
        "columns", F.coalesce("columns", "_json_names", F.array())
    ).drop("_json_names")


def select_layout_columns(
    layouts: DataFrame, names: Column | Sequence[str]
) -> DataFrame:
    """Prune each layout to the columns in ``names``, in that order. Layouts with unknown columns get all ``names``."""
    requested_columns = (
        names if isinstance(names, Column) else F.lit(list(names)).cast("array<string>")
    )
    return layouts.withColumn(
        "columns",
        F.coalesce(F.array_intersect(requested_columns, "columns"), requested_columns),
    )


def sort_layout_columns(layouts: DataFrame) -> DataFrame:
    """Sort each layout's columns by code point."""
    return layouts.withColumn("columns", F.sort_array("columns"))


def join_layouts(df: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join rows that have ``file_id`` and ``line_no`` to their file's layout.

    A small layouts table is broadcast to avoid shuffling the rows. Otherwise, joining on blocks of
    consecutive lines distributes a very large file across many tasks.
    """
    block_size = get_hot_row_threshold(df.sparkSession)
    block_ids = F.explode(
        F.expr(
            f"sequence(first_line_no div {block_size}, last_line_no div {block_size})"
        )
    )
    layouts_by_block = broadcast_if_small(layouts.withColumn("_block", block_ids))
    rows_by_block = df.withColumn("_block", F.expr(f"line_no div {block_size}"))
    return rows_by_block.join(layouts_by_block, ["file_id", "_block"]).drop("_block")


def _places() -> Column:
    """Return the zero-based index at which each of ``columns`` first occurs in a line's ``_names``, or -1 if missing."""
    lookup_indices = F.transform(
        "columns", lambda name: F.array_position("_names", name).cast("int") - 1
    )
    identity_indices = F.expr(
        "IF(columns = _names AND size(_names) > 0, sequence(0, size(_names) - 1), NULL)"
    )
    return F.coalesce(identity_indices, lookup_indices)


def _parse_csv_records(layouts: DataFrame, contents: FileContents) -> DataFrame:
    """Parse CSV lines into records, converting empty fields to null.

    Most lines have no empty fields and need no projection, so a fast path uses their split fields as is.
    """
    header_metadata = {
        "_places": _places(),
        "_is_whole": F.expr("columns = _names"),
        "n_expected": F.array_size("raw_names"),
    }
    indexed_layouts = (
        layouts.withColumn("_names", _normalize_header_names())
        .withColumns(header_metadata)
        .drop("_names", "raw_names")
    )
    df = join_layouts(contents.lines, indexed_layouts).filter("line_no > first_line_no")
    fields = F.col("_fields")

    parse_error = get_csv_error(fields, F.col("n_expected"))
    projected_values = F.transform(
        "_places", lambda index: F.when(fields[index] != "", fields[index])
    )
    values = F.when(
        F.col("_is_whole") & ~F.array_contains(fields, ""), fields
    ).otherwise(projected_values)
    return evaluate_once(
        df.withColumn("_fields", split_csv(F.col("line_text"))),
        problem=parse_error,
        values=F.when(parse_error.isNull(), values),
        n_fields=F.array_size(fields),
    ).drop("_places", "_is_whole", "_fields")


def _parse_json_records(layouts: DataFrame, contents: FileContents) -> DataFrame:
    """Parse JSON lines into records. A missing field has a null value and, unlike an explicit null, a null type."""
    nodes = F.col("_nodes")
    df = (
        join_layouts(contents.json_lines, layouts.drop("raw_names"))
        .withColumn("_names", F.transform(nodes["paths"], normal_name))
        .withColumn(
            "columns", F.coalesce("columns", F.sort_array(F.array_distinct("_names")))
        )
        .withColumn("_places", F.when(nodes.isNotNull(), _places()))
    )
    return evaluate_once(
        df,
        problem=F.when(nodes.isNull(), "bad_json"),
        values=F.transform("_places", lambda index: F.get(nodes["texts"], index)),
        json_types=F.transform(
            "_places", lambda index: F.get(nodes["json_types"], index)
        ),
    ).drop("_nodes", "_names", "_places")


def parse_file_records(
    layouts: DataFrame, contents: FileContents, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Parse files of the given formats into records, each with its layout and ``values``.

    A malformed record has a ``problem`` and no values. CSV records also have ``n_fields`` and
    ``n_expected``, and JSON records have ``json_types``. For duplicate field names, the first occurrence is used.
    """
    parsers = {"csv": _parse_csv_records, "json": _parse_json_records}
    parse_tasks = [
        partial(parsers[name], layouts.filter(F.col("file_format") == name), contents)
        for name in formats
    ]
    return union_all(run_concurrently(layouts.sparkSession, *parse_tasks))


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Keep the records that parsed successfully."""
    return records.filter(F.isnull("problem"))


def get_column_value(name: str) -> Column:
    """Return a record's value for the named column, or null if it has no such column."""
    return F.get("values", F.array_position("columns", name).cast("int") - 1)


def explode_cells(records: DataFrame, *keep: str, **parallel_arrays: str) -> DataFrame:
    """Explode records into one row per ``column_name`` and ``value``. Malformed records produce no rows.

    ``keep`` lists record columns to pass through. ``parallel_arrays`` maps output names to additional arrays
    aligned with ``columns``.
    """
    arrays = {"column_name": "columns", **parallel_arrays}
    exploded_df = records.select(
        *keep, *arrays.values(), F.posexplode("values").alias("_place", "value")
    )
    return exploded_df.selectExpr(
        *keep,
        *[f"{array}[_place] AS {name}" for name, array in arrays.items()],
        "value",
    )


def aggregate_by_file_column(
    records: DataFrame, aggregates: Mapping[str, Column], **parallel_arrays: str
) -> DataFrame:
    """Aggregate ``explode_cells`` output by file and column, and add ``row_count``, the file's well-formed record count.

    Every record is padded with a null column name. Counting that group gives the file's row count in the same
    pass, even when records have different columns.
    """
    padded_arrays = {
        name: F.expr(f"array_append({name}, string(NULL))")
        for name in ("columns", "values", *parallel_arrays.values())
    }
    return (
        explode_cells(records.withColumns(padded_arrays), "file_id", **parallel_arrays)
        .groupBy("file_id", "column_name")
        .agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
            F.count("*").alias("row_count"),
        )
        .withColumn("row_count", F.max("row_count").over(Window.partitionBy("file_id")))
        .filter(F.isnotnull("column_name"))
    )


def fill_absent_fields(records: DataFrame, fill_value: str = "") -> DataFrame:
    """Return a ``field_value`` per JSON record and file column, filling missing fields. Explicit nulls stay null."""
    is_absent = F.isnull("json_type")
    return explode_cells(records, "file_id", "line_no", json_type="json_types").select(
        "file_id",
        "line_no",
        "column_name",
        F.when(is_absent, fill_value).otherwise(F.col("value")).alias("field_value"),
        is_absent.alias("was_absent"),
    )
