"""Column transformations: flattening, renaming, casting, cleaning and adding audit columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from lakeweir.functions.columns import column, quoted
from lakeweir.functions.instants import truncate_timestamp, timestamp_lit, utc_date
from lakeweir.functions.text import WHITESPACE, clean_text
from lakeweir.functions.values import try_parse_as
from lakeweir.operators.skew import HotKeys
from lakeweir.operators.timeline import Timeline

YEAR_COLUMN = "year_effective_timestamp"
MONTH_COLUMN = "month_effective_timestamp"


@dataclass(frozen=True)
class Run:
    """The ID and time of the run that modifies a table, passed explicitly to keep results reproducible."""

    run_id: str
    run_time: datetime
    zone: str = "America/Chicago"

    @property
    def batch_id(self) -> str:
        """The UTC run time formatted as ``yyyyMMddHHmmss``, used to name this run's directories."""
        return f"{self.run_time.astimezone(UTC):%Y%m%d%H%M%S}"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every downstream filter on it, which can mean parsing a
    line dozens of times. It does not inline through generators, so one is used as an optimization barrier.
    """
    names = ", ".join(map(quoted, columns))
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}")
    return df.toDF(*names)


def flatten_paths(
    df: DataFrame, paths: Iterable[Sequence[str]], sep: str = "_"
) -> DataFrame:
    """Select nested fields as top-level columns, named by joining each path with ``sep``. A null parent yields null."""
    return df.selectExpr(
        *[
            f"{'.'.join(map(quoted, path))} AS {quoted(sep.join(path))}"
            for path in paths
        ]
    )


def _iter_leaf_paths(
    path: tuple[str, ...], data_type: DataType, depth: int | None
) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, StructType) and (depth is None or len(path) <= depth):
        for child in data_type:
            yield from _iter_leaf_paths((*path, child.name), child.dataType, depth)
    else:
        yield path


def flatten_structs(
    df: DataFrame, sep: str = ".", depth: int | None = None
) -> DataFrame:
    """Flatten structs into ``parent.child`` columns, up to ``depth`` levels (unlimited by default)."""
    flattened_df = flatten_paths(df, _iter_leaf_paths((), df.schema, depth), sep)
    return _rename_columns(flattened_df, flattened_df.columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``, dropping extra columns and filling missing ones with null."""
    source_types = {
        field.name.lower(): field.dataType for field in df.schema.toNullable()
    }
    casts = {
        field.name: (
            column(field.name) if field.name.lower() in source_types else F.lit(None)
        ).cast(field.dataType)
        for field in schema.toNullable()
        if source_types.get(field.name.lower()) != field.dataType
    }
    typed_df = df.withColumns(casts) if casts else df
    return (
        typed_df
        if typed_df.columns == schema.names
        else typed_df.selectExpr(*map(quoted, schema.names))
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, ignoring names that are not in the DataFrame."""
    return _rename_columns(df, [mapping.get(name, name) for name in df.columns])


def normalize_column_names(df: DataFrame, case: str = "upper") -> DataFrame:
    """Trim column names and convert them to ``upper`` or ``lower`` case. Raises ``ValueError`` if names collide."""
    convert_case = {"upper": str.upper, "lower": str.lower}[case]
    return _rename_columns(
        df, [convert_case(name.strip(WHITESPACE)) for name in df.columns]
    )


def cast_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as 64-bit integers. Invalid or out-of-range values become null."""
    return df.withColumns(
        {name: try_parse_as(column(name), "bigint") for name in columns}
    )


def cast_timestamps(
    df: DataFrame, columns: Iterable[str], pattern: str | None = None
) -> DataFrame:
    """Parse string columns as timestamps, using ISO 8601 or a Spark datetime ``pattern``. Invalid values become null."""

    def parse_timestamp(text: Column) -> Column:
        return (
            try_parse_as(text, "timestamp")
            if pattern is None
            else F.try_to_timestamp(text, F.lit(pattern))
        )

    return df.withColumns({name: parse_timestamp(column(name)) for name in columns})


def effective_time(df: DataFrame, candidates: Sequence[str], output: str) -> DataFrame:
    """Set ``output`` to the first non-null timestamp among the ``candidates`` columns."""
    return df.withColumn(output, F.coalesce(*map(column, candidates)))


def encode_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Encode true as ``'Y'`` and any other non-null value as ``'N'``. Null means unspecified and is preserved."""
    sql_template = "CASE WHEN CAST({0} AS STRING) = 'true' THEN 'Y' WHEN {0} IS NOT NULL THEN 'N' END"
    return df.withColumns(
        {name: F.expr(sql_template.format(quoted(name))) for name in columns}
    )


def clean_strings(
    df: DataFrame, policy: str = "non_printable", keep: Sequence[str] = ()
) -> DataFrame:
    """Trim and clean all string columns except those in ``keep``. See ``functions.text.clean_text`` for the policies."""
    string_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in keep
    ]
    return df.withColumns(
        {name: clean_text(column(name), policy) for name in string_columns}
    )


def split_lines(df: DataFrame, text_column: str) -> DataFrame:
    """Split a text column on LF into one row per line, replacing it with a 1-based ``line_no`` and ``line_text``."""
    lines = df.select(
        "*",
        F.posexplode(F.split(column(text_column), "\n")).alias("line_no", "line_text"),
    )
    return lines.withColumn("line_no", F.col("line_no") + 1).drop(text_column)


def add_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Set the update and creation audit columns from ``run``, preserving existing creation values.

    The warehouse stores audit timestamps as wall-clock time in the run's time zone, at second precision.
    """
    run_id = F.lit(run.run_id)
    run_time = truncate_timestamp(
        F.from_utc_timestamp(timestamp_lit(run.run_time), run.zone), "second"
    )
    creation_defaults = {"created_by": run_id, "record_created_ts": run_time}
    creation_columns = {
        name: F.coalesce(name, value) if name in df.columns else value
        for name, value in creation_defaults.items()
    }
    return df.withColumns(
        {**creation_columns, "update_by": run_id, "record_update_ts": run_time}
    )


def truncate_timestamps(
    df: DataFrame, columns: Iterable[str], unit: str, where: Column | None = None
) -> DataFrame:
    """Truncate timestamp columns to ``unit`` in UTC, optionally only in rows matching ``where``."""

    def truncate(ts: Column) -> Column:
        return (
            truncate_timestamp(ts, unit)
            if where is None
            else F.when(where, truncate_timestamp(ts, unit)).otherwise(ts)
        )

    return df.withColumns({name: truncate(column(name)) for name in columns})


def add_calendar_columns(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add a timestamp's UTC year and month, which determine the storage layout of history tables."""
    day = utc_date(column(timestamp_column))
    return df.withColumns({YEAR_COLUMN: F.year(day), MONTH_COLUMN: F.month(day)})


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output: str,
    within: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or partitioned by ``within``. Scales to groups of any size.

    Groups are counted first to detect skew, unless ``hot_keys`` is provided.
    """
    keyed_df = df.withColumn("_all", F.lit(0))
    return (
        Timeline.plan(keyed_df, within or ["_all"], order_by, hot_keys)
        .annotate(keyed_df, position=output)
        .drop("_all")
    )
