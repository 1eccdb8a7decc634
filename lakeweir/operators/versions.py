"""Transformations that build SCD Type 2 versions from each key's ordered rows.

Each step takes a ``Timeline``, so all steps share one shuffle by key and hot keys are split across tasks.
Where a step takes ``among``, only rows that meet the condition are compared, and the others stay in
the DataFrame. That lets a job label every record in one pass instead of filtering and joining back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, any_of, column, pack_struct, quoted
from lakeweir.functions.instants import truncate_timestamp
from lakeweir.operators.timeline import Timeline

EFFECTIVE_TS = "effective_ts"
EXPIRATION_TS = "expiration_ts"
CURRENT_FLAG = "current_yn"
STATE_COLUMN = "_state"

# The gap between a version's expiration time and the next version's effective time.
VERSION_GAP = timedelta(milliseconds=1)


def run_steps(
    df: DataFrame,
    timeline: Timeline,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    tracked_columns: Sequence[str],
    uses: Sequence[str] = (),
) -> DataFrame:
    """Apply a series of window steps to a wide DataFrame, temporarily packing columns into structs.

    ``transform`` receives the key, order and validity columns, the columns in ``uses``, and the tracked columns as the
    ``STATE_COLUMN`` struct. All other columns are packed into a second struct. Spark copies a struct as one block of
    bytes, which halves the cost of sorting and windowing a 40-column row.
    """
    top_level_columns = [
        name
        for name in df.columns
        if name in (*timeline.keys, *timeline.order, *uses, EXPIRATION_TS, CURRENT_FLAG)
    ]
    struct_by_column = {
        name: STATE_COLUMN if name in tracked_columns else "_rest"
        for name in df.columns
        if name not in top_level_columns
    }
    passthrough_columns = [
        name for name, struct_name in struct_by_column.items() if struct_name == "_rest"
    ]
    packed_df = df.select(
        *map(quoted, top_level_columns),
        pack_struct(tracked_columns).alias(STATE_COLUMN),
        pack_struct(passthrough_columns).alias("_rest"),
    )
    result_df = timeline.apply(packed_df, transform)
    output_columns = [
        name
        for name in dict.fromkeys([*df.columns, *result_df.columns])
        if name not in (STATE_COLUMN, "_rest")
    ]
    return result_df.selectExpr(
        *[
            (
                f"{struct_by_column[name]}.{quoted(name)}"
                if name in struct_by_column
                else quoted(name)
            )
            for name in output_columns
        ]
    )


def _null_unless(among: Column | None, value: Column) -> Column:
    return value if among is None else F.when(among, value)


def flag_null_regressions(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    mode: str = "last_known",
    among: Column | None = None,
) -> DataFrame:
    """Add ``null_regression``, true when any of ``columns`` is null but previously had a value.

    ``previous`` mode checks only the preceding row. ``last_known`` mode checks all earlier rows.
    """
    if mode == "previous":
        previous = {"_before": _null_unless(among, pack_struct(columns))}
        prior_values = [F.col("_before")[name] for name in columns]
    elif mode == "last_known":
        previous = {
            f"_known_{index}": _null_unless(among, column(name))
            for index, name in enumerate(columns)
        }
        prior_values = [F.col(name) for name in previous]
    else:
        raise ValueError(f"Unknown mode {mode!r}; choose 'previous' or 'last_known'")
    has_regression = any_of(
        column(name).isNull() & value.isNotNull()
        for name, value in zip(columns, prior_values, strict=True)
    )
    return (
        timeline.annotate(df, previous=previous)
        .withColumn("null_regression", has_regression)
        .drop(*previous)
    )


def flag_same_instant(
    df: DataFrame, timeline: Timeline, start: Column, among: Column | None = None
) -> DataFrame:
    """Add ``same_instant``, true when a later row has the same ``start``, so this row would never take effect."""
    annotated_df = timeline.annotate(
        df, following={"_next_start": _null_unless(among, start)}
    )
    return annotated_df.withColumn(
        "same_instant", F.coalesce(F.col("_next_start") == start, F.lit(False))
    ).drop("_next_start")


def flag_unchanged(
    df: DataFrame,
    timeline: Timeline,
    tracked_columns: Sequence[str],
    among: Column | None = None,
) -> DataFrame:
    """Add ``unchanged``, true when the tracked columns match the previous row under null-safe equality."""
    state = pack_struct(tracked_columns)
    annotated_df = timeline.annotate(
        df, previous={"_state_before": _null_unless(among, state)}
    )
    return annotated_df.withColumn(
        "unchanged", state.eqNullSafe(F.col("_state_before"))
    ).drop("_state_before")


def build_dedupe_timeline(
    df: DataFrame, timeline: Timeline, tracked_columns: Sequence[str], mode: str
) -> Timeline:
    """Return a timeline that sorts each duplicate state directly after the row it duplicates.

    In ``adjacent`` mode only consecutive states are duplicates, so A, B, A gives three versions. In ``global``
    mode each state is unique per key, so the second A is a duplicate.
    """
    if mode not in ("adjacent", "global"):
        raise ValueError(f"Unknown mode {mode!r}; choose 'adjacent' or 'global'")
    return (
        timeline
        if mode == "adjacent"
        else timeline.reordered(df, [*tracked_columns, *timeline.order])
    )


def drop_same_instant(df: DataFrame, timeline: Timeline, start: Column) -> DataFrame:
    """Deduplicate rows by key and ``start``, keeping the last."""
    return (
        flag_same_instant(df, timeline, start)
        .filter("NOT same_instant")
        .drop("same_instant")
    )


def drop_unchanged(
    df: DataFrame,
    timeline: Timeline,
    tracked_columns: Sequence[str],
    mode: str = "adjacent",
) -> DataFrame:
    """Drop rows that duplicate an earlier state of their key; see ``build_dedupe_timeline`` for the modes."""
    flagged_df = flag_unchanged(
        df, build_dedupe_timeline(df, timeline, tracked_columns, mode), tracked_columns
    )
    return flagged_df.filter("NOT unchanged").drop("unchanged")


def number_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``version_no``, starting at 1 for each key."""
    return timeline.annotate(df, position="version_no")


def _derive_current_flag(next_value: Column) -> Column:
    return F.when(next_value.isNull(), "Y").otherwise("N")


def mark_current(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Set ``current_yn`` to ``'Y'`` on each key's last row and to ``'N'`` on the others."""
    annotated_df = timeline.annotate(df, following={"_has_next": F.lit(True)})
    return annotated_df.withColumn(
        CURRENT_FLAG, _derive_current_flag(F.col("_has_next"))
    ).drop("_has_next")


def close_intervals(
    df: DataFrame,
    timeline: Timeline,
    start: ColumnOrName = EFFECTIVE_TS,
    gap: timedelta = VERSION_GAP,
    among: Column | None = None,
) -> DataFrame:
    """Expire each version ``gap`` before the next one starts, leaving the latest open-ended and current."""
    annotated_df = timeline.annotate(
        df, following={"_next_start": _null_unless(among, column(start))}
    )
    next_start = F.col("_next_start")
    return annotated_df.withColumns(
        {
            EXPIRATION_TS: get_expiration_time(next_start, gap),
            CURRENT_FLAG: _derive_current_flag(next_start),
        }
    ).drop("_next_start")


def get_expiration_time(next_start: Column, gap: timedelta = VERSION_GAP) -> Column:
    """Return a version's expiration time, given the start time of the next version."""
    return next_start - F.expr(
        f"INTERVAL {gap // timedelta(microseconds=1)} MICROSECONDS"
    )


def add_update_time(
    df: DataFrame, timeline: Timeline, created_column: str, output_column: str
) -> DataFrame:
    """Set ``output_column`` to each row's last update time: the next row's creation time, or its own if there is none."""
    annotated_df = timeline.annotate(
        df, following={"_next_created": column(created_column)}
    )
    return annotated_df.withColumn(
        output_column, F.coalesce("_next_created", column(created_column))
    ).drop("_next_created")


def build_versions(
    events_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_columns: Sequence[str],
    grain: str | None = "second",
    gap: timedelta = VERSION_GAP,
    distinct: bool = False,
) -> DataFrame:
    """Build an SCD Type 2 history from events alone. The first column of ``order`` is the event time.

    Start times are truncated to ``grain``, keeping only the last event per key in each interval; with no
    grain, timestamps are used as is. Events that change no tracked column are dropped. The result adds
    ``version_no``, ``effective_ts``, ``expiration_ts`` and ``current_yn`` to the event columns.
    Set ``distinct`` if there may be exact duplicates, since no sort order can split identical rows across tasks.
    """
    start = truncate_timestamp(column(order[0]), grain) if grain else column(order[0])

    def apply_versioning(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = drop_same_instant(df, timeline, start) if grain else df
        return close_intervals(
            number_versions(drop_unchanged(df, timeline, [STATE_COLUMN]), timeline),
            timeline,
            start,
            gap,
        )

    timeline = Timeline.plan(events_df, keys, order)
    return run_steps(
        events_df.distinct() if distinct else events_df,
        timeline,
        apply_versioning,
        tracked_columns,
    ).withColumn(EFFECTIVE_TS, start)
