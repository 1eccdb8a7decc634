"""Apply a batch of records to a stored SCD Type 2 history.

A history row has key columns, ``effective_ts``, ``expiration_ts``, ``current_yn`` and a ``version_id``
that breaks ties on ``effective_ts``. A batch record has the keys, ``effective_ts`` and a ``record_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import any_of, column, case_when
from lakeweir.functions.instants import truncate_timestamp
from lakeweir.operators import versions
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.operators.shape import truncate_timestamps, union_all
from lakeweir.operators.skew import HotKeys, join_lookup, prefilter_by_broadcast_keys
from lakeweir.operators.timeline import Timeline
from lakeweir.operators.versions import CURRENT_FLAG, EFFECTIVE_TS, STATE_COLUMN
from lakeweir.session import materialize

RECORD_ID = "record_id"
VERSION_ID = "version_id"

ACCEPTED_OUTCOMES = ("new", "update")
REJECTED_OUTCOMES = (
    "no_key",
    "no_event_time",
    "null_regression",
    "backdated",
    "same_instant",
)


@dataclass(frozen=True)
class HistorySpec:
    """Versioning rules for an SCD Type 2 table.

    Attributes:
        keys: The business key columns that identify an entity.
        tracked: The columns in which a change creates a new version.
        guarded: The columns that must not regress to null.
        regressions: ``last_known`` checks against every value set by the current version or an earlier
            record. ``previous`` compares only with the batch's preceding record, even a backdated one.
        repeats: ``adjacent`` allows an earlier state to recur as a new version; ``global`` does not.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    guarded: tuple[str, ...] = ()
    regressions: str = "last_known"
    repeats: str = "adjacent"


def _has_null_key(keys: Sequence[str]) -> Column:
    return any_of(column(key).isNull() for key in keys)


def has_key_and_event_time(keys: Sequence[str]) -> Column:
    """Return a condition matching valid records: those with non-null keys and a non-null event time."""
    return ~_has_null_key(keys) & F.col(EFFECTIVE_TS).isNotNull()


def _is_backdated(current_start: Column) -> Column:
    """Return a condition matching records at or before ``current_start``, at the second precision of versions."""
    return truncate_timestamp(F.col(EFFECTIVE_TS), "second") <= current_start


def is_marked_current() -> Column:
    """Return a condition matching history rows that are marked current and have a non-null ``effective_ts``."""
    return (F.col(CURRENT_FLAG) == "Y") & F.col(EFFECTIVE_TS).isNotNull()


def _filter_marked_current(history_df: DataFrame) -> DataFrame:
    return history_df.filter(is_marked_current())


def get_current_versions(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's current version, taking the latest if several rows are marked current."""
    return keep_last_per_key(
        _filter_marked_current(history_df), keys, [EFFECTIVE_TS, VERSION_ID]
    )


def filter_to_batch_keys(
    history_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the history rows whose key occurs in the batch. Pass ``hot_keys`` if the history may be skewed."""
    batch_keys_df = batch_df.select(*keys).dropna().distinct()
    return join_lookup(
        history_df,
        batch_keys_df,
        keys,
        [EFFECTIVE_TS, VERSION_ID],
        "left_semi",
        hot_keys or HotKeys(tuple(keys)),
    )


def _filter_against_current(
    batch_df: DataFrame, current_df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    current_starts_df = current_df.select(
        *keys, F.col(EFFECTIVE_TS).alias("_current_start")
    )
    return (
        join_lookup(
            batch_df.filter(has_key_and_event_time(keys)),
            current_starts_df,
            keys,
            [RECORD_ID],
        )
        .filter(condition)
        .drop("_current_start")
    )


def get_newer_records(
    batch_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the valid records that are newer than their key's current version."""
    return _filter_against_current(
        batch_df, current_df, keys, ~_is_backdated(F.col("_current_start"))
    )


def get_backdated_records(
    batch_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the valid records that are not newer than their key's current version, including replays."""
    return _filter_against_current(
        batch_df, current_df, keys, _is_backdated(F.col("_current_start"))
    )


def get_new_key_records(
    batch_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the valid records whose key has no current version."""
    return _filter_against_current(
        batch_df, current_df, keys, F.col("_current_start").isNull()
    )


def union_versions(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Union batch records and history rows by column name, flagging the batch records with ``is_record``."""
    return union_all(
        [
            batch_df.withColumn("is_record", F.lit(True)),
            history_df.withColumn("is_record", F.lit(False)),
        ]
    )


def _find_combined_hot_keys(
    batch_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    counted_in: str | None = None,
) -> HotKeys:
    if counted_in:
        return HotKeys.find(
            batch_df.select(*keys, counted_in).union(
                history_df.select(*keys, F.lit(1))
            ),
            keys,
            counted_in,
        )
    return HotKeys.find(batch_df.select(*keys).union(history_df.select(*keys)), keys)


def select_current_markers(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select only the history rows and columns that ``find_hot_keys`` reads."""
    return _filter_marked_current(history_df).select(*keys, EFFECTIVE_TS, CURRENT_FLAG)


def find_hot_keys(
    batch_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    counted_in: str | None = None,
) -> HotKeys:
    """Find the hot keys across the batch records and the history rows that are marked current.

    The batch may be pre-aggregated to one row per key, with ``counted_in`` naming its record count column.
    """
    return _find_combined_hot_keys(
        batch_df, _filter_marked_current(history_df), keys, counted_in
    )


def seed_with_current(
    batch_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> tuple[DataFrame, Timeline]:
    """Union the batch with only the history rows marked current, ordering those first within each key.

    Records can then read the current version as a preceding row, avoiding a join that a hot key could skew. Current
    rows for keys outside the batch are dropped here if the batch is small, otherwise after the timeline's single
    shuffle. Callers that have already filtered the history pass ``hot_keys`` to avoid rescanning the batch's keys.
    """
    current_df = _filter_marked_current(history_df)
    if hot_keys is None:
        current_df = prefilter_by_broadcast_keys(current_df, batch_df.select(*keys))
        hot_keys = find_hot_keys(batch_df, history_df, keys)
    seeded_df = union_versions(batch_df, current_df)
    order_by = ["is_record", EFFECTIVE_TS, VERSION_ID, RECORD_ID]
    return seeded_df, Timeline.plan(seeded_df, keys, order_by, hot_keys)


def compare_with_current(seeded_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Compare batch records with their current versions in the output of ``seed_with_current``.

    Records get ``has_current``, ``current_version_id`` and a ``backdated`` flag, set if they are not newer than the
    current version. ``is_carried`` is set on a history row if it is its key's current version and is followed by a
    valid record.
    """
    is_record = F.col("is_record")
    current_version = F.col("_seed")
    annotated_df = timeline.annotate(
        seeded_df,
        previous={"_seed": F.when(~is_record, F.struct(VERSION_ID, EFFECTIVE_TS))},
        following={"is_carried": F.when(F.col(EFFECTIVE_TS).isNotNull(), is_record)},
    )
    comparison_columns = {
        "has_current": current_version.isNotNull(),
        "current_version_id": current_version[VERSION_ID],
        "backdated": is_record
        & _is_backdated(current_version[EFFECTIVE_TS]).eqNullSafe(True),
        "is_carried": ~is_record & F.col("is_carried").eqNullSafe(True),
    }
    return annotated_df.withColumns(comparison_columns).drop("_seed")


def _assign_outcome(df: DataFrame, *flags: str) -> DataFrame:
    """Fill each record's null ``outcome`` with the name of its first true flag, then drop the flag columns."""
    outcome = F.when(
        F.col("is_record"), case_when((flag, F.col(flag)) for flag in flags)
    )
    return df.withColumn("outcome", F.coalesce("outcome", outcome)).drop(*flags)


def _route_seeded_rows(
    seeded: DataFrame, timeline: Timeline, spec: HistorySpec
) -> DataFrame:
    is_record = F.col("is_record")
    is_pending = F.col("outcome").isNull()
    start_ts = truncate_timestamp(F.col(EFFECTIVE_TS), "second")

    invalid_reason = case_when(
        [
            ("no_key", _has_null_key(spec.keys)),
            ("no_event_time", F.col(EFFECTIVE_TS).isNull()),
        ]
    )
    df = (
        compare_with_current(seeded, timeline)
        .filter("is_record OR is_carried")
        .withColumn("outcome", invalid_reason)
    )
    if spec.regressions == "previous":
        df = versions.flag_null_regressions(
            df, timeline, spec.guarded, "previous", is_record & is_pending
        )
        df = _assign_outcome(df, "null_regression", "backdated")
    else:
        is_eligible = is_pending & ~F.col("backdated")
        df = versions.flag_null_regressions(
            df, timeline, spec.guarded, spec.regressions, is_eligible
        )
        df = _assign_outcome(df, "backdated", "null_regression")
    df = _assign_outcome(
        versions.flag_same_instant(df, timeline, start_ts, is_pending), "same_instant"
    )
    dedupe_timeline = versions.build_dedupe_timeline(
        seeded, timeline, [STATE_COLUMN], spec.repeats
    )
    df = _assign_outcome(
        versions.flag_unchanged(df, dedupe_timeline, [STATE_COLUMN], is_pending),
        "unchanged",
    )

    df = versions.close_intervals(df, timeline, start_ts, among=is_pending)
    default_outcome = case_when(
        [("carried", ~is_record), ("update", F.col("has_current"))], "new"
    )
    return df.withColumn("outcome", F.coalesce("outcome", default_outcome)).drop(
        "is_carried", "has_current"
    )


def route_changes(
    batch_df: DataFrame,
    history_df: DataFrame,
    spec: HistorySpec,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Assign an outcome to every batch record and every affected current version.

    A record's ``outcome`` is one of ``ACCEPTED_OUTCOMES``, one of ``REJECTED_OUTCOMES``, or ``unchanged``. The
    current version of each key with a valid record is included as ``carried``. Accepted and carried rows get the
    ``expiration_ts`` and ``current_yn`` that they will have once the batch is applied. For ``hot_keys``, see
    ``seed_with_current``.
    """
    seeded_df, timeline = seed_with_current(batch_df, history_df, spec.keys, hot_keys)
    return versions.run_steps(
        seeded_df,
        timeline,
        partial(_route_seeded_rows, spec=spec),
        spec.tracked,
        uses=spec.guarded,
    )


def extract_change_set(
    routed_df: DataFrame, columns_to_truncate: Sequence[str] = (EFFECTIVE_TS,)
) -> DataFrame:
    """Extract the change set from routed rows: the new versions and the carried current versions."""
    changes_df = routed_df.filter(F.col("outcome").isin(*ACCEPTED_OUTCOMES, "carried"))
    changes_df = truncate_timestamps(
        changes_df, columns_to_truncate, "second", where=F.col("is_record")
    )
    return changes_df.drop("is_record", "outcome", "current_version_id")


def extract_rejects(routed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the rejected records from routed rows, with the given columns and a ``reject_reason``."""
    return routed_df.filter(F.col("outcome").isin(*REJECTED_OUTCOMES)).select(
        *columns, F.col("outcome").alias("reject_reason")
    )


def rebuild_affected_history(
    batch_df: DataFrame, history_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Rebuild the affected keys' history with every valid record in event-time order, including late arrivals.

    All rows for those keys are returned, with ``is_kept`` marking the ones that belong to the new history.
    A stored version takes precedence among rows with the same start time. Unchanged records are not kept.
    """
    valid_df = batch_df.filter(has_key_and_event_time(spec.keys)).withColumn(
        "_time", F.col(EFFECTIVE_TS)
    )
    stored_df = history_df.withColumn("_wins_ties", F.lit(True))
    order_by = [EFFECTIVE_TS, "_wins_ties", VERSION_ID, "_time", RECORD_ID]

    def rebuild_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = versions.flag_same_instant(df, timeline, F.col(EFFECTIVE_TS))
        is_eligible = F.col(EFFECTIVE_TS).isNotNull() & ~F.col("same_instant")
        df = versions.flag_unchanged(df, timeline, [STATE_COLUMN], is_eligible)
        df = df.withColumn(
            "is_kept", is_eligible & ~(F.col("is_record") & F.col("unchanged"))
        )
        return versions.close_intervals(df, timeline, among=F.col("is_kept")).drop(
            "same_instant", "unchanged"
        )

    hot_keys = _find_combined_hot_keys(valid_df, stored_df, spec.keys)
    affected_df = filter_to_batch_keys(stored_df, valid_df, spec.keys, hot_keys)
    df = union_versions(
        truncate_timestamps(valid_df, [EFFECTIVE_TS], "second"),
        materialize(affected_df) if hot_keys else affected_df,
    )
    timeline = Timeline.plan(df, spec.keys, order_by, hot_keys)
    return versions.run_steps(
        df, timeline, rebuild_versions, spec.tracked, uses=["is_record"]
    ).drop("_time", "_wins_ties")
