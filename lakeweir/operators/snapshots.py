"""Change detection between consecutive snapshots of a keyed dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.operators.timeline import Timeline


def link_snapshots(
    snapshots_df: DataFrame, timeline: Timeline, snapshot_column: str
) -> DataFrame:
    """Add ``previous_snapshot`` and ``next_snapshot`` to a DataFrame that has one row per snapshot."""
    snapshot = F.col(snapshot_column)
    return timeline.annotate(
        snapshots_df,
        previous={"previous_snapshot": snapshot},
        following={"next_snapshot": snapshot},
    )


def diff_snapshots(
    df: DataFrame,
    snapshot_column: str,
    key: str,
    value_column: str,
    order: Column,
    changed_label: str,
) -> DataFrame:
    """Return the keys added, removed or changed in each snapshot relative to the previous one.

    ``df`` must have the columns added by ``link_snapshots``. Duplicate keys within a snapshot resolve to the last
    row by ``order``. The result has the later snapshot, the key, ``previous_snapshot``, ``change_kind``
    (added, removed or ``changed_label``), ``old_value`` and ``new_value``.

    Each row is emitted as new for its own snapshot and as old for the next, so the diff needs only one aggregation.
    """
    sides = F.array(
        F.struct(snapshot_column, "previous_snapshot", F.lit(True).alias("is_new")),
        F.struct(
            F.col("next_snapshot").alias(snapshot_column),
            F.col(snapshot_column).alias("previous_snapshot"),
            F.lit(False).alias("is_new"),
        ),
    )
    is_new = F.col("is_new")
    old = F.col("old")
    new = F.col("new")
    comparison_df = (
        df.select(
            key,
            F.struct(order.alias("rank"), F.col(value_column).alias("value")).alias(
                "entry"
            ),
            F.inline(sides),
        )
        .filter(
            F.col(snapshot_column).isNotNull() & F.col("previous_snapshot").isNotNull()
        )
        .groupBy(snapshot_column, key, "previous_snapshot")
        .agg(
            F.max(F.when(~is_new, F.col("entry"))).alias("old"),
            F.max(F.when(is_new, F.col("entry"))).alias("new"),
        )
    )
    change_kinds = [
        ("added", old.isNull()),
        ("removed", new.isNull()),
        (changed_label, ~old["value"].eqNullSafe(new["value"])),
    ]
    return comparison_df.select(
        snapshot_column,
        key,
        "previous_snapshot",
        case_when(change_kinds).alias("change_kind"),
        old["value"].alias("old_value"),
        new["value"].alias("new_value"),
    ).filter(F.col("change_kind").isNotNull())
