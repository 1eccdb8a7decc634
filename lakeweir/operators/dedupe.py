"""Finding and removing duplicate rows. A key may have any number of duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import column, pack_struct, quoted
from lakeweir.operators.skew import HotKeys, add_group_aggregates


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep each key's last row by ``order_by`` (nulls sort first), and add any per-key ``aggregates``.

    This is an aggregation rather than a window, so a hot key is reduced to one row per input partition
    before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*map(quoted, keys)).agg(
        F.max_by(pack_struct(value_columns), pack_struct(order_by)).alias("_last"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    select_exprs = [
        quoted(name) if name in keys else f"_last.{quoted(name)} AS {quoted(name)}"
        for name in df.columns
    ]
    return grouped.selectExpr(*select_exprs, *aggregates)


def dedupe_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_id: str,
    output_col: str = "kept_id",
) -> DataFrame:
    """Add to every row the id of the latest row for its key, breaking ties by the largest id.

    A row is a duplicate where ``output_col`` differs from its own ``row_id``. Use this rather than
    ``keep_last_per_key`` when the duplicates need to be quarantined.
    """
    return add_group_aggregates(
        df,
        keys,
        {output_col: F.max_by(row_id, pack_struct([*order_by, row_id]))},
        [row_id],
    )


def get_distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct rows, or the distinct combinations of ``columns`` if given."""
    return (df if columns is None else df.select(*map(column, columns))).distinct()


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], row_id: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key occurs more than once, with the group's size as ``n_rows``."""
    return add_group_aggregates(
        df, keys, {"n_rows": F.count("*")}, [row_id], hot_keys
    ).filter(F.col("n_rows") > 1)


def find_removed_rows(
    before: DataFrame, after: DataFrame, keep_counts: bool = False
) -> DataFrame:
    """Return the distinct rows in ``before`` but not ``after``, or with ``keep_counts`` every removed occurrence."""
    remaining = after.select(*map(column, before.columns))
    return (
        before.exceptAll(remaining)
        if keep_counts
        else before.distinct().subtract(remaining.distinct())
    )
