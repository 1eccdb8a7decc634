"""Ordered per-key windows that stay parallel under data skew.

A plain ``Window.partitionBy(key).orderBy(time)`` sorts all rows of a key in one task. A timeline
range-partitions each hot key into consecutive *slices* and runs the window per slice. Each slice's boundary
values (the last preceding value, the first following value and the preceding row count) are computed in a
table with one row per slice and joined back. Keys that are not hot form a single slice, and without hot
keys the query plan is identical to the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeweir.functions.columns import bind, column, pack_struct, quoted
from lakeweir.operators.skew import HotKeys
from lakeweir.session import materialize

_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _get_previous_non_null(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _get_next_non_null(name: str, window: WindowSpec) -> Column:
    """Return the next non-null value using ``lead``, since an unbounded following frame is rescanned for every row."""
    return F.expr(f"lead({name}) ignore nulls").over(window)


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, by binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def search(target: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_array, offset + stride - 1) <= target, offset + stride
            ).otherwise(offset)

        return F.aggregate(strides, F.lit(0), advance)

    return bind(value, search)


@dataclass(frozen=True, eq=False)
class Timeline:
    """The sort order within each key, and the slice assignment for rows of hot keys.

    ``order`` is ascending with nulls first, and should end in a tie-breaker. Slices affect only load balancing,
    never results, so a timeline planned on a job's input can be reused in all downstream steps.
    """

    hot: HotKeys
    order: tuple[str, ...]
    slice_no: Column | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> Timeline:
        """Detect the hot keys of ``df``, unless provided, and choose their split points.

        One in every ``rows_per_piece`` hot rows is sampled by hash as a split point. Slices therefore follow
        the distribution of rows over time, and the number of split points stays bounded as the data grows.
        """
        hot = HotKeys.find(df, keys) if hot is None else hot
        if not hot:
            return cls(hot, tuple(order))
        sort_columns = [hot.key_hash, *map(column, order)]
        sort_key = F.struct(
            *[part.alias(f"part{index}") for index, part in enumerate(sort_columns)]
        )
        sort_keys_df = df.filter(hot.is_hot).select(sort_key.alias("point"))
        sampled_df = sort_keys_df.filter(
            F.pmod(F.xxhash64("point"), F.lit(hot.rows_per_piece(df.sparkSession))) == 0
        )
        json_points = [
            row[0]
            for row in sampled_df.select(F.to_json("point", _MICROSECOND_FORMATS))
            .distinct()
            .collect()
        ]
        if not json_points:
            return cls(hot, tuple(order))
        array_type = sort_keys_df.select(F.array("point")).schema[0].dataType
        split_points = F.sort_array(
            F.from_json(
                F.lit("[" + ",".join(json_points) + "]"),
                array_type,
                _MICROSECOND_FORMATS,
            )
        )
        return cls(
            hot,
            tuple(order),
            F.when(
                hot.is_hot, _bisect_right(split_points, len(json_points), sort_key)
            ).otherwise(0),
        )

    @property
    def keys(self) -> tuple[str, ...]:
        return self.hot.keys

    def reordered(self, df: DataFrame, order: Sequence[str]) -> Timeline:
        """Return a timeline with the same keys and a different sort order."""
        return self.plan(df, self.keys, order, self.hot)

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, Timeline], DataFrame]
    ) -> DataFrame:
        """Apply a transformation that chains several ``annotate`` calls.

        Each call rescans the hot rows, so they are checkpointed and transformed separately. All other
        keys use plain windows that share a single shuffle.
        """
        if self.slice_no is None:
            return transform(df, self)
        non_hot_df = transform(
            df.filter(~self.hot.is_hot), Timeline(HotKeys(self.keys), self.order)
        )
        hot_df = materialize(
            df.filter(self.hot.is_hot).withColumn("_slice_no", self.slice_no)
        )
        return non_hot_df.unionByName(
            transform(hot_df, replace(self, slice_no=F.col("_slice_no"))).drop(
                "_slice_no"
            )
        )

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        position: str | None = None,
    ) -> DataFrame:
        """Add lag, lead and row number columns within each key.

        Args:
            previous: New columns, each the nearest non-null value of an expression among earlier rows.
                Pass a struct to read the immediately preceding row, or ``when(...)`` to skip rows.
            following: Like ``previous``, but for later rows.
            position: Name of a new column that numbers each key's rows from 1.
        """
        previous, following = previous or {}, following or {}
        input_df = df.withColumns({**previous, **following})
        window = self._window
        neighbors = {name: _get_previous_non_null(name, window) for name in previous}
        neighbors |= {name: _get_next_non_null(name, window) for name in following}
        row_numbers = (
            {position: F.row_number().over(window).cast("bigint")} if position else {}
        )
        if self.slice_no is None:
            return input_df.withColumns(neighbors | row_numbers)

        input_df = input_df.withColumns(
            {"_key": pack_struct(self.keys), "_slice": self.slice_no}
        )
        boundaries_df = self._borders(input_df, list(previous), list(following))
        neighbors = {
            name: F.coalesce(value, F.col("_border")[name])
            for name, value in neighbors.items()
        }
        row_numbers = {
            name: number + F.coalesce("_border.rows_before", F.lit(0))
            for name, number in row_numbers.items()
        }
        joined_df = input_df.join(
            F.broadcast(boundaries_df), ["_key", "_slice"], "left"
        )
        return joined_df.withColumns(neighbors | row_numbers).drop(
            "_key", "_slice", "_border"
        )

    @cached_property
    def _window(self) -> WindowSpec:
        slice_columns = [] if self.slice_no is None else ["_slice"]
        return Window.partitionBy(*map(quoted, self.keys), *slice_columns).orderBy(
            *map(quoted, self.order)
        )

    def _borders(
        self, df: DataFrame, lag_columns: list[str], lead_columns: list[str]
    ) -> DataFrame:
        """Compute the boundary values of each hot slice: at most one row per split point plus one per hot key."""

        def get_sort_key_if_not_null(name: str) -> Column:
            return F.when(F.col(name).isNotNull(), pack_struct(self.order))

        slice_summary_df = (
            df.filter(self.hot.is_hot)
            .groupBy("_slice", *map(quoted, self.keys))
            .agg(
                F.count("*").alias("_n_rows"),
                *[
                    F.max_by(name, get_sort_key_if_not_null(name)).alias(name)
                    for name in lag_columns
                ],
                *[
                    F.min_by(name, get_sort_key_if_not_null(name)).alias(name)
                    for name in lead_columns
                ],
            )
        )
        window = Window.partitionBy(*map(quoted, self.keys)).orderBy("_slice")
        boundary = F.struct(
            F.sum("_n_rows")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("rows_before"),
            *[_get_previous_non_null(name, window).alias(name) for name in lag_columns],
            *[_get_next_non_null(name, window).alias(name) for name in lead_columns],
        )
        return materialize(
            slice_summary_df.select(
                pack_struct(self.keys).alias("_key"),
                "_slice",
                boundary.alias("_border"),
            )
        )
