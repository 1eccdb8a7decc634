"""Hot key detection, with skew-aware joins and group aggregates.

One key may hold a third of all rows: a placeholder phone number, one huge file, one event sent a billion
times. Aggregations tolerate this skew, because Spark partially aggregates each partition before the shuffle.
Windows do not, and neither does a join back to an aggregate, which adaptive query execution cannot split.
These operators count rows per key first and apply skew handling only to the hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeweir.functions.columns import column, pack_struct, quoted
from lakeweir.session import materialize

HOT_ROWS_SETTING = "spark.lakeweir.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

BROADCAST_BYTES_SETTING = "spark.lakeweir.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def get_hot_row_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never treated as hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The keys of a DataFrame that have too many rows for one task, identified by hash.

    Hot keys affect only partitioning. Results are the same for any set of hashes, so a hash collision
    is harmless, and keys detected in a job's input can be reused for any DataFrame derived from it.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    n_rows: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], counted_in: str | None = None
    ) -> HotKeys:
        """Detect hot keys by counting rows per key, or by summing precomputed counts in the ``counted_in`` column.

        Counting reads only the key columns. A key is hot if its row count exceeds both the threshold and the
        average shuffle partition size. Hot keys therefore cannot outnumber partitions, so at most that many
        hashes are collected.
        """
        n_partitions = _get_shuffle_partitions(df.sparkSession)
        row_count = F.sum(counted_in) if counted_in else F.count("*")
        candidates = (
            df.groupBy(cls(tuple(keys)).key_hash)
            .agg(row_count.alias("count"))
            .filter(f"count > {get_hot_row_threshold(df.sparkSession)}")
            .orderBy(F.desc("count"))
            .take(n_partitions)
        )
        avg_partition_rows = (
            df.agg(row_count).first()[0] / n_partitions if candidates else 0
        )
        hot_counts = {
            key_hash: n_rows
            for key_hash, n_rows in candidates
            if n_rows > avg_partition_rows
        }
        return cls(tuple(keys), tuple(hot_counts), sum(hot_counts.values()))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def key_hash(self) -> Column:
        return F.xxhash64(pack_struct(self.keys))

    @cached_property
    def is_hot(self) -> Column:
        return self.key_hash.isin(*self.hashes)

    def rows_per_piece(self, spark: SparkSession) -> int:
        """Return the target row count per hot key split, keeping splits small but limited to a few per partition."""
        max_splits = max(1024, 4 * _get_shuffle_partitions(spark))
        return max(1, get_hot_row_threshold(spark) // 8, self.n_rows // max_splits)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, measured as JSON, is within the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").collect()[
            0
        ][0]
        <= max_bytes
    )


def hint_broadcast_by_size(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame fits the broadcast limit, otherwise a sort-merge join.

    Adaptive query execution would also detect this, but only after starting to shuffle the other side.
    """
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and apply ``hint_broadcast_by_size``."""
    return hint_broadcast_by_size(materialize(df))


def prefilter_by_broadcast_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a semi join on ``keys_df``, if ``keys_df`` is small enough to broadcast.

    Otherwise ``df`` is returned unfiltered, so use this only to optimize a later step that drops the same rows.
    """
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one row per key, using null-safe equality.

    Rows of a hot key are salted by the hash of ``salt_columns``, which should distinguish them. Only
    the lookup rows of hot keys are replicated, once per salt value.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    left = df.withColumn("_key", pack_struct(keys))
    right = table.withColumn("_key", pack_struct(keys))
    if not hot:
        return left.join(right.drop(*keys), "_key", how).drop("_key")
    n_salts = max(2, hot.n_rows // hot.rows_per_piece(df.sparkSession))
    salt = F.pmod(F.hash(pack_struct(salt_columns)), F.lit(n_salts))
    left = left.withColumn("_salt", F.when(hot.is_hot, salt).otherwise(0))
    right = right.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(hot.is_hot, n_salts - 1).otherwise(0))),
    )
    return left.join(right.drop(*keys), ["_key", "_salt"], how).drop("_key", "_salt")


def add_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row.

    Without hot keys this uses a single window. With hot keys, groups are pre-aggregated and joined back
    with ``join_lookup``. ``hot`` may have been detected on a subset of ``keys``.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    if not hot:
        window = Window.partitionBy(*map(quoted, keys))
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    agg_df = df.groupBy(*map(quoted, keys)).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return join_lookup(df, agg_df, keys, salt_columns, "inner", hot)


def add_group_max(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the per-key maximum of ``value_column`` to every row."""
    return add_group_aggregates(
        df, keys, {output_column: F.max(column(value_column))}, df.columns, hot
    )
