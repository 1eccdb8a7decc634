"""Global running totals that avoid shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, nested_lit
from lakeweir.session import materialize


def add_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over all preceding rows. The ``order_by`` ordering must have no ties.

    The input is range-partitioned and checkpointed, so keep it narrow. Only one total per partition is collected to
    the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (
                partition_totals.get(i, 0)
                for i in range(max(partition_totals, default=0))
            ),
            initial=0,
        )
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_total = F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))
    return partitioned.withColumn(
        output_col, nested_lit(offsets, "array<bigint>")[F.col("_range")] + local_total
    ).drop("_range")
