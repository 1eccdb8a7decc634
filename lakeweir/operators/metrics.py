"""Run reconciliation metrics and count-based data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import pack_struct
from lakeweir.functions.instants import date_in_zone, timestamp_lit, local_date
from lakeweir.operators.history import ACCEPTED_OUTCOMES, REJECTED_OUTCOMES

MAX_REJECT_SHARE = 0.2


def exceeds_share(
    count: Column, total: Column, threshold: float = MAX_REJECT_SHARE
) -> Column:
    """Return whether ``count`` is strictly greater than ``threshold * total``, using exact integer arithmetic."""
    ratio = Fraction(str(threshold))
    return count * ratio.denominator > total * ratio.numerator


def check_reject_rate(
    labelled_df: DataFrame, group_by: Sequence[str], threshold: float = MAX_REJECT_SHARE
) -> DataFrame:
    """Count ``n_rows`` and ``n_rejected`` per group, and set ``failed`` if the reject rate exceeds ``threshold``.

    Also supports streaming DataFrames.
    """
    counts = labelled_df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), F.count("reject_reason").alias("n_rejected")
    )
    return counts.withColumn(
        "failed", exceeds_share(F.col("n_rejected"), F.col("n_rows"), threshold)
    )


def _count_valid() -> Column:
    return F.count_if(F.col("reject_reason").isNull())


def check_any_valid(labelled_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` and ``n_valid`` per group, and set ``failed`` if every row was rejected."""
    counts = labelled_df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), _count_valid().alias("n_valid")
    )
    return counts.withColumn("failed", F.col("n_valid") == 0)


def summarize_validation(
    labelled_df: DataFrame, group_by: Sequence[str], reason_columns: Mapping[str, str]
) -> DataFrame:
    """Count files, lines, rejects by reason and valid lines per group, and set ``failed`` if no line is valid.

    ``reason_columns`` maps each ``reject_reason`` to the name of its count column.
    """
    counts = {"n_lines": F.count("*")}
    counts |= {
        name: F.count_if(F.col("reject_reason") == reason)
        for reason, name in reason_columns.items()
    }
    counts["n_kept"] = _count_valid()
    file_counts = labelled_df.groupBy(*group_by, "source_file").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    summary = file_counts.groupBy(*group_by).agg(
        F.count("*").alias("n_files"), *[F.sum(name).alias(name) for name in counts]
    )
    return summary.withColumn("failed", F.col("n_kept") == 0)


def count_changes(
    routed_df: DataFrame, group_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """For each group, count routed records by outcome and the distinct keys with a new version."""
    outcome = F.col("outcome")
    return (
        routed_df.filter("is_record")
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_records"),
            *[
                F.count_if(outcome == name).alias(f"n_{name}")
                for name in (*ACCEPTED_OUTCOMES, "unchanged", "backdated")
            ],
            F.count_if(
                outcome.isin(*REJECTED_OUTCOMES) & (outcome != "backdated")
            ).alias("n_other_rejects"),
            F.count_distinct(
                F.when(outcome.isin(*ACCEPTED_OUTCOMES), pack_struct(keys))
            ).alias("n_keys_changed"),
        )
    )


def check_freshness(
    audit_log: DataFrame, expected_tables: DataFrame, as_of: datetime, time_zone: str
) -> DataFrame:
    """Check whether each expected table finished a load at or before ``as_of``, on the same date in ``time_zone``.

    ``expected_tables`` has one row per table, and its columns are the join keys to ``audit_log``.
    """
    as_of_date = F.lit(date_in_zone(as_of, time_zone).isoformat()).cast("date")
    load_end_time = F.col("load_end_time")
    load_stats = (
        audit_log.filter(load_end_time <= timestamp_lit(as_of))
        .groupBy(*expected_tables.columns)
        .agg(
            F.count_distinct(
                F.when(
                    local_date(load_end_time, time_zone) == as_of_date, F.col("load_id")
                )
            ).alias("n_loads_today"),
            F.max(load_end_time).alias("last_load_end"),
        )
    )
    return (
        expected_tables.join(load_stats, expected_tables.columns, "left")
        .fillna(0, ["n_loads_today"])
        .select(
            *expected_tables.columns,
            "n_loads_today",
            (F.col("n_loads_today") > 0).alias("is_fresh"),
            "last_load_end",
            F.date_diff(
                as_of_date, local_date(F.col("last_load_end"), time_zone)
            ).alias("days_behind"),
        )
    )
