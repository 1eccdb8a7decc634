"""Load auditing: backfill gaps, the downstream impact of missed loads, and exports gated on freshness."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeweir.functions.instants import local_date
from lakeweir.operators import catalog
from lakeweir.operators.catalog import TABLE_KEY
from lakeweir.operators.graph import find_nearest_origin
from lakeweir.operators.metrics import check_freshness
from lakeweir.session import materialize
from lakeweir.sources.files import scan_batches
from lakeweir.sources.local import create_local_df
from lakeweir.sources.sinks import export_dated

BUSINESS_ZONE = "America/Chicago"


class ExportResult(NamedTuple):
    """The export's output folder (``None`` if skipped) and the location to pass to the downstream job, if any."""

    folder: str | None
    hand_over: str | None


def export_if_fresh(
    df: DataFrame,
    audit_df: DataFrame,
    source_table: tuple[str, str],
    root: str,
    run_time: datetime,
    pass_downstream: bool = False,
    time_zone: str = BUSINESS_ZONE,
) -> ExportResult:
    """Export ``df`` to the run date's folder, but only if ``source_table`` was loaded on that date.

    A retry on the same date overwrites only that folder.
    """
    expected_df = create_local_df(
        df.sparkSession, [source_table], "schema_name string, table_name string"
    )
    loads_df = audit_df.filter(
        (F.col("schema_name") == source_table[0])
        & (F.col("table_name") == source_table[1])
    )
    if not check_freshness(loads_df, expected_df, run_time, time_zone).first().is_fresh:
        return ExportResult(None, None)
    folder = export_dated(df, root, run_time, time_zone)
    return ExportResult(folder, folder if pass_downstream else None)


def read_exports(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the exports for all dates, with ``export_date`` as the first column."""
    return scan_batches(
        spark, root, StructType([StructField("export_date", StringType()), *schema])
    )


def find_load_gaps(audit_df: DataFrame, time_zone: str = BUSINESS_ZONE) -> DataFrame:
    """List each table's date ranges with no finished load, up to the latest load date across all tables.

    Loads are deduplicated by date first, so a table's window partition has at most one row per calendar day.
    """
    finished_loads_df = audit_df.filter(F.isnotnull("load_end_time")).withColumn(
        "day", local_date(F.col("load_end_time"), time_zone)
    )
    max_load_date = F.col("horizon")
    next_load_date = F.lead("day").over(Window.partitionBy(*TABLE_KEY).orderBy("day"))
    return (
        finished_loads_df.select(*TABLE_KEY, "day")
        .distinct()
        .withColumn("horizon", finished_loads_df.agg(F.max("day")).scalar())
        .withColumn("gap_end", F.coalesce(F.date_sub(next_load_date, 1), max_load_date))
        .filter(F.col("gap_end") > F.col("day"))
        .select(
            *TABLE_KEY,
            F.date_add("day", 1).alias("gap_start"),
            "gap_end",
            F.date_diff("gap_end", "day").alias("n_days"),
            (F.col("gap_end") == max_load_date).alias("still_open"),
        )
    )


def find_stale_downstream_tables(
    stale_tables_df: DataFrame, assets_df: DataFrame, relations_df: DataFrame
) -> DataFrame:
    """Find all tables directly or transitively downstream of a stale table, each with its nearest stale source."""
    table_node = F.struct(*TABLE_KEY).alias("node")
    column_tables_df = materialize(
        catalog.join_columns_to_tables(assets_df, relations_df)
        .select("column_id", table_node)
        .distinct()
    )
    return find_nearest_origin(
        stale_tables_df.select(table_node),
        catalog.build_lineage_edges(relations_df, column_tables_df),
    ).selectExpr(
        "node.*",
        "hops",
        "origin.schema_name AS cause_schema",
        "origin.table_name AS cause_table",
    )
