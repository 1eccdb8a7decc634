"""Load lineage manifests into a single table, track derivation changes and measure documentation coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.operators import governance
from lakeweir.operators.catalog import COLUMN_KEY, TABLE_KEY
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.operators.governance import NON_SENSITIVE, SENSITIVE
from lakeweir.operators.snapshots import diff_snapshots, link_snapshots
from lakeweir.operators.timeline import Timeline
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources.sinks import write_table

_MANIFEST_ORDER = ["modified_at", "file_path"]


def _get_valid_manifests(files_df: DataFrame) -> DataFrame:
    manifests_df = governance.parse_manifests(
        files_df.select(*TABLE_KEY, *_MANIFEST_ORDER, "file_text")
    )
    return manifests_df.filter(F.isnotnull("entries"))


def load_lineage(files_df: DataFrame, columns_df: DataFrame, root: str) -> DataFrame:
    """Write the lineage table and a report of unreadable manifests, and return the stored table."""
    manifests_df = materialize(governance.parse_manifests(files_df))
    unreadable_df = manifests_df.filter(F.isnull("entries")).select("file_path")
    lineage_df, _ = run_concurrently(
        files_df.sparkSession,
        lambda: write_table(
            governance.build_lineage_table(manifests_df, columns_df), f"{root}/lineage"
        ),
        lambda: unreadable_df.write.mode("overwrite").json(
            f"{root}/unreadable_manifests"
        ),
    )
    return lineage_df


def find_derivation_changes(files_df: DataFrame) -> DataFrame:
    """List the column derivations added, removed or changed by each readable manifest of a table."""
    timeline = Timeline.plan(files_df, TABLE_KEY, _MANIFEST_ORDER)
    entries_df = governance.explode_manifest_entries(
        link_snapshots(_get_valid_manifests(files_df), timeline, "file_path")
    )
    entry_order = F.col("entry_no")
    changes_df = diff_snapshots(
        entries_df,
        "file_path",
        "column_name",
        "transformation_logic",
        entry_order,
        "logic_changed",
    )
    return changes_df.toDF(
        "file_path",
        "column_name",
        "previous_path",
        "change_kind",
        "old_logic",
        "new_logic",
    )


def compute_metadata_coverage(
    tables_df: DataFrame, columns_df: DataFrame, tags_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """For each catalog table, count the tagged columns and the columns documented in its latest valid manifest."""
    latest_manifests_df = materialize(
        keep_last_per_key(_get_valid_manifests(files_df), TABLE_KEY, _MANIFEST_ORDER)
    )
    documented_df = (
        governance.explode_manifest_entries(latest_manifests_df)
        .filter(F.col("description") != "")
        .select(
            *TABLE_KEY,
            F.upper("column_name").alias("column_name"),
            F.lit(True).alias("is_documented"),
        )
        .distinct()
    )
    is_sensitive = F.col("sensitivity") == SENSITIVE
    is_documented = F.isnotnull("is_documented")
    counts_df = (
        columns_df.join(tags_df, COLUMN_KEY, "left")
        .join(documented_df, COLUMN_KEY, "left")
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("n_columns"),
            F.count_if(is_sensitive).alias("n_sensitive"),
            F.count_if(F.col("sensitivity") == NON_SENSITIVE).alias("n_non_sensitive"),
            F.count_if(is_documented).alias("n_documented"),
            F.count_if(is_sensitive & ~is_documented).alias("n_sensitive_undocumented"),
        )
    )
    manifest_paths_df = latest_manifests_df.select(
        *TABLE_KEY, F.col("file_path").alias("manifest_path")
    )
    coverage_df = (
        tables_df.join(counts_df, TABLE_KEY, "left")
        .fillna(0)
        .join(manifest_paths_df, TABLE_KEY, "left")
    )
    tag_metrics = ["n_columns", "n_sensitive", "n_non_sensitive"]
    doc_metrics = ["n_documented", "n_sensitive_undocumented"]
    return coverage_df.select(*TABLE_KEY, *tag_metrics, "manifest_path", *doc_metrics)
