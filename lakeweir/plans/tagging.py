"""Tagging jobs: sensitivity tags from DDL scripts, and table tags requested by tickets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.operators import catalog, governance
from lakeweir.operators.catalog import COLUMN_KEY, TABLE_KEY
from lakeweir.operators.governance import NON_SENSITIVE, SENSITIVE, SENSITIVITY_TAG
from lakeweir.operators.graph import find_nearest_origin
from lakeweir.operators.shape import split_lines
from lakeweir.operators.skew import join_lookup
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources import filesystem
from lakeweir.sources.files import extract_relative_folders, scan_whole_texts
from lakeweir.sources.keyed_table import KeyedTable


def extract_masking_policies(scripts: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract and classify every masking clause. ``scripts`` must have the table key columns and ``file_text``."""
    scripts_with_table = scripts.dropna(subset=TABLE_KEY).select(
        "file_path", *TABLE_KEY, *extra_columns, "file_text"
    )
    policies = governance.classify_sensitivity(
        governance.extract_masking_policies(
            split_lines(scripts_with_table, "file_text")
        )
    )
    return policies.select(
        "file_path",
        "line_no",
        *TABLE_KEY,
        *extra_columns,
        "column_token",
        "policy_text",
        "sensitivity",
    )


def resolve_column_tags(scripts: DataFrame) -> DataFrame:
    """Resolve the scripts' masking clauses to one sensitivity per column of each table."""
    return governance.resolve_column_tags(extract_masking_policies(scripts))


def open_column_tag_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of applied column tags."""
    return KeyedTable(spark, f"{root}/column_tags", [*COLUMN_KEY, "tag_key"])


def _store_tags(
    tags: DataFrame, scripts: DataFrame, root: str, **reports: DataFrame
) -> None:
    """Upsert the ``applied`` tags, and overwrite the JSON reports of skipped tags and scripts plus any ``reports``."""

    def write_report(name: str) -> None:
        reports[name].write.mode("overwrite").json(f"{root}/{name}")

    reports |= {
        "unknown_columns": tags.filter("NOT applied"),
        "unreadable_scripts": scripts.filter("file_text IS NULL").select("file_path"),
        "ownerless_scripts": scripts.filter(
            "file_text IS NOT NULL AND table_name IS NULL"
        ).select("file_path"),
    }
    upsert = partial(
        open_column_tag_table(tags.sparkSession, root).upsert,
        tags.filter("applied").drop("applied"),
    )
    run_concurrently(
        tags.sparkSession, upsert, *(partial(write_report, name) for name in reports)
    )


def tag_columns(scripts: DataFrame, catalog_columns: DataFrame, root: str) -> DataFrame:
    """Upsert tags for the columns in ``catalog_columns``, and return all tags with an ``applied`` flag.

    Unreadable scripts, scripts with no table and tags on unknown columns are reported without failing the job.
    """
    tags = materialize(
        catalog.flag_known_columns(
            resolve_column_tags(scripts), catalog_columns, "applied"
        )
    )
    _store_tags(tags, scripts, root)
    return tags


def with_owner_table(files: DataFrame, owner_table: Column) -> DataFrame:
    """Set each file's table key columns from a nullable ``[schema, table]`` array."""
    return files.withColumns(
        {name: owner_table[index] for index, name in enumerate(TABLE_KEY)}
    )


def _parse_table_from_path(spark: SparkSession, folder: str) -> Column:
    """Parse ``[schema, table]`` from the first two levels under ``folder``; null for invalid names such as dates."""
    names = F.slice(extract_relative_folders(spark, folder), 1, 2)
    return F.when(
        (F.size(names) == 2)
        & F.forall(names, lambda name: name.rlike(r"\A[^\d=][^=]*\z")),
        names,
    )


def scan_table_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder laid out as ``schema/table/...``. Files outside that layout get a null table."""
    return with_owner_table(
        scan_whole_texts(spark, folder), _parse_table_from_path(spark, folder)
    )


def scan_scripts(
    spark: SparkSession,
    folder: str,
    table: tuple[str, str] | None = None,
    by_path: bool = True,
) -> DataFrame:
    """Read every DDL script under a folder and resolve the table it belongs to, if any.

    Precedence: the ``table`` argument, the ``schema/table/...`` path (if ``by_path``), then the table the script creates.
    """
    path_candidates = [_parse_table_from_path(spark, folder)] if by_path else []
    owner_table = (
        F.lit(list(table))
        if table
        else F.coalesce(
            *path_candidates, governance.extract_created_table(F.col("file_text"))
        )
    )
    return materialize(with_owner_table(scan_whole_texts(spark, folder), owner_table))


def tag_folder(
    folder: str,
    catalog_columns: DataFrame,
    root: str,
    table: tuple[str, str] | None = None,
) -> DataFrame:
    """Run ``tag_columns`` on every DDL script under a folder. A folder with no scripts is not an error."""
    return tag_columns(
        scan_scripts(catalog_columns.sparkSession, folder, table), catalog_columns, root
    )


def _diff_masking_policies(scripts: DataFrame) -> DataFrame:
    """Compare each column's last classified policy in its table's latest script with the last one in earlier scripts."""
    script_order = F.struct("modified_at", "file_path")
    latest_scripts = (
        scripts.dropna(subset=TABLE_KEY)
        .groupBy(*TABLE_KEY)
        .agg(F.max(script_order).alias("newest"))
    )
    classified = materialize(
        extract_masking_policies(scripts, "modified_at").dropna(
            subset=["column_token", "sensitivity"]
        )
    )

    def get_last_policy(condition: Column) -> Column:
        return F.max(
            F.when(condition, F.struct(script_order, "line_no", "sensitivity"))
        )

    current = F.col("now.sensitivity")
    previous = F.col("before.sensitivity")
    change_kind = case_when(
        [
            ("added", previous.isNull()),
            ("dropped", current.isNull()),
            ("kept", current == previous),
        ],
        "changed",
    )
    change_columns = [
        current.alias("sensitivity"),
        previous.alias("previous_sensitivity"),
        change_kind.alias("change_kind"),
    ]
    return (
        join_lookup(
            classified, latest_scripts, TABLE_KEY, ["file_path", "line_no"], "inner"
        )
        .groupBy(*TABLE_KEY, F.upper("column_token").alias("column_name"), "newest")
        .agg(
            get_last_policy(script_order == F.col("newest")).alias("now"),
            get_last_policy(script_order < F.col("newest")).alias("before"),
        )
        .select(*COLUMN_KEY, *change_columns, "newest.file_path", "now.line_no")
    )


def track_tag_changes(
    scripts: DataFrame, catalog_columns: DataFrame, root: str
) -> DataFrame:
    """Upsert tags from each table's latest script, and return the masking policies it adds, keeps, changes or drops.

    A dropped policy is reported but its stored tag is retained, since the data may still be sensitive.
    """
    changes = materialize(
        catalog.flag_known_columns(
            _diff_masking_policies(scripts), catalog_columns, "in_catalog"
        )
    )
    tag_fields = [
        F.lit(SENSITIVITY_TAG).alias("tag_key"),
        "sensitivity",
        "file_path",
        "line_no",
    ]
    tags = changes.filter("change_kind != 'dropped'").select(
        *COLUMN_KEY, *tag_fields, F.col("in_catalog").alias("applied")
    )
    _store_tags(
        tags, scripts, root, dropped_masks=changes.filter("change_kind = 'dropped'")
    )
    return changes.drop("line_no")


def track_folder_tag_changes(
    folder: str,
    catalog_columns: DataFrame,
    root: str,
    table: tuple[str, str] | None = None,
) -> DataFrame:
    """Run ``track_tag_changes`` on a folder without inferring tables from the script paths."""
    return track_tag_changes(
        scan_scripts(catalog_columns.sparkSession, folder, table, by_path=False),
        catalog_columns,
        root,
    )


def resolve_tags_by_column_name(tags: DataFrame) -> DataFrame:
    """Resolve one sensitivity per column name across tables, and flag conflicts."""
    sensitivity = F.col("sensitivity")
    return (
        tags.groupBy("column_name")
        .agg(
            F.max_by(sensitivity, F.struct("file_path", "line_no")).alias(
                "last_sensitivity"
            ),
            F.count_if(sensitivity == SENSITIVE).alias("n_sensitive"),
            F.count_if(sensitivity == NON_SENSITIVE).alias("n_non_sensitive"),
        )
        .withColumn(
            "conflicting", (F.col("n_sensitive") > 0) & (F.col("n_non_sensitive") > 0)
        )
    )


def find_sensitive_downstream_columns(
    tags: DataFrame, assets: DataFrame, relations: DataFrame
) -> DataFrame:
    """Find every column asset downstream of a sensitive column, and flag whether it has its own tag."""
    column_assets = catalog.get_column_assets(assets)
    tagged_nodes = materialize(
        catalog.join_columns_to_tables(assets, relations)
        .join(tags, COLUMN_KEY)
        .groupBy(F.col("column_id").alias("node"))
        .agg(F.bool_or(F.col("sensitivity") == SENSITIVE).alias("is_origin"))
    )
    edges = catalog.build_lineage_edges(
        relations, column_assets.withColumn("node", F.col("column_id"))
    )
    return (
        find_nearest_origin(tagged_nodes.filter("is_origin"), edges)
        .join(tagged_nodes, "node", "left")
        .join(column_assets, F.col("node") == F.col("column_id"))
        .withColumn("is_tagged", F.isnotnull("is_origin"))
        .selectExpr(
            "node AS asset_id",
            "column_name",
            "hops",
            "origin AS origin_id",
            "is_tagged",
        )
    )


def resolve_webhooks(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Resolve each webhook event to its ticket's tagging request, or to a status code and an error."""
    return governance.join_ticket_events(events, governance.parse_tag_requests(tickets))


def process_webhooks(
    events: DataFrame, tickets: DataFrame, root: str, run_id: str
) -> DataFrame:
    """Write a JSON tagging request per accepted event, save the rejected events, and return all responses.

    Output is partitioned by ``run_id``, so only a retry of the same run overwrites it.
    """

    def write_run_partition(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").json(
            filesystem.build_partition_path(f"{root}/{name}", {"run_id": run_id})
        )

    responses = materialize(resolve_webhooks(events, tickets))
    accepted = responses.filter("status_code = 200").drop("message_value", "error")
    rejected = responses.filter("status_code != 200").select(
        *events.columns, "status_code", "error"
    )
    run_concurrently(
        events.sparkSession,
        lambda: write_run_partition(accepted, "tag_requests"),
        lambda: write_run_partition(rejected, "refused_events"),
    )
    return responses


def open_table_tag_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table that stores each catalog table's current tags."""
    return KeyedTable(spark, f"{root}/table_tags", [*TABLE_KEY, "tag_key"])


def apply_table_tags(
    events: DataFrame, tickets: DataFrame, catalog_tables: DataFrame, root: str
) -> None:
    """Upsert the tags requested by the tickets in ``events``, using the most recently opened ticket for each key.

    ``events`` is the full webhook log. Requests for tables missing from ``catalog_tables`` are reported.
    """
    spark = events.sparkSession
    event_ticket_ids = (
        governance.join_ticket_events(events, tickets.select("ticket_id"))
        .select("ticket_id")
        .distinct()
    )
    requests = governance.parse_tag_requests(
        tickets.join(event_ticket_ids, "ticket_id", "left_semi")
    )
    known_tables = materialize(catalog_tables.withColumn("is_known", F.lit(True)))
    requests = materialize(
        requests.withColumnRenamed("database_name", "schema_name").join(
            known_tables, TABLE_KEY, "left"
        )
    )
    tags = (
        requests.filter("is_known")
        .select("*", F.explode("tags").alias("tag_key", "tag_value"))
        .groupBy(*TABLE_KEY, "tag_key")
        .agg(
            F.max(F.struct("opened_at", "ticket_id", "tag_value")).alias("last"),
            F.count("*").alias("n_tickets"),
            F.count_distinct("tag_value").alias("n_values"),
        )
        .select(
            *TABLE_KEY,
            "tag_key",
            "last.tag_value",
            "last.ticket_id",
            "n_tickets",
            "n_values",
        )
    )
    unmatched_requests = requests.filter(F.isnull("is_known")).drop("is_known")
    run_concurrently(
        spark,
        lambda: open_table_tag_table(spark, root).upsert(tags),
        lambda: unmatched_requests.write.mode("overwrite").json(
            f"{root}/unknown_tables"
        ),
    )
