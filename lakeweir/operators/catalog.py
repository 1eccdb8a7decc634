"""Tables, columns and contracts from a data catalog's export of assets and relations.

A table may be registered twice, so a *catalog table* is identified by its schema and name, and its columns
are the upper-cased names of the column assets that belong to any of its registrations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.functions.values import try_parse_as
from lakeweir.operators.skew import HotKeys, join_lookup
from lakeweir.operators.timeline import Timeline
from lakeweir.session import materialize

TABLE_KEY = ["schema_name", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]

# Catalog attribute names, and the placeholder used in a contract for a column that has no type.
TYPE_ATTRIBUTE = "Technical Data Type"
NULLABLE_ATTRIBUTE = "Is Nullable"
DESCRIPTION_ATTRIBUTE = "Description"
MISSING_TYPE = "Data type missing"

# Patterns for the warehouse types that a quality gate can validate, by field type. All others are treated as strings.
_FIELD_TYPES = {
    "boolean": r"BOOLEAN",
    "bigint": r"(BIG|SMALL|TINY)?INT(EGER)?|(NUMBER|NUMERIC|DECIMAL)\(\d+(, *0)?\)",
    "decimal": r"(NUMBER|NUMERIC|DECIMAL)\((\d|1[0-8]), *2\)",
    "date": r"DATE",
    "timestamp": r"TIMESTAMP_L?TZ(\(\d\))?",
}


def _get_table_assets(assets: DataFrame) -> DataFrame:
    tables = assets.filter("asset_type = 'Table'")
    return tables.selectExpr(
        "asset_id AS table_id", "community", "schema_name", "asset_name AS table_name"
    )


def get_column_assets(assets: DataFrame) -> DataFrame:
    """Return ``column_id``, the upper-cased ``column_name`` and the attributes of every column asset."""
    columns = assets.filter("asset_type = 'Column'")
    return columns.selectExpr(
        "asset_id AS column_id", "upper(asset_name) AS column_name", "asset_attributes"
    )


def _get_column_table_relations(relations: DataFrame) -> DataFrame:
    column_relations = relations.filter("relation_type = 'column_of'")
    return column_relations.selectExpr(
        "source_id AS column_id", "target_id AS table_id", "sort_order"
    )


def get_attribute(type_name: str) -> Column:
    """Return the value of a column asset's last attribute of this type."""
    matches = F.filter(
        "asset_attributes", lambda attribute: attribute["type_name"] == type_name
    )
    return F.try_element_at(matches, F.lit(-1))["attribute_value"]


def get_catalog_tables(assets: DataFrame) -> DataFrame:
    """Return one row per catalog table."""
    return _get_table_assets(assets).select(*TABLE_KEY).distinct()


def join_columns_to_tables(assets: DataFrame, relations: DataFrame) -> DataFrame:
    """Join column assets to their tables. Duplicate relations produce duplicate rows."""
    with_tables = join_lookup(
        _get_column_table_relations(relations),
        _get_table_assets(assets),
        ["table_id"],
        ["column_id"],
        "inner",
    )
    return with_tables.join(get_column_assets(assets), "column_id")


def get_catalog_columns(assets: DataFrame, relations: DataFrame) -> DataFrame:
    """Return one row per catalog table and column name."""
    return join_columns_to_tables(assets, relations).select(*COLUMN_KEY).distinct()


def flag_known_columns(
    df: DataFrame, catalog_columns: DataFrame, output_col: str
) -> DataFrame:
    """Flag whether each row's upper-cased ``column_name`` exists in ``catalog_columns`` for its table."""
    lookup = catalog_columns.select(
        *TABLE_KEY, F.col("column_name").alias("_name"), F.lit(True).alias(output_col)
    )
    joined = df.withColumn("_name", F.upper("column_name")).join(
        lookup, [*TABLE_KEY, "_name"], "left"
    )
    return joined.select(*df.columns, F.col(output_col).isNotNull().alias(output_col))


def build_lineage_edges(relations: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Return lineage edges between the ``node`` values of ``node_mapping``. Data flows from ``source`` to ``target``.

    ``node_mapping`` maps ``column_id`` to a node: the column itself, or the table that it belongs to.
    """
    lineage = relations.filter("relation_type = 'derived_from'")
    upstream = node_mapping.selectExpr("column_id AS target_id", "node AS source")
    downstream = node_mapping.selectExpr("column_id AS source_id", "node AS target")
    with_upstream = join_lookup(
        lineage, upstream, ["target_id"], ["source_id"], "inner"
    )
    edges = join_lookup(
        with_upstream,
        downstream,
        ["source_id"],
        ["target_id"],
        "inner",
        HotKeys.find(lineage, ["source_id"]),
    )
    return edges.select("source", "target")


def build_contract(assets: DataFrame, relations: DataFrame) -> DataFrame:
    """Build every table's ordered column contract, using the registration with the lowest ``table_id``."""
    group_keys = ["community", *TABLE_KEY]
    tables = (
        _get_table_assets(assets)
        .groupBy(*group_keys)
        .agg(F.min("table_id").alias("table_id"))
    )
    column_relations = (
        _get_column_table_relations(relations)
        .groupBy("table_id", "column_id")
        .agg(F.min("sort_order").alias("sort_order"))
    )
    columns = get_column_assets(assets).select(
        "column_id",
        "column_name",
        F.coalesce(get_attribute(TYPE_ATTRIBUTE), F.lit(MISSING_TYPE)).alias(
            "data_type"
        ),
        try_parse_as(F.lower(get_attribute(NULLABLE_ATTRIBUTE)), "boolean").alias(
            "is_nullable"
        ),
    )
    table_columns = materialize(
        column_relations.join(columns, "column_id").withColumn(
            "is_unsorted", F.col("sort_order").isNull()
        )
    )
    timeline = Timeline.plan(
        table_columns, ["table_id"], ["is_unsorted", "sort_order", "column_id"]
    )
    numbered = timeline.annotate(table_columns, position="place")
    position = (F.col("place") - 1).cast("int").alias("column_position")
    with_tables = join_lookup(
        numbered, tables, ["table_id"], ["column_id"], "inner", timeline.hot
    )
    return with_tables.select(*group_keys, position, *columns.columns)


def to_feed_schema(contract: DataFrame, feed: str, schema_version: int) -> DataFrame:
    """Convert one table's ``build_contract`` rows into the schema row that a quality gate validates a feed against.

    A column is nullable unless the catalog says otherwise. A table without columns produces no row.
    """
    cases = [
        (name, F.col("data_type").rlike(rf"(?i)\A({pattern})\z"))
        for name, pattern in _FIELD_TYPES.items()
    ]
    field = F.struct(
        F.col("column_name").alias("field_name"),
        case_when(cases, "string").alias("field_type"),
        F.coalesce("is_nullable", F.lit(True)).alias("is_nullable"),
    )
    first_occurrence = F.min(F.struct("column_position", field.alias("field")))
    deduplicated = contract.groupBy("column_name").agg(first_occurrence.alias("first"))
    schema = deduplicated.agg(
        F.sort_array(F.collect_list("first"))["field"].alias("schema_fields")
    )
    metadata = {
        "registry_no": F.lit(0).cast("bigint"),
        "feed": F.lit(feed),
        "schema_version": F.lit(schema_version),
    }
    return schema.filter("size(schema_fields) > 0").withColumns(metadata)
