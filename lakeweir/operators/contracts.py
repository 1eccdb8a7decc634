"""Validating landed files against their column contracts.

A contract is an ordered array of ``field_name``, ``field_type`` and ``is_nullable``. The checks take
layouts with a ``contract`` column; see ``operators.records``. All files are checked at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.columns import bind
from lakeweir.functions.text import normal_name
from lakeweir.functions.values import is_valid_for_declared_type
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.operators.records import (
    FileContents,
    explode_cells,
    parse_file_records,
    select_layout_columns,
    aggregate_by_file_column,
)
from lakeweir.operators.shape import evaluate_once

CONTRACT_KEY = ["feed", "schema_version"]


def get_feed_contracts(schemas: DataFrame) -> DataFrame:
    """Return the most recently registered ``contract`` for each feed and schema version."""
    return keep_last_per_key(schemas, CONTRACT_KEY, ["registry_no"]).selectExpr(
        *CONTRACT_KEY, "schema_fields AS contract"
    )


def get_latest_contracts(schemas: DataFrame) -> DataFrame:
    """Return the ``contract`` of each feed's highest schema version."""
    latest_schemas = keep_last_per_key(
        schemas, ["feed"], ["schema_version", "registry_no"]
    )
    return latest_schemas.selectExpr("feed", "schema_fields AS contract")


def join_contracts(layouts: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add each file's ``contract``, which is null if its feed and version have none.

    The registry has one row per schema version and does not grow with the data, so it is broadcast.
    """
    return layouts.join(F.broadcast(get_feed_contracts(schemas)), CONTRACT_KEY, "left")


def add_declared_schema(layouts: DataFrame) -> DataFrame:
    """Put the contract's columns first, in contract order, and add ``declared_types`` and ``declared_nullable``.

    Both arrays are aligned with ``columns`` and hold null for columns that are not in the contract.
    """
    declared_names = F.col("_declared_names")
    columns = F.col("columns")
    ordered = F.when(
        columns != declared_names,
        F.array_union(F.array_intersect(declared_names, columns), columns),
    )
    fields = F.transform(
        columns,
        lambda name: F.get(
            "contract", F.array_position(declared_names, name).cast("int") - 1
        ),
    )
    return (
        layouts.withColumn("_declared_names", F.col("contract.field_name"))
        .withColumn("columns", F.coalesce(ordered, columns, declared_names))
        .withColumn(
            "_declared",
            F.when(columns == declared_names, F.col("contract")).otherwise(fields),
        )
        .selectExpr(
            "* EXCEPT (_declared, _declared_names)",
            "_declared.field_type AS declared_types",
            "_declared.is_nullable AS declared_nullable",
        )
    )


def has_exact_header() -> Column:
    """Return whether a layout's header exactly matches its contract. Most do, and can skip further header checks."""
    return F.expr("coalesce(raw_names = contract.field_name, false)")


def get_column_set_mismatches() -> dict[str, Column]:
    """Return expressions for a layout's missing columns, extra columns and duplicated contract columns."""

    def find_duplicates(names: Column) -> Column:
        return F.filter(
            names, lambda name, index: F.array_position(names, name) <= index
        )

    duplicates = bind(F.transform("raw_names", normal_name), find_duplicates)
    return {
        "missing": F.array_except("contract.field_name", "columns"),
        "extra": F.array_except("columns", "contract.field_name"),
        "repeated": F.array_intersect(
            "contract.field_name",
            F.when(F.size("raw_names") > F.size("columns"), duplicates).otherwise(
                F.array()
            ),
        ),
    }


def get_mismatched_positions() -> Column:
    """Return the positions where raw header names differ from the contract, up to the length of the shorter list."""
    name_pairs = F.transform(
        F.when(~has_exact_header(), F.col("raw_names")),
        lambda name, index: F.struct(
            index.alias("column_position"),
            F.get("contract", index)["field_name"].alias("expected_name"),
            name.alias("actual_name"),
        ),
    )
    return F.filter(
        name_pairs, lambda pair: pair["expected_name"] != pair["actual_name"]
    )


def is_empty_file() -> Column:
    """Return whether a file has a supported format but no records: zero bytes, or only blank lines or a header."""
    return F.expr("file_format != 'unsupported' AND n_records = 0")


def check_not_empty(layouts: DataFrame) -> DataFrame:
    """Return the supported files that have no records."""
    return layouts.filter(is_empty_file())


def check_column_count(layouts: DataFrame) -> DataFrame:
    """Report headers whose column count differs from the contract, with their missing columns by exact name."""
    return layouts.select(
        "file_id",
        F.array_size("contract").alias("n_expected"),
        F.array_size("raw_names").alias("n_actual"),
        F.array_except("contract.field_name", "raw_names").alias("missing_columns"),
    ).filter(F.col("n_expected") != F.col("n_actual"))


def check_column_set(layouts: DataFrame) -> DataFrame:
    """Report each file's missing, extra and duplicate columns, ignoring case, padding and order."""

    def to_violations(names: Column, problem: str) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                name.alias("column_name"), F.lit(problem).alias("problem")
            ),
        )

    violations = F.concat(
        *[
            to_violations(names, problem)
            for problem, names in get_column_set_mismatches().items()
        ]
    )
    checkable = layouts.filter(
        "contract IS NOT NULL AND (raw_names IS NOT NULL OR n_records > 0)"
    )
    return checkable.filter(~has_exact_header()).select("file_id", F.inline(violations))


def check_column_order(layouts: DataFrame) -> DataFrame:
    """Report every position at which a header differs from the contract."""
    return layouts.select("file_id", F.inline(get_mismatched_positions()))


def is_present(value: Column, placeholders: Sequence[str]) -> Column:
    """Return whether a value is neither null nor a placeholder."""
    return value.isNotNull() & ~value.isin(*placeholders)


def check_types(
    layouts: DataFrame, contents: FileContents, placeholders: Sequence[str]
) -> DataFrame:
    """Report, per file and column, the values that do not match the declared type. Missing values are skipped."""
    typed_columns = F.filter("contract", lambda field: field["field_type"] != "string")[
        "field_name"
    ]
    pruned_layouts = add_declared_schema(
        select_layout_columns(layouts.filter(F.isnotnull("contract")), typed_columns)
    )
    records = parse_file_records(
        pruned_layouts.drop("contract", "declared_nullable"), contents
    )
    value = F.col("value")
    is_invalid = F.col("is_bad")
    typed_cells = explode_cells(
        records, "file_id", "line_no", expected_type="declared_types"
    )
    populated_cells = typed_cells.filter(is_present(value, placeholders))
    validated = evaluate_once(
        populated_cells,
        is_bad=~is_valid_for_declared_type(value, F.col("expected_type")),
    )
    group_keys = ["file_id", "column_name", "expected_type"]

    # Group by the invalid value first so the large aggregation stays numeric and uses hash, not sort, aggregation.
    return (
        validated.groupBy(*group_keys, F.when(is_invalid, value).alias("bad_value"))
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("line_no"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_checked"),
            F.sum(F.when(F.col("bad_value").isNotNull(), F.col("n"))).alias("n_bad"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("bad_value", "line_no").alias("first_value"),
        )
        .filter(F.col("n_bad") > 0)
    )


def check_nullability(layouts: DataFrame, contents: FileContents) -> DataFrame:
    """Report non-nullable columns that are present in a file and contain nulls. Placeholders do not count as null."""
    required_columns = F.filter("contract", lambda field: ~field["is_nullable"])[
        "field_name"
    ]
    records = parse_file_records(
        select_layout_columns(
            layouts.filter(F.isnotnull("contract")), required_columns
        ).drop("contract"),
        contents,
    )
    has_column = (F.col("file_format") == "csv") | F.isnotnull("json_type")
    return (
        explode_cells(
            records, "file_id", "line_no", "file_format", json_type="json_types"
        )
        .groupBy("file_id", "column_name")
        .agg(
            F.count_if(F.isnull("value")).alias("n_null"),
            F.count("*").alias("n_records"),
            F.min(F.when(F.isnull("value"), F.col("line_no"))).alias("first_line_no"),
            F.bool_or(has_column).alias("in_file"),
        )
        .filter("in_file AND n_null > 0")
        .drop("in_file")
    )


def find_empty_columns(records: DataFrame) -> DataFrame:
    """Report the columns that are null in every well-formed record of a file."""
    empty_columns = (
        aggregate_by_file_column(records, {"n_values": F.count("value")})
        .filter("n_values = 0")
        .drop("n_values")
    )
    return empty_columns.withColumn(
        "n_empty_columns", F.count("*").over(Window.partitionBy("file_id")).cast("int")
    )
