"""Profile and clean landed records independently of their data contracts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.functions.text import clean_text, is_printable_ascii
from lakeweir.functions.values import is_valid_for_type
from lakeweir.operators.records import (
    explode_cells,
    aggregate_by_file_column,
    filter_well_formed,
)
from lakeweir.operators.shape import evaluate_once
from lakeweir.operators.validate import PLACEHOLDERS, has_missing, get_incomplete_class

# Candidate types for profiling, narrowest first, and the minimum percentage of values that must match.
_SUGGESTED_TYPES = ("boolean", "bigint", "decimal", "date", "timestamp")
_MIN_TYPE_MATCH_PERCENT = 99


def infer_json_types(records: DataFrame) -> DataFrame:
    """Infer each JSON file's column types, and count non-null values, explicit nulls and missing fields."""
    json_type = F.col("json_type")
    n_values = F.count("value")
    type_checks = {
        "boolean": json_type == "boolean",
        "bigint": (json_type == "number") & is_valid_for_type(F.col("value"), "bigint"),
        "double": json_type == "number",
        "array": json_type == "array",
    }
    type_cases = [
        (name, (n_values > 0) & (F.count_if(condition) == n_values))
        for name, condition in type_checks.items()
    ]
    inferred_type = case_when(type_cases, "string")
    aggregates = {
        "inferred_type": inferred_type,
        "n_values": n_values,
        "n_null": F.count_if(json_type == "null"),
    }
    return (
        aggregate_by_file_column(records, aggregates, json_type="json_types")
        .withColumn(
            "n_absent", F.col("row_count") - F.col("n_values") - F.col("n_null")
        )
        .drop("row_count")
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each column of each feed, and suggest a type and nullability for its contract.

    Values are pre-aggregated so that type checks run once per distinct value. A leading zero indicates a
    code rather than a number, so the column stays a string.
    """
    value, frequency = F.col("value"), F.col("n")
    is_populated = ~value.isin(*PLACEHOLDERS)

    def count_matching(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    type_cases = [
        (
            "string",
            (count_matching(is_populated) == 0)
            | (count_matching(value.rlike(r"\A0\d")) > 0),
        )
    ]
    type_cases += [
        (
            name,
            count_matching(is_valid_for_type(value, name)) * 100
            >= count_matching(is_populated) * _MIN_TYPE_MATCH_PERCENT,
        )
        for name in _SUGGESTED_TYPES
    ]
    return (
        explode_cells(records, "feed")
        .groupBy("feed", "column_name", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("feed", "column_name")
        .agg(
            F.sum(frequency).alias("n_records"),
            count_matching(value.isNull()).alias("n_null"),
            count_matching(~is_populated).alias("n_placeholder"),
            F.count_if(is_populated).alias("n_distinct"),
            F.max(F.when(is_populated, F.length(value))).alias("max_length"),
            case_when(type_cases, "string").alias("suggested_type"),
        )
        .withColumn("suggested_nullable", F.col("n_null") > 0)
    )


def _filter_columns_by_value(predicate: Callable[[Column], Column]) -> Column:
    return F.filter("columns", lambda _, index: predicate(F.col("values")[index]))


def find_incomplete_records(records: DataFrame) -> DataFrame:
    """Return well-formed records that have missing values, with their ``reject_class`` and the affected columns."""
    classified_df = evaluate_once(
        filter_well_formed(records), reject_class=get_incomplete_class(F.col("values"))
    )
    return classified_df.filter(F.col("reject_class").isNotNull()).withColumns(
        {
            "null_columns": _filter_columns_by_value(lambda value: value.isNull()),
            "empty_columns": _filter_columns_by_value(lambda value: value == ""),
            "placeholder_columns": _filter_columns_by_value(
                lambda value: (value != "") & value.isin(*PLACEHOLDERS)
            ),
            "filled_values": F.transform(
                "values", lambda value: F.coalesce(value, F.lit(""))
            ),
        }
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Return well-formed records with ``clean_values``: their values trimmed and stripped of non-printable characters."""
    joined_values = F.concat(F.lit(","), F.array_join("values", ","), F.lit(","))
    is_clean = (
        is_printable_ascii(joined_values)
        & ~joined_values.contains(", ")
        & ~joined_values.contains(" ,")
    )
    clean_values = F.when(is_clean, F.col("values")).otherwise(
        F.transform("values", lambda value: clean_text(value))
    )
    return evaluate_once(filter_well_formed(records), clean_values=clean_values)


def find_cleaning_changes(cleaned_df: DataFrame) -> DataFrame:
    """List the values that ``clean_records`` changed, with the ``word_only`` policy's result for comparison."""
    cells = explode_cells(
        cleaned_df.filter("values != clean_values"),
        "file_id",
        "line_no",
        clean_value="clean_values",
    )
    return cells.filter("value != clean_value").select(
        "file_id",
        "line_no",
        "column_name",
        F.col("value").alias("raw_value"),
        "clean_value",
        clean_text(F.col("value"), "word_only").alias("word_value"),
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct record per feed, with its occurrence and file counts.

    Records are duplicates if they have the same non-null values in the same columns. Their columns must be sorted
    by name. Records are compared by SHA-256 digest, so 32 bytes are shuffled instead of the full record.
    """
    non_null_content = F.array(
        _filter_columns_by_value(lambda value: value.isNotNull()),
        F.array_compact("values"),
    )
    content = F.when(has_missing(F.col("values"), [""]), non_null_content).otherwise(
        F.array("columns", "values")
    )
    return (
        filter_well_formed(records)
        .groupBy(F.unhex(F.sha2(F.to_json(content), 256)).alias("digest"), "feed")
        .agg(
            F.min(F.struct("modified_at", "file_id", "line_no")).alias("first"),
            F.count("*").alias("n_copies"),
            F.count_distinct("file_id").alias("n_files"),
        )
        .select("first.file_id", "first.line_no", "feed", "n_copies", "n_files")
    )


def profile_headers(layouts: DataFrame, latest_contracts: DataFrame) -> DataFrame:
    """List each feed's distinct headers, with the columns added or dropped relative to its latest contract."""
    expected_columns = F.coalesce("contract.field_name", F.array())
    return (
        layouts.filter(F.col("raw_names").isNotNull())
        .groupBy("feed", "raw_names", "columns")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.count("*").alias("n_files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .join(latest_contracts, "feed", "left")
        .select(
            "first_file_id",
            "feed",
            "n_files",
            F.size("raw_names").alias("n_columns"),
            "first_seen",
            "last_seen",
            F.sort_array(F.array_except("columns", expected_columns)).alias(
                "added_columns"
            ),
            F.sort_array(F.array_except(expected_columns, "columns")).alias(
                "dropped_columns"
            ),
        )
    )
