"""Row-level validation. Rules label rows with a reject reason and never silently drop a row or fail a job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import any_of, column, case_when, quoted
from lakeweir.functions.csv_fields import split_csv
from lakeweir.functions.json_schema import (
    JsonSchema,
    find_invalid_timestamps,
    find_schema_violations,
)
from lakeweir.functions.json_values import is_empty_value, is_object, get_at_path
from lakeweir.operators.shape import evaluate_once, union_all

# Strings that source extracts use for missing values.
PLACEHOLDERS = ("", " ", "None")


class Rule(NamedTuple):
    """A reason for rejecting a row, and the condition under which it applies."""

    reason: str
    broken: Column


def require_object(document: Column) -> Rule:
    """Reject a line that did not parse to a JSON object."""
    return Rule("malformed_json", ~is_object(document))


def require_fields(document: Column, fields: Iterable[str]) -> Rule:
    """Reject a parsed object if any of ``fields`` is missing or empty. Whitespace does not count as empty."""
    return Rule(
        "empty_field",
        any_of(is_empty_value(get_at_path(document, name)) for name in fields),
    )


def reject_sentinels(value: Column, sentinels: Sequence[str], reason: str) -> Rule:
    """Reject sentinel values, such as the all-zero UUID."""
    return Rule(reason, value.isin(*sentinels))


def validate_json(
    document: Column, schema: JsonSchema, check_formats: bool = False
) -> Rule:
    """Reject a parsed object that violates a JSON Schema. Set ``check_formats`` to also check ``date-time`` formats."""
    is_invalid = F.size(find_schema_violations(document, schema)) > 0
    return Rule(
        "schema_mismatch",
        (
            is_invalid | (F.size(find_invalid_timestamps(document, schema)) > 0)
            if check_formats
            else is_invalid
        ),
    )


def route_records(
    df: DataFrame, rules: Iterable[Rule], among: Column | None = None
) -> DataFrame:
    """Add ``reject_reason`` from the first rule a row fails, or null. Only rows matching ``among`` are validated."""
    reason = case_when(rules)
    return evaluate_once(
        df, reject_reason=reason if among is None else F.when(among, reason)
    )


def union_rejects(rejects_by_reason: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames of rejected rows with different schemas, labeling each with its ``reject_reason``."""
    return union_all(
        df.withColumn("reject_reason", F.lit(reason))
        for reason, df in rejects_by_reason.items()
    )


def has_missing(values: Column, placeholders: Sequence[str] = ()) -> Column:
    """Return whether a string array contains a null or a placeholder."""
    if not placeholders:
        return F.exists(values, lambda value: value.isNull())
    # arrays_overlap returns null, not false, if no placeholder is found and the array contains a null.
    return F.coalesce(
        F.arrays_overlap(values, F.lit(list(placeholders))), values.isNotNull()
    )


def get_incomplete_class(
    values: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Classify a string array as ``null``, ``empty`` or ``placeholder``, in that order. Return null if it is complete."""
    classes = [("null", has_missing(values)), ("empty", F.array_contains(values, ""))]
    return F.when(
        has_missing(values, ["", *placeholders]), case_when(classes, "placeholder")
    )


def get_csv_error(fields: Column, n_expected: Column) -> Column:
    """Return the error code for a ``split_csv`` result, or null if it has the expected number of fields."""
    return case_when(
        [
            ("bad_quoting", fields.isNull()),
            ("too_few_fields", F.size(fields) < n_expected),
            ("too_many_fields", F.size(fields) > n_expected),
        ]
    )


def _row_to_string_array(df: DataFrame) -> Column:
    return F.expr(
        "array("
        + ", ".join(f"CAST({quoted(name)} AS STRING)" for name in df.columns)
        + ")"
    )


def find_missing_rows(
    df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Return the rows in which any column is null or holds a placeholder."""
    return df.filter(has_missing(_row_to_string_array(df), placeholders))


def find_null_rows(df: DataFrame, fill_value: str = "") -> DataFrame:
    """Return the rows in which any column is null, replacing nulls in string columns with ``fill_value``."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return find_missing_rows(df, ()).withColumns(
        {name: F.coalesce(column(name), F.lit(fill_value)) for name in string_columns}
    )


def find_blank_rows(df: DataFrame) -> DataFrame:
    """Return the rows in which any column is null or the empty string."""
    return find_missing_rows(df, ("",))


def classify_incomplete(
    df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Add ``reject_class``, which assigns each incomplete row exactly one class and is null for complete rows."""
    return df.withColumn(
        "reject_class", get_incomplete_class(_row_to_string_array(df), placeholders)
    )


def find_ragged_rows(
    lines_df: DataFrame, text_column: str, n_expected: int | Column
) -> DataFrame:
    """Return the raw CSV lines with invalid quoting or the wrong field count, adding ``problem`` and ``n_fields``."""
    fields = F.col("_fields")
    parsed_df = evaluate_once(lines_df, _fields=split_csv(column(text_column)))
    validated_df = parsed_df.withColumns(
        {
            "problem": get_csv_error(fields, F.lit(n_expected)),
            "n_fields": F.array_size(fields),
        }
    )
    return validated_df.filter(F.col("problem").isNotNull()).drop("_fields")


def drop_flagged(
    df: DataFrame, flagged_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Remove the rows flagged by a separate check, using an anti join on a stable ID."""
    return df.join(
        flagged_df.select(*id_columns), list(id_columns), "left_anti"
    ).select(*map(quoted, df.columns))
