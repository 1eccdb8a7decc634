"""Tests for projections and row validation with edge-case column names and types."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from lakeweir.operators import dedupe, shape, validate
from lakeweir.sources.local import as_struct, create_local_df
from tests.support import assert_rows_equal


def test_flatten_structs_respects_depth_and_preserves_rows(spark):
    nested_df = create_local_df(
        spark,
        [(1, {"b": {"90+": 2}}), (2, None)],
        "id int, a struct<b: struct<`90+`: int>>",
    )
    assert shape.flatten_structs(nested_df, depth=1).columns == ["id", "a.b"]
    assert_rows_equal(
        shape.flatten_structs(nested_df),
        [{"id": 1, "a.b.90+": 2}, {"id": 2, "a.b.90+": None}],
    )


def test_normalize_column_names_raises_on_collision(spark):
    with pytest.raises(ValueError, match="Several columns"):
        shape.normalize_column_names(create_local_df(spark, [], "` a` int, A int"))


def test_rename_columns_supports_swaps_and_ignores_unknown_names(spark):
    swapped_df = shape.rename_columns(
        create_local_df(spark, [], "a int, b int"), {"a": "b", "b": "a", "c": "d"}
    )
    assert swapped_df.columns == ["b", "a"]


def test_conform_to_schema_casts_drops_and_adds_columns(spark):
    schema = as_struct("absent date, `x.y` decimal(5,2)")
    conformed_df = shape.conform_to_schema(
        create_local_df(spark, [("1.5", 1)], "`x.y` string, extra int"), schema
    )
    assert conformed_df.schema == schema
    assert_rows_equal(conformed_df, [(None, Decimal("1.50"))])


def test_cast_timestamps_parses_custom_format(spark):
    raw_df = create_local_df(spark, [("31/01/2025 Z",), ("soon",)], "at string")
    assert_rows_equal(
        shape.cast_timestamps(raw_df, ["at"], "dd/MM/yyyy X"),
        [(datetime(2025, 1, 31, tzinfo=UTC),), (None,)],
    )


def test_row_numbers_are_consecutive_across_partitions(hostile):
    numbered_df = shape.add_row_numbers(hostile.range(0, 600, 3), ["id"], "place")
    assert_rows_equal(numbered_df, [(3 * index, index + 1) for index in range(200)])


def test_each_incomplete_row_has_exactly_one_classification(spark):
    rows = [
        ("", None, "null"),
        ("", 1, "empty"),
        ("None", 1, "placeholder"),
        (" ", 1, "placeholder"),
        ("  ", 0, None),
    ]
    df = create_local_df(spark, [row[:2] for row in rows], "`90+` string, `a.b` int")
    assert_rows_equal(validate.classify_incomplete(df), rows)
    assert_rows_equal(validate.find_blank_rows(df), [("", None), ("", 1)])


def test_find_removed_rows_with_and_without_duplicate_counts(spark):
    before_df, after_df = (
        create_local_df(spark, [(value,) for value in values], "a int")
        for values in ([1, 1, None, None], [1])
    )
    assert_rows_equal(dedupe.find_removed_rows(before_df, after_df), [(None,)])
    assert_rows_equal(
        dedupe.find_removed_rows(before_df, after_df, keep_counts=True),
        [(1,), (None,), (None,)],
    )
