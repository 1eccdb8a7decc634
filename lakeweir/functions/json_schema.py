"""Validate parsed JSON against a JSON Schema that uses ``type``, ``properties``, ``required`` and ``format``."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import bind, nested_lit, case_when, quoted
from lakeweir.functions.json_values import json_type, get_at_path, string_value
from lakeweir.functions.values import is_valid_for_type

JsonSchema = Mapping[str, Any]

_KEYWORDS = {"type", "properties", "required", "format"}
_ANNOTATIONS = {"$schema", "$id", "title", "description", "default", "examples"}
_JSON_TYPES = ("null", "boolean", "number", "string", "array", "object")
_LEAF_TYPES = {"boolean": "boolean", "number": "double"}

# Regex patterns for serialized JSON scalars.
_SCALAR_PATTERNS = {
    "string": r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    "null": "null",
    "boolean": "true|false",
    "number": r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,18})?",
}


@dataclass(frozen=True)
class DeclaredField:
    """A schema property at any nesting depth."""

    path: tuple[str, ...]
    types: tuple[str, ...]
    required: bool
    is_time: bool
    is_leaf: bool

    @property
    def dotted(self) -> str:
        return ".".join(self.path)


def _allowed_types(schema: JsonSchema) -> tuple[str, ...]:
    declared = schema.get("type", _JSON_TYPES)
    types = (declared,) if isinstance(declared, str) else tuple(declared)
    keywords = {
        key
        for key, value in schema.items()
        if (key, value) != ("additionalProperties", True)
    }
    unsupported = (keywords - _KEYWORDS - _ANNOTATIONS) | (
        set(types) - set(_JSON_TYPES)
    )
    if unsupported:
        raise ValueError(
            f"Unsupported JSON Schema keywords or types: {sorted(unsupported)}"
        )
    return types


def _required_fields(schema: JsonSchema) -> tuple[str, ...]:
    return tuple(schema.get("required", ()))


def _child_schemas(schema: JsonSchema) -> dict[str, JsonSchema]:
    """Return each property's schema. Fields listed only in ``required`` get an unconstrained schema."""
    properties = schema.get("properties", {})
    return {
        name: properties.get(name, {})
        for name in [*properties, *_required_fields(schema)]
    }


def iter_declared_fields(
    schema: JsonSchema, parent_path: tuple[str, ...] = ()
) -> Iterator[DeclaredField]:
    """Yield the schema's properties, parents first. Unsupported keywords raise ``ValueError``."""
    _allowed_types(schema)
    for name, child in _child_schemas(schema).items():
        yield DeclaredField(
            path=(*parent_path, name),
            types=_allowed_types(child),
            required=name in _required_fields(schema),
            is_time=child.get("format") == "date-time",
            is_leaf="properties" not in child,
        )
        yield from iter_declared_fields(child, (*parent_path, name))


def to_spark_type(schema: JsonSchema) -> str:
    """Return the Spark type for a valid document. Arrays and mixed types map to string."""
    if "properties" in schema:
        fields = [
            f"{quoted(name)}:{to_spark_type(child)}"
            for name, child in _child_schemas(schema).items()
        ]
        return "struct<" + ",".join(fields) + ">"
    types = set(_allowed_types(schema)) - {"null"}
    return _LEAF_TYPES.get(types.pop(), "string") if len(types) == 1 else "string"


def _build_rule_array(fields: list[DeclaredField]) -> Column:
    """Build an array literal of validation rules. ``place`` and ``parent`` are field indices, with the root at 0."""
    index_by_path = {field.path: index for index, field in enumerate(fields, 1)} | {
        (): 0
    }
    rules = [
        {
            "path": field.dotted,
            "place": index_by_path[field.path],
            "parent": index_by_path[field.path[:-1]],
            "required": field.required,
            "types": field.types,
        }
        for field in fields
    ]
    rule_type = (
        "struct<path:string,place:int,parent:int,required:boolean,types:array<string>>"
    )
    return nested_lit(rules, f"array<{rule_type}>")


def _value_pattern(
    schema: JsonSchema,
    group_names: Iterator[str],
    denylist: Mapping[str, Sequence[str]],
) -> str:
    types = _allowed_types(schema)
    alternatives = [
        pattern for name, pattern in _SCALAR_PATTERNS.items() if name in types
    ]
    if "object" in types and _child_schemas(schema):
        alternatives.append(_object_pattern(schema, group_names, denylist))
    return "(?:" + ("|".join(alternatives) or "(?!)") + ")"


def _negative_lookahead(patterns: Iterable[str]) -> str:
    """Build a lookahead, placed after an opening quote, that rejects strings matching any of ``patterns``."""
    return "(?!(?:" + "|".join(patterns) + ')")'


def _object_pattern(
    schema: JsonSchema,
    group_names: Iterator[str],
    denylist: Mapping[str, Sequence[str]],
) -> str:
    """Build a regex matching an object's declared members in any order, plus at most one undeclared scalar.

    Each member sets an empty named capture group. A backreference matches only after its group is set, which
    is used to reject duplicate keys and, after the last member, to check that all required keys are present.
    """

    def build_member_pattern(
        key_pattern: str, value_pattern: str, group_name: str
    ) -> str:
        return rf'{key_pattern}": ?(?<{group_name}>(?!\k<{group_name}>)){value_pattern}'

    keys, members, required_backrefs = [], [], ""
    for name, child in _child_schemas(schema).items():
        keys.append(re.escape(json.dumps(name, ensure_ascii=False)[1:-1]))
        group_name, value_pattern = next(group_names), _value_pattern(
            child, group_names, {}
        )
        if name in denylist:
            value_pattern = (
                '(?="'
                + _negative_lookahead(map(re.escape, denylist[name]))
                + r'[^"\\]*+")'
                + value_pattern
            )
        members.append(build_member_pattern(keys[-1], value_pattern, group_name))
        required_backrefs += (
            rf"\k<{group_name}>"
            if name in (*_required_fields(schema), *denylist)
            else ""
        )
    members.append(
        build_member_pattern(
            _negative_lookahead(keys) + r"\w{1,999}+",
            _value_pattern({}, group_names, {}),
            next(group_names),
        )
    )
    return (
        r'\{(?:"(?:'
        + "|".join(members)
        + r')(?:, ?(?=")|(?=\})))*+\}'
        + required_backrefs
    )


def matches_schema_fast(
    text: Column,
    schema: JsonSchema,
    denylist: Mapping[str, Sequence[str]] | None = None,
) -> Column:
    """Check by regex, without parsing, that text is a strict JSON object matching a schema. Ignores ``format``.

    This fast path accepts most lines at a fifth of the cost of ``find_schema_violations``. False only means
    that the line needs full validation.

    Args:
        denylist: Top-level string fields that must be present, mapped to their disallowed values.
    """
    pattern = _object_pattern(
        schema, (f"mark{index}" for index in count()), denylist or {}
    )
    return text.isNotNull() & text.rlike(rf"\A[ \t]*+{pattern}[ \t\r]*+\z")


def find_schema_violations(document: Column, schema: JsonSchema) -> Column:
    """Return a parsed object's schema violations as structs of ``field_path``, ``violation`` and ``found_type``.

    The violation is ``required`` for a missing required field and ``type`` for a type mismatch.
    Children of a missing or wrongly typed object are not reported, and undeclared fields are allowed.
    """
    fields = list(iter_declared_fields(schema))

    def evaluate_rule(types: Column, rule: Column) -> Column:
        found_type = types[rule["place"]]
        violation = case_when(
            [
                (
                    "required",
                    rule["required"]
                    & found_type.isNull()
                    & (types[rule["parent"]] == "object"),
                ),
                ("type", ~F.array_contains(rule["types"], found_type)),
            ]
        )
        return F.struct(
            rule["path"].alias("field_path"),
            violation.alias("violation"),
            found_type.alias("found_type"),
        )

    values = F.array(
        document, *[get_at_path(document, *field.path) for field in fields]
    )
    results = bind(
        F.transform(values, json_type),
        lambda types: F.transform(
            _build_rule_array(fields), lambda rule: evaluate_rule(types, rule)
        ),
    )
    return F.filter(results, lambda result: result["violation"].isNotNull())


def find_invalid_timestamps(document: Column, schema: JsonSchema) -> Column:
    """Return the ``field_path`` and ``raw_text`` of ``date-time`` fields whose string is not a valid timestamp."""
    raw_timestamps = [
        F.struct(F.lit(field.dotted), string_value(get_at_path(document, *field.path)))
        for field in iter_declared_fields(schema)
        if field.is_time
    ]
    return F.filter(
        F.array(*raw_timestamps).cast(
            "array<struct<field_path:string,raw_text:string>>"
        ),
        lambda item: item["raw_text"].isNotNull()
        & ~is_valid_for_type(item["raw_text"], "timestamp"),
    )
