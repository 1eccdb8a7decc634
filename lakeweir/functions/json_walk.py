"""Flatten JSON objects whose schema is not known in advance.

This is an Arrow UDF because Spark's JSON functions cannot recurse to arbitrary depth, do not preserve
key order, and reformat numbers (``1.0`` as ``1``, ``12345678.25`` in scientific notation).
"""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

# Matches a string, a run of other text without brackets, or any single character.
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++|.', re.DOTALL)


class _RawNumber(str):
    """A JSON number with its original formatting preserved."""


_TYPE_NAMES = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("repeated key")
    return members


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON nested beyond the recursion limit, one container at a time with ``[]`` for its nested containers."""
    stack, tokens, children = [], [], []
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append((tokens, children))
            tokens, children = [], []
        tokens.append(token)
        if token in ("]", "}") and stack:
            container = decoder.decode("".join(tokens))
            entries = (
                container.items()
                if isinstance(container, dict)
                else enumerate(container)
            )
            for key, value in zip(
                [key for key, value in entries if value == []], children, strict=True
            ):
                container[key] = value
            tokens, children = stack.pop()
            tokens.append("[]")
            children.append(container)
    if stack or decoder.decode("".join(tokens)) != []:
        raise ValueError("not one whole container")
    return children[0]


def _decode(text: str, decoder: json.JSONDecoder) -> object:
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_iteratively(text, decoder)


def _iter_prefixed_values(container: list | dict) -> Iterator[tuple[str, object]]:
    """Yield ``(prefix, value)`` pairs, where the prefix holds any comma and key that precede the value."""
    for index, item in enumerate(container):
        comma = "," if index else ""
        yield (
            (comma, item)
            if isinstance(container, list)
            else (f"{comma}{_serialize_scalar(item)}:", container[item])
        )


def _serialize_scalar(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return (
        str(value)
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _serialize_array(array: list) -> str:
    parts = ["["]
    stack = [(_iter_prefixed_values(array), "]")]
    while stack:
        for prefix, value in stack[-1][0]:
            if isinstance(value, list | dict):
                opening, closing = "[]" if isinstance(value, list) else "{}"
                parts += prefix, opening
                stack.append((_iter_prefixed_values(value), closing))
                break
            parts += prefix, _serialize_scalar(value)
        else:
            parts.append(stack.pop()[1])
    return "".join(parts)


def _flatten_document(document: dict, with_objects: bool) -> list[str | None]:
    """Return a flat list with three consecutive entries per member: path, type and text."""
    nodes, stack = [], [("", iter(document.items()))]
    while stack:
        prefix, members = stack[-1]
        for key, value in members:
            json_type = _TYPE_NAMES[type(value)]
            if json_type == "object":
                nodes += (prefix + key, json_type, None) if with_objects else ()
                stack.append((f"{prefix}{key}.", iter(value.items())))
                break
            if json_type in ("boolean", "array"):
                value = (
                    _serialize_array(value)
                    if json_type == "array"
                    else _serialize_scalar(value)
                )
            nodes += prefix + key, json_type, value
        else:
            stack.pop()
    return nodes


def _flatten_batch(texts: pa.Array, with_objects: bool) -> pa.Array:
    decoder = json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
    )

    def parse_nodes(text: str | None) -> list[str | None] | None:
        if text is None or not text.lstrip().startswith("{"):
            return None
        try:
            nodes = _flatten_document(_decode(text, decoder), with_objects)
        except ValueError:
            return None
        if "\\ud" in text or "\\uD" in text:
            return [part and _LONE_SURROGATE.sub("?", part) for part in nodes]
        return nodes

    rows = [parse_nodes(text) for text in texts.to_pylist()]
    arrays = [
        pa.array([nodes and nodes[offset::3] for nodes in rows], pa.list_(pa.string()))
        for offset in range(3)
    ]
    return pa.StructArray.from_arrays(
        arrays, ["paths", "json_types", "texts"], mask=arrays[0].is_null()
    )


def object_nodes(text: Column, with_objects: bool = False) -> Column:
    """Flatten a JSON object, including nested objects, into its members in document order.

    Returns a struct of three parallel arrays: dotted ``paths``, ``json_types`` and ``texts``. ``texts`` holds the
    content of strings, null for JSON nulls, and compact JSON otherwise. Arrays are not flattened. Nested objects get
    their own entry, with null text, only if ``with_objects`` is set. Returns null if the input is not a JSON object.
    """

    def walk(texts: pa.Array) -> pa.Array:
        return _flatten_batch(texts, with_objects)

    return_type = (
        "struct<paths:array<string>,json_types:array<string>,texts:array<string>>"
    )
    return F.arrow_udf(walk, return_type)(F.try_validate_utf8(text))
