"""Small helpers for referencing and combining columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that names like ``90+`` and ``PARENT.CHILD`` are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string to the top-level column with that exact name."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def pack_struct(names: Iterable[str]) -> Column:
    """Pack columns into a struct. Structs compare field by field; null equals null and sorts first."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def nested_lit(value: object, data_type: str) -> Column:
    """Build a single literal from a nested list or dict. Unlike ``lit``, this avoids one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def case_when(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    case_expr = None
    for label, condition in cases:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    fallback = F.lit(default).cast("string")
    return fallback if case_expr is None else case_expr.otherwise(fallback)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]
