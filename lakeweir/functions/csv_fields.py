"""Strict parsing of a single CSV line.

Spark's CSV reader pads short rows, truncates long ones and repairs stray quotes. The quality gate
must detect exactly these errors, so lines are split here without any repair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid backtracking and stack overflows on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_WELL_QUOTED = rf'\A[^"]*+(?:(?<![^,]){_QUOTED}(?![^,])[^"]*+)*+\z'

# The segment after a comma: one quoted field, or all unquoted fields up to the next quoted one.
_SEGMENT_PATTERN = rf',({_QUOTED}|[^"]*(?=,"|\z))'


def _split_segment(stretch: Column) -> Column:
    unquoted = F.replace(
        F.substring(stretch, F.lit(2), F.length(stretch) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(stretch.startswith('"'), F.array(unquoted)).otherwise(
        F.split(stretch, ",")
    )


def split_csv(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields; null if its quoting is malformed.

    A field must either contain no double quotes or be fully enclosed in them, with quotes escaped as ``""``.
    """
    segments = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_SEGMENT_PATTERN), 1
    )
    parsed_fields = F.when(
        line.rlike(_WELL_QUOTED), F.flatten(F.transform(segments, _split_segment))
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))
