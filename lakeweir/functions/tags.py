"""Parse free-form ``key:value`` tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import bind
from lakeweir.functions.text import trim_whitespace


def tag_map(text: Column) -> Column:
    """Parse ``key:value,key:value`` into a map of trimmed keys and values.

    Each tag is split on its first colon, and tags without a colon are skipped. Duplicate keys keep the last value.
    """

    def parse_tag(tag: Column) -> Column:
        parts = F.split(tag, ":", 2)
        return F.struct(
            trim_whitespace(parts[0]).alias("key"),
            trim_whitespace(parts[1]).alias("value"),
        )

    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: F.array_position(entries["key"], entry["key"])
            == index + 1,
        )

    entries = F.transform(
        F.filter(F.split(text, ","), lambda tag: tag.contains(":")), parse_tag
    )
    return F.map_from_entries(F.reverse(bind(F.reverse(entries), deduplicate_by_key)))
