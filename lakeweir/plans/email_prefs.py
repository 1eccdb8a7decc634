"""Flatten the email preference feed and build its SCD Type 2 history per address."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeweir.functions.values import try_parse_as
from lakeweir.operators.records import get_column_value
from lakeweir.operators.versions import (
    CURRENT_FLAG,
    EFFECTIVE_TS,
    EXPIRATION_TS,
    build_versions,
)
from lakeweir.session import materialize

FEED = "email_prefs"

# The feed's columns and their types.
FIELDS = {
    "EMAIL": "string",
    "VERSION": "bigint",
    "DELIVERYLOGID": "string",
    "CAMPAIGNID": "string",
    "SOURCE": "string",
    "UPDATED_AT": "timestamp",
    "CUSTOMER_TYPE": "string",
    "VERIFIED": "boolean",
    "CONTACT_PREFERENCES.STATEMENTS": "string",
    "CONTACT_PREFERENCES.RATE_ALERTS": "string",
    "CONTACT_PREFERENCES.SURVEYS": "string",
    "CONTACT_PREFERENCES.NEWSLETTER": "string",
    "CONTACT_PREFERENCES.QUIET.FROM_HOUR": "bigint",
    "CONTACT_PREFERENCES.QUIET.TO_HOUR": "bigint",
}

PREFERENCES = ("statements", "rate_alerts", "surveys", "newsletter")


def flatten(records: DataFrame) -> DataFrame:
    """Flatten well-formed records into typed columns with lowercase names. Unparseable values become null."""
    typed_columns = [
        try_parse_as(get_column_value(name), data_type).alias(
            name.lower().replace(".", "_")
        )
        for name, data_type in FIELDS.items()
    ]
    return records.select("file_id", "line_no", *typed_columns)


def build_preference_history(records: DataFrame) -> DataFrame:
    """Build the preference history for each address, ordered by event time rather than arrival time."""
    order_columns = ["updated_at", "file_id", "line_no"]
    preference_exprs = [f"contact_preferences_{name} AS {name}" for name in PREFERENCES]
    events = materialize(
        flatten(records).selectExpr("email", *order_columns, *preference_exprs)
    )
    versions = build_versions(events, ["email"], order_columns, PREFERENCES)
    return versions.select(
        "email", EFFECTIVE_TS, EXPIRATION_TS, CURRENT_FLAG, *PREFERENCES
    )
