"""Data model for phone consent events: the JSON Schema, flattened prepared schema and warehouse column names."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeweir.functions.json_schema import JsonSchema

_STRING_SCHEMA = {"type": "string"}
_TIMESTAMP_SCHEMA = {"type": "string", "format": "date-time"}
_NULLABLE_STRING_SCHEMA = {"type": ["string", "null"]}
_NULLABLE_TIMESTAMP_SCHEMA = {"type": ["string", "null"], "format": "date-time"}


def _build_object_schema(**properties: JsonSchema) -> JsonSchema:
    return {"type": "object", "properties": properties}


def _build_consent_schema(**extra_properties: JsonSchema) -> JsonSchema:
    return {
        **_build_object_schema(
            indicator={"type": "boolean"},
            timestamp=_TIMESTAMP_SCHEMA,
            **extra_properties,
        ),
        "required": ["indicator", "timestamp"],
    }


_PURPOSE_CONSENT_SCHEMA = _build_consent_schema(
    tcpaConsent=_build_object_schema(
        DIALER=_build_consent_schema(), SMS=_build_consent_schema()
    )
)

REQUIRED_FIELDS = ("id", "phoneNumber", "source", "createdAt")
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# The event fields sent by producers, in the prepared table's column order.
EVENT_SCHEMA: JsonSchema = {
    **_build_object_schema(
        id=_STRING_SCHEMA,
        phoneNumber=_STRING_SCHEMA,
        sourceChannel=_NULLABLE_STRING_SCHEMA,
        nationalDncRegIndicator={"type": ["boolean", "null"]},
        busfunctionConsent=_build_object_schema(
            PROMOTIONAL=_PURPOSE_CONSENT_SCHEMA, SERVICING=_PURPOSE_CONSENT_SCHEMA
        ),
        phoneTypeName=_NULLABLE_STRING_SCHEMA,
        contactStatus=_NULLABLE_STRING_SCHEMA,
        smsCode=_NULLABLE_STRING_SCHEMA,
        ipAddress=_NULLABLE_STRING_SCHEMA,
        customerName=_NULLABLE_STRING_SCHEMA,
        roleType=_NULLABLE_STRING_SCHEMA,
        appId=_NULLABLE_STRING_SCHEMA,
        uaiId=_NULLABLE_STRING_SCHEMA,
        campaignId=_NULLABLE_STRING_SCHEMA,
        responseKeyword=_NULLABLE_STRING_SCHEMA,
        teamMemberId=_NULLABLE_STRING_SCHEMA,
        sourceScreenName=_NULLABLE_STRING_SCHEMA,
        customerAccountLookupId=_NULLABLE_STRING_SCHEMA,
        source=_STRING_SCHEMA,
        correlationId=_NULLABLE_STRING_SCHEMA,
        ext_updated_at=_NULLABLE_TIMESTAMP_SCHEMA,
        contactStatusChangeTimestamp=_NULLABLE_TIMESTAMP_SCHEMA,
        createdAt=_TIMESTAMP_SCHEMA,
        updatedAt=_NULLABLE_TIMESTAMP_SCHEMA,
        deletedAt=_NULLABLE_TIMESTAMP_SCHEMA,
    ),
    "required": REQUIRED_FIELDS,
}

# Maps each prepared column to its warehouse column name.
HISTORY_COLUMN_MAP = {
    "id": "id",
    "phonenumber": "phone_no",
    "sourcechannel": "source_channel",
    "nationaldncregindicator": "national_dnc_yn",
    "busfunctionconsent_promotional_indicator": "promo_consent_yn",
    "busfunctionconsent_promotional_timestamp": "promo_consent_ts",
    "busfunctionconsent_promotional_tcpaconsent_dialer_indicator": "promo_dialer_consent_yn",
    "busfunctionconsent_promotional_tcpaconsent_dialer_timestamp": "promo_dialer_consent_ts",
    "busfunctionconsent_promotional_tcpaconsent_sms_indicator": "promo_sms_consent_yn",
    "busfunctionconsent_promotional_tcpaconsent_sms_timestamp": "promo_sms_consent_ts",
    "busfunctionconsent_servicing_indicator": "servicing_consent_yn",
    "busfunctionconsent_servicing_timestamp": "servicing_consent_ts",
    "busfunctionconsent_servicing_tcpaconsent_dialer_indicator": "servicing_dialer_consent_yn",
    "busfunctionconsent_servicing_tcpaconsent_dialer_timestamp": "servicing_dialer_consent_ts",
    "busfunctionconsent_servicing_tcpaconsent_sms_indicator": "servicing_sms_consent_yn",
    "busfunctionconsent_servicing_tcpaconsent_sms_timestamp": "servicing_sms_consent_ts",
    "phonetypename": "phone_type",
    "contactstatus": "contact_status",
    "smscode": "sms_cd",
    "ipaddress": "ip_address",
    "customername": "customer_name",
    "roletype": "role_type",
    "appid": "application_id",
    "uaiid": "uai_id",
    "campaignid": "campaign_id",
    "responsekeyword": "response_keyword",
    "teammemberid": "team_member_id",
    "sourcescreenname": "source_screen_name",
    "customeraccountlookupid": "customer_account_lookup_id",
    "source": "source",
    "correlationid": "correlation_id",
    "ext_updated_at": "external_update_ts",
    "contactstatuschangetimestamp": "contact_status_update_ts",
    "createdat": "effective_ts",
    "updatedat": "update_ts",
    "deletedat": "delete_ts",
}

EVENT_COLUMNS = tuple(HISTORY_COLUMN_MAP)
HISTORY_COLUMNS = tuple(HISTORY_COLUMN_MAP.values())

PHONE_COLUMN = "phone_no"
ID_COLUMNS = ("application_id", "uai_id", "customer_account_lookup_id")
TIME_COLUMNS = tuple(name for name in HISTORY_COLUMNS if name.endswith("_ts"))
FLAG_COLUMNS = tuple(name for name in HISTORY_COLUMNS if name.endswith("_yn"))
CONSENT_FLAG_COLUMNS = tuple(
    name for name in FLAG_COLUMNS if name.endswith("_consent_yn")
)
CONSENT_TIME_COLUMNS = tuple(
    name for name in TIME_COLUMNS if name.endswith("_consent_ts")
)

# A change in any of these columns creates a new version; the event ID and timestamps are not tracked.
TRACKED_COLUMNS = tuple(
    name for name in HISTORY_COLUMNS if name not in ("id", PHONE_COLUMN, *TIME_COLUMNS)
)

PURPOSES = ("promo", "servicing")
CHANNELS = ("dialer", "sms")


def to_prepared_names(history_names: tuple[str, ...]) -> tuple[str, ...]:
    """Return the prepared column names that map to the given history columns."""
    return tuple(
        prepared_name
        for prepared_name, name in HISTORY_COLUMN_MAP.items()
        if name in history_names
    )


def _build_struct_type(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_EVENT_TYPES = dict.fromkeys(EVENT_COLUMNS, StringType()) | dict.fromkeys(
    to_prepared_names(FLAG_COLUMNS), BooleanType()
)
_HISTORY_TYPES = {
    "version_id": LongType(),
    **dict.fromkeys(HISTORY_COLUMNS, StringType()),
    **dict.fromkeys(ID_COLUMNS, LongType()),
    **dict.fromkeys(TIME_COLUMNS, TimestampType()),
    "created_by": StringType(),
    "record_created_ts": TimestampType(),
    "update_by": StringType(),
    "record_update_ts": TimestampType(),
    "expiration_ts": TimestampType(),
    "current_yn": StringType(),
    "year_effective_timestamp": IntegerType(),
    "month_effective_timestamp": IntegerType(),
}

INGESTED_SCHEMA = _build_struct_type(
    line_id=LongType(), batch_id=StringType(), **_EVENT_TYPES
)
PREPARED_SCHEMA = _build_struct_type(
    record_id=LongType(), batch_id=StringType(), **_EVENT_TYPES
)
HISTORY_SCHEMA = _build_struct_type(**_HISTORY_TYPES)

# Change sets and job-maintained tables also store the source record ID of each inserted version.
TABLE_SCHEMA = _build_struct_type(record_id=LongType(), **_HISTORY_TYPES)
