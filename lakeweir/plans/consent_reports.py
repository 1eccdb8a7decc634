"""Campaign and compliance reports built from the consent history."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when, pack_struct
from lakeweir.operators import intervals
from lakeweir.operators.dedupe import find_duplicate_keys
from lakeweir.operators.graph import group_by_shared_values
from lakeweir.operators.history import (
    RECORD_ID,
    VERSION_ID,
    compare_with_current,
    has_key_and_event_time,
    get_current_versions,
    seed_with_current,
)
from lakeweir.operators.skew import HotKeys, add_group_max, join_lookup
from lakeweir.operators.timeline import Timeline
from lakeweir.operators.versions import (
    CURRENT_FLAG,
    EFFECTIVE_TS,
    EXPIRATION_TS,
    number_versions,
    add_update_time,
)
from lakeweir.plans.consent_model import (
    CHANNELS,
    CONSENT_FLAG_COLUMNS,
    FLAG_COLUMNS,
    PHONE_COLUMN,
    PURPOSES,
    TRACKED_COLUMNS,
)
from lakeweir.session import materialize


def get_current_consent(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each phone's current version with its flags and any ``extra_columns``."""
    return get_current_versions(
        history.select(
            PHONE_COLUMN,
            VERSION_ID,
            EFFECTIVE_TS,
            *FLAG_COLUMNS,
            *extra_columns,
            CURRENT_FLAG,
        ),
        [PHONE_COLUMN],
    ).drop(CURRENT_FLAG)


def find_null_regressions(records: DataFrame, history: DataFrame) -> DataFrame:
    """Find previously set consent flags that are null in a new record, with the last known value and its record ID."""

    def build_known_value(flag: str) -> Column:
        source_record_id = F.col(RECORD_ID).alias("known_from_record_id")
        return F.when(
            F.isnotnull(flag),
            F.struct(F.col(flag).alias("last_known_yn"), source_record_id),
        )

    def build_regression(flag: str) -> Column:
        return F.struct(
            F.lit(flag).alias("flag_name"),
            F.when(F.isnull(flag), F.col(f"_{flag}")).alias("known"),
        )

    def add_last_known_values(df: DataFrame, timeline: Timeline) -> DataFrame:
        eligible = compare_with_current(df, timeline).filter(
            "is_carried OR (is_record AND NOT backdated)"
        )
        return timeline.annotate(
            eligible,
            previous={
                f"_{flag}": build_known_value(flag) for flag in CONSENT_FLAG_COLUMNS
            },
        )

    valid_records = records.filter(has_key_and_event_time([PHONE_COLUMN])).select(
        RECORD_ID, PHONE_COLUMN, EFFECTIVE_TS, *CONSENT_FLAG_COLUMNS
    )
    stored_versions = history.select(
        VERSION_ID, PHONE_COLUMN, EFFECTIVE_TS, CURRENT_FLAG, *CONSENT_FLAG_COLUMNS
    )
    seeded, timeline = seed_with_current(valid_records, stored_versions, [PHONE_COLUMN])
    return (
        timeline.apply(seeded, add_last_known_values)
        .select(
            RECORD_ID,
            PHONE_COLUMN,
            F.inline(F.array(*map(build_regression, CONSENT_FLAG_COLUMNS))),
        )
        .filter(F.col("known").isNotNull())
        .select(RECORD_ID, "flag_name", PHONE_COLUMN, "known.*")
    )


def build_version_report(history: DataFrame) -> DataFrame:
    """Number each phone's versions, and derive when each was superseded in the warehouse."""

    def add_version_columns(df: DataFrame, timeline: Timeline) -> DataFrame:
        numbered = add_update_time(
            number_versions(df, timeline),
            timeline,
            "record_created_ts",
            "last_touched_ts",
        )
        return add_group_max(
            numbered, [PHONE_COLUMN], "version_no", "n_versions", timeline.hot
        )

    versions = intervals.only_versions(history).select(
        VERSION_ID, PHONE_COLUMN, EFFECTIVE_TS, "record_created_ts"
    )
    numbered_versions = intervals.version_timeline(versions, [PHONE_COLUMN]).apply(
        versions, add_version_columns
    )
    is_latest = (F.col("version_no") == F.col("n_versions")).alias("is_latest")
    return numbered_versions.select(
        VERSION_ID,
        PHONE_COLUMN,
        "version_no",
        "n_versions",
        is_latest,
        "last_touched_ts",
    )


def find_duplicate_start_times(history: DataFrame) -> DataFrame:
    """Find versions with the same phone and effective timestamp, and count the distinct states in each group."""
    key_columns = [PHONE_COLUMN, EFFECTIVE_TS]
    versions = intervals.only_versions(history).select(
        VERSION_ID, *key_columns, pack_struct(TRACKED_COLUMNS).alias("state")
    )
    hot_keys = HotKeys.find(versions, key_columns)
    duplicates = materialize(
        find_duplicate_keys(versions, key_columns, VERSION_ID, hot_keys)
    )
    group_stats = duplicates.groupBy(*key_columns).agg(
        F.count_distinct("state").alias("n_states"), F.max(VERSION_ID).alias("last_id")
    )
    is_last = (F.col(VERSION_ID) == F.col("last_id")).alias("is_last")
    return join_lookup(
        duplicates, group_stats, key_columns, [VERSION_ID], hot=hot_keys
    ).select(VERSION_ID, *key_columns, "n_rows", "n_states", is_last)


def get_consent_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each phone's consent at ``as_of``, and whether its current flags differ."""
    snapshot = intervals.in_force_at(
        history.select(
            PHONE_COLUMN, VERSION_ID, EFFECTIVE_TS, *FLAG_COLUMNS, EXPIRATION_TS
        ),
        [PHONE_COLUMN],
        as_of,
    )
    current_flags = get_current_consent(history).select(
        PHONE_COLUMN, pack_struct(FLAG_COLUMNS).alias("flags_now")
    )
    compared = snapshot.join(current_flags, PHONE_COLUMN, "left").withColumn(
        "changed_since", pack_struct(FLAG_COLUMNS) != F.col("flags_now")
    )
    return compared.drop(EXPIRATION_TS, "flags_now")


def compute_contact_permissions(history: DataFrame) -> DataFrame:
    """Determine whether contact is allowed for each phone, purpose and channel. A null consent flag never allows contact."""

    def build_permission(purpose: str, channel: str) -> Column:
        purpose_consent = F.col(f"{purpose}_consent_yn")
        channel_consent = F.col(f"{purpose}_{channel}_consent_yn")
        decision_rules = [
            ("deleted", F.col("delete_ts").isNotNull()),
            (
                "do_not_call",
                (F.col("national_dnc_yn") == "Y") & F.lit(purpose == "promo"),
            ),
            ("refused", (purpose_consent == "N") | (channel_consent == "N")),
            ("allowed", (purpose_consent == "Y") & (channel_consent == "Y")),
        ]
        decision = case_when(decision_rules, "unknown").alias("decision")
        return F.struct(
            F.lit(purpose).alias("purpose"), F.lit(channel).alias("channel"), decision
        )

    permissions = F.array(
        *[
            build_permission(purpose, channel)
            for purpose, channel in product(PURPOSES, CHANNELS)
        ]
    )
    return get_current_consent(history, "delete_ts").select(
        PHONE_COLUMN, F.inline(permissions), VERSION_ID
    )


def check_contact_attempts(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Check each contact attempt against the consent version in effect at its ``attempted_at``."""
    flag_columns = {
        pair: "{}_{}_consent_yn".format(*pair) for pair in product(PURPOSES, CHANNELS)
    }
    versions = history.select(
        PHONE_COLUMN, VERSION_ID, EFFECTIVE_TS, EXPIRATION_TS, *flag_columns.values()
    )
    version = F.col("version")
    purpose = F.col("purpose")
    channel = F.col("channel")
    flag = F.coalesce(
        *[
            F.when((purpose == p) & (channel == c), version[name])
            for (p, c), name in flag_columns.items()
        ]
    )
    verdict_rules = [
        ("no_version", version.isNull()),
        ("no_such_flag", ~purpose.isin(*PURPOSES) | ~channel.isin(*CHANNELS)),
        ("granted", flag == "Y"),
        ("refused", flag == "N"),
    ]
    return intervals.attach_in_force(
        attempts, versions, [PHONE_COLUMN], "attempted_at"
    ).select(
        *attempts.columns,
        version[VERSION_ID].alias(VERSION_ID),
        case_when(verdict_rules, "unstated").alias("verdict"),
    )


def count_daily_audience(history: DataFrame) -> DataFrame:
    """Return daily counts of phones with each consent at midnight, and of promotional opt-ins and opt-outs."""
    promo_column = "promo_consent_yn"
    audience_filters = {
        "n_phones": F.lit(True),
        "n_promo": F.col(promo_column) == "Y",
        "n_servicing": F.col("servicing_consent_yn") == "Y",
        "n_dnc": F.col("national_dnc_yn") == "Y",
    }
    transitions = {
        "n_opt_ins": (promo_column, "N", "Y"),
        "n_opt_outs": (promo_column, "Y", "N"),
    }
    return intervals.daily_counts(
        history, [PHONE_COLUMN], audience_filters, transitions
    )


def get_linking_ids() -> Column:
    """Return an array of the IDs that link history rows, prefixed by column name so the two ID types never collide."""
    id_columns = ("uai_id", "customer_account_lookup_id")
    return F.array(
        *[
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in id_columns
        ]
    )


def group_linked_phones(history: DataFrame) -> DataFrame:
    """Group phones into connected components based on shared customer or account IDs."""
    components = group_by_shared_values(
        history.select(
            F.col(PHONE_COLUMN).alias("node"),
            F.explode(get_linking_ids()).alias("value"),
        )
    )
    return components.selectExpr(
        f"node AS {PHONE_COLUMN}",
        "component AS group_phone",
        "component_size AS group_size",
    )
