"""Standardize prepared consent events for the warehouse and report on the data that senders deliver."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.functions.instants import parse_batch_timestamp
from lakeweir.functions.values import is_valid_for_type
from lakeweir.operators import shape
from lakeweir.operators.dedupe import find_duplicate_keys, keep_last_per_key
from lakeweir.operators.skew import HotKeys
from lakeweir.operators.versions import EFFECTIVE_TS
from lakeweir.plans import consent_model as model
from lakeweir.plans.ingest import CONSENT_INGEST_SPEC
from lakeweir.session import materialize
from lakeweir.sources.files import scan_batch
from lakeweir.sources.local import create_local_df
from lakeweir.sources.sinks import create_single_batch_df, write_batches

# Deduplication key: records that match on these columns are the same consent statement.
STATEMENT_KEY = (
    model.PHONE_COLUMN,
    EFFECTIVE_TS,
    *model.FLAG_COLUMNS,
    *model.CONSENT_TIME_COLUMNS,
)


def has_record_ids(prepared_df: DataFrame) -> bool:
    """Return whether the events have an id column to use as a tiebreaker."""
    return bool(
        {"record_id", "line_id"} & {name.lower() for name in prepared_df.columns}
    )


def map_hot_keys_to_raw_phone(hot_keys: HotKeys) -> HotKeys:
    """Map hot keys to the raw ``phonenumber`` column, for use on events before ``standardize``."""
    return replace(hot_keys, keys=("phonenumber",))


def ensure_record_ids(
    prepared_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add a ``record_id`` tiebreaker if there is none: the row number per phone, ordered by raw event values."""
    if has_record_ids(prepared_df):
        return prepared_df
    indexed_df = prepared_df.withColumn("_copy", F.monotonically_increasing_id())
    order_by = [*model.EVENT_COLUMNS, "_copy"]
    return shape.add_row_numbers(
        indexed_df, order_by, "record_id", ["phonenumber"], hot_keys
    ).drop("_copy")


def standardize(prepared_df: DataFrame) -> DataFrame:
    """Convert events to the history schema: warehouse names, typed ids and timestamps, Y/N flags and effective time.

    Event column names are matched case-insensitively, so the senders' original casing is accepted.
    """
    column_map = {**model.HISTORY_COLUMN_MAP, "line_id": "record_id"}
    return (
        prepared_df.transform(
            shape.rename_columns,
            {name: column_map.get(name.lower(), name) for name in prepared_df.columns},
        )
        .transform(shape.cast_integers, model.ID_COLUMNS)
        .transform(shape.cast_timestamps, model.TIME_COLUMNS)
        .transform(shape.effective_time, ["update_ts", EFFECTIVE_TS], EFFECTIVE_TS)
        .transform(shape.encode_flags, model.FLAG_COLUMNS)
    )


def drop_unusable_from_batch(spark: SparkSession, root: str, batch_id: str) -> None:
    """Rewrite a stored batch, dropping records that are missing a phone number or event time."""
    batch_df = scan_batch(spark, root, batch_id)
    usable_df = batch_df.filter(
        F.col("phonenumber").isNotNull() & CONSENT_INGEST_SPEC.event_time.isNotNull()
    )
    write_batches(materialize(usable_df), root, create_single_batch_df(spark, batch_id))


def get_latest_statements(prepared_df: DataFrame) -> DataFrame:
    """Deduplicate consent statements across batches, keeping the most recently updated record and a copy count."""
    records_df = standardize(prepared_df).select(
        "record_id", "batch_id", "update_ts", *STATEMENT_KEY
    )
    latest_df = keep_last_per_key(
        records_df, STATEMENT_KEY, ["update_ts", "record_id"], n_copies=F.count("*")
    )
    return latest_df.select(
        "record_id", "batch_id", model.PHONE_COLUMN, EFFECTIVE_TS, "n_copies"
    )


def _count_duplicates_per_id(
    records_df: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    return (
        records_df.groupBy("id")
        .agg(
            F.count("*").alias("n_records"),
            count_distinct("batch_id").alias("n_batches"),
            count_distinct("content").alias("n_variants"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(F.col("n_records") > 1)
        .withColumn(
            "repeat_kind",
            F.when(F.col("n_variants") == 1, "redelivery").otherwise("conflict"),
        )
    )


def find_duplicate_ids(prepared_df: DataFrame) -> DataFrame:
    """Report each duplicate event id as a ``redelivery`` or, if the contents differ, a ``conflict``.

    Two distinct counts make Spark expand each record into three and shuffle twice. That is only worthwhile for hot
    ids, which it spreads across tasks. All other records are shuffled once by id and counted within their partition.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*model.EVENT_COLUMNS)), 256))
    records_df = prepared_df.filter(F.col("id").isNotNull()).select(
        "id", "batch_id", "record_id", content_hash.alias("content")
    )
    hot_keys = HotKeys.find(records_df, ["id"])
    non_skewed_df = find_duplicate_keys(
        records_df.filter(~hot_keys.is_hot), ["id"], "record_id", HotKeys(hot_keys.keys)
    )
    duplicates_df = _count_duplicates_per_id(
        non_skewed_df, lambda name: F.size(F.collect_set(name)).cast("bigint")
    )
    return (
        duplicates_df.union(
            _count_duplicates_per_id(
                records_df.filter(hot_keys.is_hot), F.count_distinct
            )
        )
        if hot_keys
        else duplicates_df
    )


def count_cast_failures(prepared_df: DataFrame) -> DataFrame:
    """Count the id and timestamp values that become null when cast, per sender and column."""
    column_types = dict.fromkeys(model.to_prepared_names(model.ID_COLUMNS), "bigint")
    column_types |= dict.fromkeys(
        model.to_prepared_names(model.TIME_COLUMNS), "timestamp"
    )
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnotnull(name).alias("has_value"),
            F.when(~is_valid_for_type(F.col(name), field_type), F.col(name)).alias(
                "lost"
            ),
        )
        for name, field_type in column_types.items()
    ]
    return (
        prepared_df.select("source", F.inline(F.array(*checks)))
        .groupBy("source", "column_name", "lost")
        .agg(F.count_if("has_value").alias("n_values"), F.count("lost").alias("n_lost"))
        .groupBy("source", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_lost").alias("n_lost"),
            F.min("lost").alias("example"),
        )
    )


def estimate_distinct_phones(prepared_df: DataFrame) -> DataFrame:
    """Estimate distinct phones per batch and sender, per batch, per sender and overall, with about 1% error.

    HyperLogLog sketches are built once at the finest grain, then merged to produce the subtotals.
    """
    sketches_df = (
        prepared_df.filter(F.col("phonenumber").isNotNull())
        .groupBy("batch_id", "source")
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_agg(F.xxhash64("phonenumber"), 14).alias("phones"),
        )
    )
    grains = [
        (name, F.grouping_id() == index)
        for index, name in enumerate(["batch_source", "batch", "source", "all"])
    ]
    return (
        sketches_df.cube("batch_id", "source")
        .agg(
            case_when(grains).alias("grain"),
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("approx_phones"),
        )
        .select("grain", "batch_id", "source", "n_records", "approx_phones")
    )


def estimate_arrival_lags(prepared_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the event-to-batch lag in seconds for each sender, with a rank error of 0.01%."""
    lag_seconds = F.unix_seconds(
        parse_batch_timestamp(F.col("batch_id"))
    ) - F.unix_seconds(CONSENT_INGEST_SPEC.event_time)
    probabilities = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
    quantiles = F.percentile_approx("lag", list(probabilities.values()), 10_000)
    return (
        shape.evaluate_once(prepared_df, lag=lag_seconds)
        .filter(F.col("lag").isNotNull())
        .groupBy("source")
        .agg(
            F.count("*").alias("n_records"),
            F.max("lag").alias("max_lag"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def find_heavy_hitter_phones(
    prepared_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Report the phones that account for more than ``min_share`` of all records with a phone number.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, with no false negatives.
    Only the candidates are counted, which avoids shuffling all of the table's distinct phones.
    """
    phones_df = prepared_df.filter(F.col("phonenumber").isNotNull()).select(
        F.col("phonenumber").alias(model.PHONE_COLUMN)
    )
    n_total = phones_df.count()
    candidate_phones = phones_df.freqItems([model.PHONE_COLUMN], min_share / 2).first()[
        0
    ]
    candidates_df = create_local_df(
        prepared_df.sparkSession,
        [(phone,) for phone in candidate_phones],
        phones_df.schema,
    )
    return (
        phones_df.join(F.broadcast(candidates_df), model.PHONE_COLUMN, "left_semi")
        .groupBy(model.PHONE_COLUMN)
        .agg(F.count("*").alias("approx_records"))
        .filter(F.col("approx_records") > n_total * min_share)
        .withColumn("n_total", F.lit(n_total).cast("bigint"))
    )
