"""Purge the personal data of deleted phones from the raw, prepared and history stages.

A phone is deleted if its current version has a ``delete_ts``. The purge removes its entire history and all its events
except those that occurred after the deletion. The receipt is written first and the history is purged last, so an
interrupted run can be resumed.

Affected batches are overwritten in place. The history is rewritten in a single commit, and its old rows are only
physically deleted once the table's ``unused_folders`` have been expired.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.json_values import get_at_path, string_value
from lakeweir.operators.history import get_current_versions
from lakeweir.operators.shape import union_all
from lakeweir.operators.skew import HotKeys, broadcast_if_small, join_lookup
from lakeweir.plans import ingest
from lakeweir.plans.consent_model import INGESTED_SCHEMA, PHONE_COLUMN
from lakeweir.session import materialize, materialize_as_table, run_concurrently
from lakeweir.sources import filesystem
from lakeweir.sources.files import scan_batches, read_stored_schema
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.sinks import write_batches

_LINE_SCHEMA = "line_id bigint, batch_id string, line_text string"


@dataclass(frozen=True)
class ConsentStores:
    """Consent data locations: the dated Parquet batch folders for raw lines and prepared events, and the history table."""

    lines: str
    prepared: str
    history: KeyedTable


@dataclass(frozen=True)
class _PurgeStage:
    """A stage's ``rows``, identified by ``keys``. ``doomed`` holds the keys and phone of each row to delete."""

    rows: DataFrame
    keys: Sequence[str]
    doomed: DataFrame

    def survivors(self, rows: DataFrame) -> DataFrame:
        return join_lookup(
            rows, self.doomed, self.keys, [], "left_anti", HotKeys(tuple(self.keys))
        )


def open_receipts_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the audit table that records what each run deleted for each phone."""
    return KeyedTable(spark, f"{root}/purge_receipts", ["run_id", PHONE_COLUMN])


def _normalize_history_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_ts", F.lit(None).cast("timestamp"))


def _normalize_prepared_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            PHONE_COLUMN: F.col("phonenumber"),
            "event_ts": ingest.CONSENT_INGEST_SPEC.event_time,
        }
    )


def _normalize_raw_lines(rows: DataFrame) -> DataFrame:
    """Extract the phone and event time from every line that is a JSON object, even if it is not a valid event."""
    raw_fields = {
        name: string_value(get_at_path(F.col("document"), name))
        for name in ("phoneNumber", "updatedAt", "createdAt")
    }
    return _normalize_prepared_rows(ingest.parse_lines(rows).withColumns(raw_fields))


def _plan_stage_purge(
    rows: DataFrame,
    keys: Sequence[str],
    describe: Callable[[DataFrame], DataFrame],
    deletions: DataFrame,
) -> _PurgeStage:
    id_columns = dict.fromkeys([*keys, PHONE_COLUMN])
    normalized_df = materialize(describe(rows).select(*id_columns, "event_ts")).dropna(
        subset=PHONE_COLUMN
    )
    matched_df = join_lookup(
        normalized_df,
        deletions.select(PHONE_COLUMN, "delete_ts"),
        [PHONE_COLUMN],
        keys,
        "inner",
    )
    to_delete_df = matched_df.filter("(event_ts > delete_ts) IS NOT TRUE").select(
        *id_columns
    )
    return _PurgeStage(rows, keys, materialize_as_table(to_delete_df))


def _read_events(
    spark: SparkSession, folder: str, if_empty: StructType | str
) -> tuple[DataFrame, list[str]]:
    """Read a folder of batches with its full stored schema, and return the DataFrame and its key columns."""
    has_non_batch_entries = any(
        not name.startswith("batch_id=")
        for name in filesystem.list_child_names(spark, folder)
    )
    if has_non_batch_entries or not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"{folder} is no folder of dated batches")
    events_df = scan_batches(
        spark, folder, read_stored_schema(spark, folder) or if_empty
    )
    return events_df, [
        "batch_id",
        "record_id" if "record_id" in events_df.columns else "line_id",
    ]


def _build_receipt(deletions: DataFrame, **stages: _PurgeStage) -> DataFrame:
    to_delete_df = union_all(
        stage.doomed.select(PHONE_COLUMN, F.lit(True).alias(name))
        for name, stage in stages.items()
    )
    return deletions.join(
        to_delete_df.groupBy(PHONE_COLUMN).agg(
            *[F.count(name).alias(name) for name in stages]
        ),
        PHONE_COLUMN,
    )


def _rewrite_batches(stage: _PurgeStage, folder: str) -> None:
    affected_batches_df = broadcast_if_small(stage.doomed.select("batch_id").distinct())
    write_batches(
        materialize(
            stage.survivors(
                stage.rows.join(affected_batches_df, "batch_id", "left_semi")
            )
        ),
        folder,
        affected_batches_df,
    )


def _find_deleted_phones(history: DataFrame) -> DataFrame:
    current_df = get_current_versions(
        history.select(
            PHONE_COLUMN, "version_id", "delete_ts", "effective_ts", "current_yn"
        ),
        [PHONE_COLUMN],
    )
    return materialize_as_table(
        current_df.filter(F.isnotnull("delete_ts")).select(
            PHONE_COLUMN, "version_id", "delete_ts"
        )
    )


def purge_deleted(stores: ConsentStores, root: str, run_id: str) -> DataFrame:
    """Purge deleted phones and return a receipt with each phone's deletion version and deleted row counts per stage.

    Rerunning with the same ``run_id`` finishes any remaining deletes and returns the same receipt.
    """
    history_table = stores.history
    spark = stores.history.spark
    commit_label = f"purge {run_id}"
    receipts_table = open_receipts_table(spark, root)

    def read_receipt() -> DataFrame:
        return receipts_table.read().filter(F.col("run_id") == run_id).drop("run_id")

    if not history_table.has_label(commit_label):
        deletions_df = (
            read_receipt()
            if receipts_table.has_label(run_id)
            else _find_deleted_phones(history_table.read())
        )
        history_stage, prepared_stage, raw_stage = run_concurrently(
            spark,
            partial(
                _plan_stage_purge,
                history_table.read(),
                history_table.keys,
                _normalize_history_rows,
                deletions_df,
            ),
            partial(
                _plan_stage_purge,
                *_read_events(spark, stores.prepared, INGESTED_SCHEMA),
                _normalize_prepared_rows,
                deletions_df,
            ),
            partial(
                _plan_stage_purge,
                *_read_events(spark, stores.lines, _LINE_SCHEMA),
                _normalize_raw_lines,
                deletions_df,
            ),
        )
        if not receipts_table.has_label(run_id):
            receipt_df = _build_receipt(
                deletions_df,
                n_history=history_stage,
                n_prepared=prepared_stage,
                n_lines=raw_stage,
            )
            receipts_table.upsert(
                receipt_df.withColumn("run_id", F.lit(run_id)), label=run_id
            )
        run_concurrently(
            spark,
            partial(_rewrite_batches, prepared_stage, stores.prepared),
            partial(_rewrite_batches, raw_stage, stores.lines),
        )
        history_table.overwrite(
            history_stage.survivors(history_stage.rows), commit_label
        )
    return read_receipt()
