"""Ingest job: validate, flatten and deduplicate JSON Lines events, and write them as Parquet partitioned by batch.

The job writes ``prepared/batch_id=<id>``, ``ingest_rejects/batch_id=<id>/reject_reason=<reason>`` and the
``ingest_runs`` table under its root. A batch's row in that table is written last and marks the batch as finished.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lakeweir.errors import BatchFailedError, BatchAlreadyFinishedError
from lakeweir.functions.columns import column, pack_struct, quoted
from lakeweir.functions.json_schema import (
    DeclaredField,
    JsonSchema,
    iter_declared_fields,
    matches_schema_fast,
    to_spark_type,
    find_schema_violations,
)
from lakeweir.functions.json_values import (
    is_object,
    get_at_path,
    parse_strict,
    string_value,
    shorten_oversized_tokens,
)
from lakeweir.functions.json_walk import object_nodes
from lakeweir.functions.tags import tag_map
from lakeweir.functions.values import is_valid_for_type, try_parse_as
from lakeweir.operators import validate
from lakeweir.operators.dedupe import dedupe_latest
from lakeweir.operators.metrics import summarize_validation
from lakeweir.operators.shape import (
    evaluate_once,
    flatten_structs,
    normalize_column_names,
    union_all,
)
from lakeweir.operators.skew import broadcast_if_small, fits_broadcast
from lakeweir.plans import consent_model
from lakeweir.session import materialize, materialize_as_table, run_concurrently
from lakeweir.sources.files import scan_batches, scan_json_lines
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.row_places import fetch_column, row_location_columns
from lakeweir.sources.sinks import write_batches, write_rejects

# Maps each reject reason to its count column, in the order the checks run.
REJECT_COUNT_COLUMNS = {
    "malformed_json": "n_malformed",
    "empty_field": "n_empty_field",
    "zero_id": "n_zero_id",
    "schema_mismatch": "n_schema_mismatch",
    "duplicate": "n_duplicate",
}

REJECT_SCHEMA = (
    "line_id bigint, batch_id string, reject_reason string, kept_line_id bigint, line_text string, "
    "source_file string, line_no int"
)

_LINE_KEY = ["line_id", "batch_id"]


def _get_flattened_name(field: DeclaredField) -> str:
    return "_".join(field.path).lower()


@dataclass(frozen=True)
class IngestSpec:
    """Ingest configuration for one event feed.

    Attributes:
        schema: The JSON Schema of an event. Its leaf fields become the prepared columns, named by their
            path, joined with ``_`` and lower-cased.
        required: Top-level fields that must not be empty.
        id_field: The top-level field that identifies an event.
        zero_ids: Sentinel values that senders use for a missing id.
        same_event: Prepared columns that form the deduplication key within a batch.
        event_times: Prepared columns that may hold the event time, in order of precedence.
        tags: The ``key:value`` list used to tag the output.
        check_formats: Whether an invalid ``date-time`` value counts as a schema violation.
    """

    schema: JsonSchema
    required: Sequence[str]
    id_field: str
    zero_ids: Sequence[str]
    same_event: Sequence[str]
    event_times: Sequence[str]
    tags: str = ""
    check_formats: bool = False

    @property
    def columns(self) -> list[str]:
        return [
            _get_flattened_name(field)
            for field in iter_declared_fields(self.schema)
            if field.is_leaf
        ]

    @property
    def event_time(self) -> Column:
        return F.coalesce(
            *[try_parse_as(F.col(name), "timestamp") for name in self.event_times]
        )


CONSENT_INGEST_SPEC = IngestSpec(
    schema=consent_model.EVENT_SCHEMA,
    required=consent_model.REQUIRED_FIELDS,
    id_field="id",
    zero_ids=(consent_model.ZERO_UUID,),
    same_event=consent_model.to_prepared_names(
        (consent_model.PHONE_COLUMN, *consent_model.TRACKED_COLUMNS)
    ),
    event_times=("updatedat", "createdat"),
    tags="Domain:Loan,Classification:PII.Sensitive",
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``document`` column, which is null if the text is not strict JSON."""
    return evaluate_once(
        lines_df, document=parse_strict(shorten_oversized_tokens(F.col("line_text")))
    )


def validate_lines(lines_df: DataFrame, spec: IngestSpec) -> DataFrame:
    """Add ``reject_reason``, which is null for valid events. Also supports streaming DataFrames.

    Lines that pass the fast schema check skip parsing. The rest, including all rejects, are parsed into ``document``.
    ``json_text`` holds the line in a form that Spark can parse.
    """
    text = F.col("line_text")
    document = F.col("document")
    needs_full_check = F.col("_in_doubt")
    disallowed_values = dict.fromkeys(spec.required, ("",)) | {
        spec.id_field: ("", *spec.zero_ids)
    }
    full_check_condition = (
        F.lit(True)
        if spec.check_formats
        else ~matches_schema_fast(text, spec.schema, disallowed_values)
    )
    parsable_text = F.when(needs_full_check, shorten_oversized_tokens(text)).otherwise(
        text
    )
    prechecked_df = evaluate_once(
        evaluate_once(lines_df, _in_doubt=full_check_condition), json_text=parsable_text
    )
    parsed_df = evaluate_once(
        prechecked_df,
        document=F.when(needs_full_check, parse_strict(F.col("json_text"))),
    )
    rules = [
        validate.require_object(document),
        validate.require_fields(document, spec.required),
        validate.reject_sentinels(
            string_value(get_at_path(document, spec.id_field)), spec.zero_ids, "zero_id"
        ),
        validate.validate_json(document, spec.schema, spec.check_formats),
    ]
    return validate.route_records(parsed_df, rules, among=needs_full_check).drop(
        "_in_doubt"
    )


def parse_typed_events(validated_df: DataFrame, spec: IngestSpec) -> DataFrame:
    """Add the schema's top-level fields to validated lines as nested columns. They are null for rejected lines.

    Validation only accepts lines that Spark can parse. If an accepted line still fails to parse, the job fails.
    """
    valid_text = F.when(F.isnull("reject_reason"), F.col("json_text"))
    event = F.from_json(
        valid_text,
        to_spark_type(spec.schema),
        {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)},
    )
    return evaluate_once(validated_df, _event=event).selectExpr(
        "* EXCEPT (_event)", "_event.*"
    )


def flatten_events(validated_df: DataFrame, spec: IngestSpec) -> DataFrame:
    """Add the flattened, prepared columns to validated lines. They are null for rejected lines."""
    return normalize_column_names(
        flatten_structs(parse_typed_events(validated_df, spec), "_"), "lower"
    )


@dataclass(frozen=True)
class LabelledLines:
    """Validated lines, ``staged`` once as Parquet, and the ``duplicates`` found among the valid ones."""

    staged: DataFrame
    duplicates: DataFrame

    @cached_property
    def _are_few(self) -> bool:
        return fits_broadcast(self.duplicates.select(*_LINE_KEY, "kept_line_id"))

    @property
    def _duplicate_ids(self) -> DataFrame:
        return self.duplicates.select(*_LINE_KEY, "kept_line_id").hint(
            "broadcast" if self._are_few else "merge"
        )

    def kept(self) -> DataFrame:
        """Return the valid, deduplicated events."""
        return self.staged.filter(F.isnull("reject_reason")).join(
            self._duplicate_ids, _LINE_KEY, "left_anti"
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their text, ``reject_reason`` and, for duplicates, ``kept_line_id``."""
        invalid_df = self.staged.filter(F.isnotnull("reject_reason"))
        if self._are_few:
            duplicates_df = self.staged.join(self._duplicate_ids, _LINE_KEY)
        else:
            duplicates_df = fetch_column(
                self.duplicates, self.staged.schema["line_text"]
            )
        rejects_df = union_all(
            [invalid_df, duplicates_df.withColumn("reject_reason", F.lit("duplicate"))]
        )
        return rejects_df.select(
            *[field.split()[0] for field in REJECT_SCHEMA.split(",")]
        )

    def summary(self) -> DataFrame:
        """Return reconciliation counts per batch: files, total lines and lines by outcome."""
        reason = F.when(F.isnotnull("kept_line_id"), "duplicate").otherwise(
            F.col("reject_reason")
        )
        labelled_df = self.staged.join(
            self._duplicate_ids, _LINE_KEY, "left"
        ).withColumn("reject_reason", reason)
        return summarize_validation(labelled_df, ["batch_id"], REJECT_COUNT_COLUMNS)


def label_lines(
    lines_df: DataFrame, spec: IngestSpec, passthrough_columns: Sequence[str]
) -> LabelledLines:
    """Parse and validate each line once, then find duplicates using only a digest, event time and line id.

    ``passthrough_columns`` lists the prepared columns the caller needs, plus ``line_text`` if it needs the rejects.
    """
    source_columns = [*_LINE_KEY, "source_file", "line_no"]
    digest = F.unhex(F.sha2(F.to_json(pack_struct(spec.same_event)), 256))
    dedupe_columns = {"_digest": digest, "_event_time": spec.event_time}
    events_df = flatten_events(validate_lines(lines_df, spec), spec).withColumns(
        dedupe_columns
    )
    staged_df = materialize_as_table(
        events_df.select(
            *source_columns,
            "reject_reason",
            *dedupe_columns,
            *map(quoted, passthrough_columns),
        )
    )

    valid_df = staged_df.filter(F.isnull("reject_reason")).select(
        *source_columns, *dedupe_columns, *row_location_columns()
    )
    grouped_df = dedupe_latest(
        valid_df, ["_digest", "batch_id"], ["_event_time"], "line_id", "kept_line_id"
    )
    return LabelledLines(
        staged_df,
        materialize(grouped_df.filter("kept_line_id != line_id").drop(*dedupe_columns)),
    )


def get_prepared_folder(root: str) -> str:
    """Return the folder where ingest writes prepared batches for the history job."""
    return f"{root}/prepared"


def runs_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table that stores each batch's counts, ``failed`` flag and ``output_tags``."""
    return KeyedTable(spark, f"{root}/ingest_runs", ["batch_id"])


def write_quarantine(labelled_lines: LabelledLines, root: str) -> None:
    """Overwrite the stored rejects for the batches in ``labelled_lines``."""
    write_rejects(
        labelled_lines.rejected(),
        f"{root}/ingest_rejects",
        labelled_lines.staged.select("batch_id"),
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected lines of all batches."""
    return scan_batches(spark, f"{root}/ingest_rejects", REJECT_SCHEMA, "json")


def ingest(
    lines_df: DataFrame, root: str, spec: IngestSpec = CONSENT_INGEST_SPEC
) -> DataFrame:
    """Ingest all unfinished batches in ``lines_df`` in a single pass and return this run's counts.

    A batch with no valid events is reported as failed without blocking the others. It stays
    unfinished, so it can be resubmitted.
    """
    spark = lines_df.sparkSession
    runs = runs_table(spark, root)
    if runs.exists():
        finished_batches_df = runs.read().filter("NOT failed").select("batch_id")
        lines_df = validate.drop_flagged(
            lines_df, broadcast_if_small(finished_batches_df), ["batch_id"]
        )
    labelled_lines = label_lines(lines_df, spec, ["line_text", *spec.columns])
    prepared_df = labelled_lines.kept().select(*_LINE_KEY, *map(quoted, spec.columns))
    summary_df, *_ = run_concurrently(
        spark,
        lambda: materialize(
            labelled_lines.summary().withColumn(
                "n_valid", F.expr("n_kept + n_duplicate")
            )
        ),
        lambda: write_quarantine(labelled_lines, root),
        lambda: write_batches(
            prepared_df,
            get_prepared_folder(root),
            labelled_lines.staged.select("batch_id"),
        ),
    )
    runs.upsert(
        summary_df.withColumn(
            "output_tags", F.when(~F.col("failed"), tag_map(F.lit(spec.tags)))
        )
    )
    return summary_df


def ingest_files(
    spark: SparkSession,
    batch_id: str,
    paths: Sequence[str],
    root: str,
    spec: IngestSpec = CONSENT_INGEST_SPEC,
) -> Row:
    """Ingest new JSON Lines files as one batch and return its counts.

    Raises:
        ValueError: No files were given.
        FileNotFoundError: An input file does not exist.
        BatchAlreadyFinishedError: The batch has already been ingested.
        BatchFailedError: The batch has no valid events. Its rejects are still written.
    """
    runs = runs_table(spark, root)
    if (
        runs.exists()
        and not runs.read()
        .filter((F.col("batch_id") == batch_id) & ~F.col("failed"))
        .isEmpty()
    ):
        raise BatchAlreadyFinishedError(f"Batch {batch_id} has already been ingested")
    counts = ingest(scan_json_lines(spark, paths, batch_id), root, spec).first()
    if counts is None or counts.failed:
        raise BatchFailedError(f"Batch {batch_id} has no valid event")
    return counts


def schema_violations(
    lines_df: DataFrame, spec: IngestSpec = CONSENT_INGEST_SPEC
) -> DataFrame:
    """List all schema violations in each JSON object, regardless of any other reject reason."""
    document = F.col("document")
    candidates_df = parse_lines(
        lines_df.filter(~matches_schema_fast(F.col("line_text"), spec.schema))
    )
    return candidates_df.filter(is_object(document)).select(
        "line_id", F.inline(find_schema_violations(document, spec.schema))
    )


def find_unparseable_timestamps(
    lines_df: DataFrame, spec: IngestSpec = CONSENT_INGEST_SPEC
) -> DataFrame:
    """List the unparseable timestamp fields in valid events, and whether each event still has an event time."""
    timestamp_columns = [
        column(_get_flattened_name(field)).alias(field.dotted)
        for field in iter_declared_fields(spec.schema)
        if field.is_time
    ]
    events_df = evaluate_once(
        flatten_events(validate_lines(lines_df, spec), spec),
        has_event_time=spec.event_time.isNotNull(),
    )
    return (
        events_df.unpivot(
            ["line_id", "has_event_time"], timestamp_columns, "field_path", "raw_text"
        )
        .filter(
            F.isnotnull("raw_text") & ~is_valid_for_type(F.col("raw_text"), "timestamp")
        )
        .select("line_id", "field_path", "raw_text", "has_event_time")
    )


def profile_field_types(
    lines_df: DataFrame, spec: IngestSpec = CONSENT_INGEST_SPEC
) -> DataFrame:
    """Count lines per field path and JSON type to detect schema drift."""
    nodes_df = lines_df.select(
        "batch_id", object_nodes(F.col("line_text"), with_objects=True).alias("nodes")
    )
    field_types_df = nodes_df.selectExpr(
        "batch_id", "nodes.paths AS field_path", "nodes.json_types AS json_type"
    )

    # A line can only have duplicate paths if one of its keys contains a dot.
    pairs = F.arrays_zip("field_path", "json_type")
    has_duplicate_paths = F.array_distinct("field_path") != F.col("field_path")
    return (
        field_types_df.select(
            "batch_id",
            F.inline(
                F.when(has_duplicate_paths, F.array_distinct(pairs)).otherwise(pairs)
            ),
        )
        .groupBy("field_path", "json_type", "batch_id")
        .agg(F.count("*").alias("n_lines"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .withColumn(
            "declared",
            F.col("field_path").isin(
                [field.dotted for field in iter_declared_fields(spec.schema)]
            ),
        )
    )


def sample_rejects(rejects_df: DataFrame, sample_size: int = 5) -> DataFrame:
    """Take a deterministic sample of rejected lines per batch and reason, ranked by the SHA-256 of their ids.

    Spark also applies the rank limit before the shuffle, so a large group shuffles only ``sample_size`` rows per task.
    """
    group_keys = ["batch_id", "reject_reason"]
    window = Window.partitionBy(*group_keys).orderBy(
        F.sha2(F.col("line_id").cast("string"), 256)
    )
    sample_df = rejects_df.withColumn(
        "sample_rank", F.row_number().over(window)
    ).filter(F.col("sample_rank") <= sample_size)
    group_counts_df = rejects_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_in_group")
    )
    return sample_df.join(group_counts_df, group_keys).select(
        "line_id", *group_keys, "sample_rank", "n_in_group", "line_text"
    )
