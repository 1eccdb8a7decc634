"""Data quality gate: validate every landed file and publish only the valid records of passing files.

Under the gate's root, ``published`` is partitioned by feed and batch, while ``findings``, ``rejects``,
``verdicts`` and ``batch_verdicts`` are partitioned by feed and run. For CSV files, only invalid lines are
materialized between validation and publishing, because reparsing a valid line is cheaper than storing it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeweir.errors import FileValidationError
from lakeweir.functions.columns import quoted
from lakeweir.functions.values import SPARK_TYPES
from lakeweir.operators import contracts, records
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.operators.shape import clean_strings, conform_to_schema
from lakeweir.operators.verdicts import (
    COUNTED_VERDICTS,
    HARD_POLICY,
    SOFT_POLICY,
    GatePolicy,
    batch_verdicts,
    compute_file_verdicts,
    find_invalid_records,
    reject_reason,
)
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources import filesystem
from lakeweir.sources.files import resolve_input_files, scan_batches, scan_lines
from lakeweir.sources.local import as_struct
from lakeweir.sources.sinks import write_batches, write_findings, write_soft_rejects

_FILE_COLUMNS = "file_id bigint, file_path string, feed string, batch_id string"
_VERDICT_COLUMNS = (
    "verdict string, n_records bigint, n_rejected bigint, n_published bigint"
)
_RECORDS_PER_FILE = 500_000


@dataclass(frozen=True)
class GateResult:
    """Validation results for ``contents``: each landed file's layout and verdict, and the invalid records."""

    verdicts: DataFrame
    faulty: DataFrame
    contents: records.FileContents
    policy: GatePolicy

    def rejected(self, *file_columns: str) -> DataFrame:
        """Return rejected records from structurally valid files, with the requested ``file_columns``."""
        line_range = ["first_line_no", "last_line_no"]
        files = self.verdicts.filter(F.col("verdict").isin(*COUNTED_VERDICTS))
        rejects = self.faulty.filter(F.isnotnull("reject_reason")).drop(
            "type", "nullability"
        )
        return records.join_layouts(
            rejects, files.select("file_id", *line_range, *file_columns)
        ).drop(*line_range)

    def published(self, feed: str | None = None) -> DataFrame:
        """Return accepted records from passing files, optionally filtered to one feed."""
        passing_files = self.verdicts.filter("verdict = 'pass'")
        passing_files = (
            passing_files
            if feed is None
            else passing_files.filter(F.col("feed") == feed)
        )
        parsed_records = records.parse_file_records(
            passing_files, self.contents, records.get_file_formats(passing_files)
        )
        return parsed_records.filter(reject_reason(self.policy).isNull())


def evaluate_files(
    listing: DataFrame,
    lines: DataFrame,
    schemas: DataFrame,
    policy: GatePolicy = HARD_POLICY,
) -> GateResult:
    """Validate all listed files against their contracts without writing any output."""
    contents = records.FileContents(
        records.landed_files(listing), lines, read_again=True
    )
    formats = records.get_file_formats(contents.files)
    infer_layouts = (
        records.observe_columns if "json" in formats else records.describe_files
    )
    layouts = materialize(
        contracts.add_declared_schema(
            contracts.join_contracts(infer_layouts(contents), schemas)
        )
    )
    invalid_records = materialize(
        find_invalid_records(layouts, contents, policy, formats)
    )
    return GateResult(
        materialize(compute_file_verdicts(layouts, invalid_records, policy)),
        invalid_records,
        contents,
        policy,
    )


def _build_cast_expressions(versions: Sequence[Row]) -> list[str]:
    """Build SQL expressions that extract and cast a feed's columns from ``values`` for each schema version.

    Values from passing files are in contract order. A column whose type differs between versions stays a string.
    """
    cases_by_column = defaultdict(list)
    types_by_column = defaultdict(set)
    for version in versions:
        for index, (name, field_type, _) in enumerate(version.contract):
            cases_by_column[name].append(
                f"WHEN {version.schema_version} THEN values[{index}]"
            )
            types_by_column[name].add(SPARK_TYPES[field_type])
    resolved_types = {
        name: types.pop() if len(types) == 1 else "string"
        for name, types in types_by_column.items()
    }
    return [
        f"CAST(CASE schema_version {' '.join(cases)} END AS {resolved_types[name]}) AS {quoted(name)}"
        for name, cases in cases_by_column.items()
    ]


def get_published_folder(root: str, feed: str) -> str:
    """Return the path of a feed's published Parquet table, which has the contract columns, ``_file_id`` and ``_line_no``."""
    return filesystem.build_partition_path(f"{root}/published", {"feed": feed})


def _publish_feed(
    judgement: GateResult, root: str, unit: str, feed: str, versions: Sequence[Row]
) -> None:
    lineage_exprs = ["file_id AS _file_id", "line_no AS _line_no"]
    bucket_expr = f"pmod(hash(file_id, line_no), ceil(n_in_folder / {_RECORDS_PER_FILE})) AS _piece"
    partition_counts = judgement.verdicts.groupBy("feed", unit).agg(
        F.sum("n_published").alias("n_in_folder")
    )
    result_with_counts = replace(
        judgement, verdicts=judgement.verdicts.join(partition_counts, ["feed", unit])
    )
    typed_records = result_with_counts.published(feed).selectExpr(
        *lineage_exprs, *_build_cast_expressions(versions), unit, bucket_expr
    )
    if judgement.policy.cleaning:
        typed_records = clean_strings(
            typed_records, judgement.policy.cleaning, keep=[unit]
        )
    if judgement.policy.drops_copies:
        typed_records = keep_last_per_key(
            typed_records,
            typed_records.drop("_line_no", "_piece").columns,
            ["_line_no"],
        )
    batches = judgement.contents.files.filter(F.col("feed") == feed).select(unit)
    write_batches(
        typed_records, get_published_folder(root, feed), batches, piece="_piece"
    )


def publish(
    judgement: GateResult, schemas: DataFrame, root: str, unit: str = "batch_id"
) -> None:
    """Overwrite the evaluated batches with their valid, typed records, partitioned by feed and the listing column ``unit``."""
    feeds = judgement.contents.files.select("feed").distinct()
    feed_contracts = (
        contracts.get_feed_contracts(schemas).join(feeds, "feed", "left_semi").collect()
    )
    contracts_by_feed = groupby(sorted(feed_contracts), lambda version: version.feed)
    write_tasks = [
        partial(_publish_feed, judgement, root, unit, feed, list(versions))
        for feed, versions in contracts_by_feed
    ]
    run_concurrently(schemas.sparkSession, *write_tasks)


def _add_run_id(df: DataFrame, run_id: str) -> DataFrame:
    return df.withColumn("run_id", F.lit(run_id))


def _get_run_partitions(judgement: GateResult, run_id: str) -> DataFrame:
    return _add_run_id(judgement.contents.files.select("feed"), run_id)


def save_findings(judgement: GateResult, root: str, run_id: str) -> None:
    """Write a JSON finding for each failed file check, partitioned by severity."""
    verdicts = _add_run_id(judgement.verdicts, run_id)
    findings = verdicts.select(
        "file_id", "file_path", "feed", "batch_id", "run_id", F.inline("findings")
    )
    write_findings(findings, f"{root}/findings", _get_run_partitions(judgement, run_id))


def read_findings(spark: SparkSession, root: str) -> DataFrame:
    """Read the findings for all feeds and runs."""
    schema = (
        f"{_FILE_COLUMNS}, check string, severity string, detail string, run_id string"
    )
    return scan_batches(spark, f"{root}/findings", schema, "json")


def save_rejects(judgement: GateResult, root: str, run_id: str) -> None:
    """Quarantine the rejected records with their original text."""
    rejects = _add_run_id(judgement.rejected("file_path", "feed", "batch_id"), run_id)
    write_soft_rejects(
        rejects, f"{root}/rejects", _get_run_partitions(judgement, run_id)
    )


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected records for all feeds and runs."""
    schema = f"{_FILE_COLUMNS}, line_no int, reject_reason string, line_text string, run_id string"
    return scan_batches(spark, f"{root}/rejects", schema)


def save_verdicts(judgement: GateResult, root: str, run_id: str) -> None:
    """Write each file's verdict and record counts."""
    verdicts = conform_to_schema(
        judgement.verdicts, as_struct(f"{_FILE_COLUMNS}, {_VERDICT_COLUMNS}")
    )
    write_batches(
        _add_run_id(verdicts, run_id),
        f"{root}/verdicts",
        _get_run_partitions(judgement, run_id),
    )


def read_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Read the file verdicts for all feeds and runs."""
    return scan_batches(
        spark, f"{root}/verdicts", f"{_FILE_COLUMNS}, {_VERDICT_COLUMNS}, run_id string"
    )


def save_batch_verdicts(judgement: GateResult, root: str, run_id: str) -> None:
    """Write a JSON report with each batch's verdict and all of its failed files."""
    report = _add_run_id(batch_verdicts(judgement.verdicts), run_id)
    write_batches(
        report,
        f"{root}/batch_verdicts",
        _get_run_partitions(judgement, run_id),
        data_format="json",
    )


def write_gate_result(
    judgement: GateResult, schemas: DataFrame, root: str, run_id: str
) -> None:
    """Write verdicts, findings and rejects, and publish the valid, typed records if the policy enables it.

    A rerun overwrites the partitions for its own batches and ``run_id``.
    """
    report_writers = (save_findings, save_rejects, save_verdicts, save_batch_verdicts)
    publish_tasks = (
        [partial(publish, judgement, schemas, root)]
        if judgement.policy.publishes
        else []
    )
    run_concurrently(
        schemas.sparkSession,
        *publish_tasks,
        *(partial(writer, judgement, root, run_id) for writer in report_writers),
    )


def run_quality_gate(
    listing: DataFrame,
    lines: DataFrame,
    schemas: DataFrame,
    root: str,
    run_id: str,
    policy: GatePolicy = HARD_POLICY,
) -> DataFrame:
    """Validate all listed files, write the outputs required by the policy, and return the verdicts."""
    gate_result = evaluate_files(listing, lines, schemas, policy)
    write_gate_result(gate_result, schemas, root, run_id)
    return gate_result.verdicts


def run_quality_audit(
    listing: DataFrame, lines: DataFrame, schemas: DataFrame, root: str, run_id: str
) -> DataFrame:
    """Run the gate in report-only mode, which applies fewer checks and publishes nothing."""
    return run_quality_gate(listing, lines, schemas, root, run_id, SOFT_POLICY)


def derive_file_id() -> Column:
    """Hash the file path into an ID that is stable across runs and distinct across batches."""
    return F.xxhash64("file_path").alias("file_id")


def get_batch_id(folder: str) -> str:
    """Return the name of a dated landing folder, which is its batch ID."""
    return folder.rstrip("/").rpartition("/")[2]


def scan_landing(
    spark: SparkSession, folder: str, feed: str, schema_version: int
) -> tuple[DataFrame, DataFrame]:
    """Return a listing of all data files in a dated landing folder, and the lines of the files in supported formats."""
    batch_columns = {
        "feed": F.lit(feed),
        "schema_version": F.lit(schema_version),
        "batch_id": F.lit(get_batch_id(folder)),
    }
    listing = (
        resolve_input_files(spark, [folder])
        .select(derive_file_id(), "*")
        .withColumns(batch_columns)
    )
    supported_files = records.landed_files(listing).filter(
        "file_format != 'unsupported'"
    )
    return listing, materialize(
        scan_lines(supported_files).select(derive_file_id(), "line_no", "line_text")
    )


def require_all_passed(verdicts: DataFrame, batch_id: str, report_folder: str) -> None:
    """Raise ``FileValidationError`` with all failed files if any ``verdict`` is not ``pass``."""
    failed_files = verdicts.filter("verdict != 'pass'").select("file_path", "verdict")
    if n_failed := failed_files.count():
        raise FileValidationError(
            f"Batch {batch_id} has {n_failed} failed file(s), all listed in {report_folder}",
            failed_files,
        )


def run_gate_on_folder(
    schemas: DataFrame,
    folder: str,
    feed: str,
    schema_version: int,
    root: str,
    policy: GatePolicy = HARD_POLICY,
) -> DataFrame:
    """Run the gate on a landing folder and return the file verdicts. The folder name is both the batch ID and run ID.

    Raises:
        FileValidationError: At least one file failed. Raised after writing all verdicts and publishing passing files.
    """
    listing, lines = scan_landing(schemas.sparkSession, folder, feed, schema_version)
    verdicts = run_quality_gate(
        listing, lines, schemas, root, get_batch_id(folder), policy
    )
    require_all_passed(verdicts, get_batch_id(folder), f"{root}/verdicts")
    return verdicts
