"""Validation of landed files against a quality gate policy. Files are validated independently in one query plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.values import (
    is_valid_for_declared_type,
    build_row_pattern,
    matches_row_pattern,
)
from lakeweir.operators import contracts
from lakeweir.operators.metrics import MAX_REJECT_SHARE, exceeds_share
from lakeweir.operators.records import FORMATS, FileContents, parse_file_records
from lakeweir.operators.shape import evaluate_once
from lakeweir.operators.validate import has_missing

# Checks on a file's schema. All other checks apply to its content, and their failures are hard rejects.
SCHEMA_CHECKS = ("no_contract", "column_set", "type", "nullability", "column_order")

# Verdicts of files with a valid schema, whose records are accepted or rejected individually.
COUNTED_VERDICTS = ("reject_rate", "pass")

_VALUE_CHECK_MESSAGES = {
    "type": "records with a value of a wrong type,",
    "nullability": "records with a forbidden null,",
}


@dataclass(frozen=True)
class GatePolicy:
    """Configuration for a data quality gate.

    Attributes:
        checks: The checks in order; the first failure determines the verdict.
        placeholders: Values treated as missing, like null. Records that contain one are rejected.
        publishes: Whether valid records are written.
        max_reject_share: The fraction of rejected records above which a file fails.
        cleaning: The cleaning policy for published strings, if any; see ``functions.text.clean_text``.
        drops_copies: Whether records are deduplicated within each file before publishing.
    """

    checks: Sequence[str]
    placeholders: Sequence[str]
    publishes: bool
    max_reject_share: float = MAX_REJECT_SHARE
    cleaning: str | None = None
    drops_copies: bool = False

    def __post_init__(self) -> None:
        if self.publishes and not {"no_contract", "column_set", "type"} <= set(
            self.checks
        ):
            raise ValueError(
                "Typed records can be published only after the no_contract, column_set and type checks"
            )


HARD_POLICY = GatePolicy(
    ("unsupported", "empty", *SCHEMA_CHECKS, "reject_rate"),
    (" ", "None"),
    publishes=True,
)
SOFT_POLICY = GatePolicy(
    ("unsupported", "empty", "no_contract", "column_order", "reject_rate"),
    ("", "None"),
    publishes=False,
)


def reject_reason(policy: GatePolicy) -> Column:
    """Return a record's reject reason: its ``problem``, ``incomplete`` for missing values, or null if neither applies."""
    return F.coalesce(
        "problem",
        F.when(has_missing(F.col("values"), policy.placeholders), "incomplete"),
    )


def find_invalid_records(
    layouts_df: DataFrame,
    contents: FileContents,
    policy: GatePolicy,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Return the records that are rejected or fail a value check, from the files that have a contract.

    ``layouts_df`` comes from ``contracts.add_declared_schema``. In the result, ``type`` and ``nullability`` hold the
    1-based position of the first column that fails that check, or null.
    """
    values = F.col("values")
    reason = F.col("reject_reason")

    def is_type_mismatch(value: Column, field_type: Column) -> Column:
        return ~is_valid_for_declared_type(value, field_type) & contracts.is_present(
            value, policy.placeholders
        )

    def violates_nullability(value: Column, is_nullable: Column) -> Column:
        return value.isNull() & ~is_nullable

    failures = {
        "type": F.when(
            ~matches_row_pattern(values, F.col("row_pattern")),
            F.zip_with(values, "declared_types", is_type_mismatch),
        ),
        "nullability": F.when(
            reason.isNotNull(),
            F.zip_with(values, "declared_nullable", violates_nullability),
        ),
    }
    failure_positions = {
        check: F.array_position(failures[check], True)
        for check in _VALUE_CHECK_MESSAGES
        if check in policy.checks
    }
    layout_columns = [
        "file_id",
        "file_format",
        "first_line_no",
        "last_line_no",
        "raw_names",
        "columns",
    ]
    schema_columns = [
        "declared_types",
        "declared_nullable",
        build_row_pattern(F.col("declared_types")).alias("row_pattern"),
    ]
    files_df = layouts_df.filter(F.isnotnull("contract")).select(
        *layout_columns, *(schema_columns if failure_positions else ())
    )

    records_df = parse_file_records(files_df, contents, formats).withColumn(
        "reject_reason", reject_reason(policy)
    )
    validated_df = evaluate_once(
        records_df,
        reject_reason=reason,
        **dict.fromkeys(_VALUE_CHECK_MESSAGES, F.lit(0)) | failure_positions,
    )
    return validated_df.filter("reject_reason IS NOT NULL OR type > 0").selectExpr(
        "file_id",
        "line_no",
        "reject_reason",
        "line_text",
        *[f"nullif({name}, 0) AS {name}" for name in _VALUE_CHECK_MESSAGES],
    )


def build_finding(check: str, failed: Column, *details: Column | str) -> Column:
    """Build a struct of ``check``, ``severity`` and ``detail`` for a failed check; null if it did not fail."""
    severity = "schema_reject" if check in SCHEMA_CHECKS else "hard_reject"
    detail = F.concat_ws(
        " ",
        *[
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in details
        ],
    )
    finding = F.struct(
        F.lit(check).alias("check"),
        F.lit(severity).alias("severity"),
        detail.alias("detail"),
    )
    return F.when(failed, finding)


def _run_check(name: str, policy: GatePolicy) -> Column:
    """Run one check against a file's layout and invalid record counts."""
    n_records = F.col("n_records")
    n_rejected = F.col("n_rejected")
    match name:
        case "unsupported":
            return build_finding(
                name, F.expr("file_format = 'unsupported'"), "neither .csv nor .json"
            )
        case "empty":
            return build_finding(name, contracts.is_empty_file(), "no records")
        case "no_contract":
            return build_finding(
                name,
                F.isnull("contract"),
                "unknown schema version",
                F.col("schema_version"),
            )
        case "column_set":
            mismatches = contracts.get_column_set_mismatches()
            failed = (
                ~contracts.has_exact_header()
                & (n_records > 0)
                & (F.size(F.concat(*mismatches.values())) > 0)
            )
            return build_finding(
                name,
                failed,
                *[part for mismatch in mismatches.items() for part in mismatch],
            )
        case "type" | "nullability":
            count = F.col(f"n_{name}")
            line_no = F.expr(f"first_{name} >> 32")
            column_name = F.expr(f"columns[int(first_{name} & 4294967295) - 1]")
            return build_finding(
                name,
                count > 0,
                count,
                _VALUE_CHECK_MESSAGES[name],
                "from line",
                line_no,
                "in",
                column_name,
            )
        case "column_order":
            mismatched_positions = contracts.get_mismatched_positions()
            return build_finding(
                name,
                F.size(mismatched_positions) > 0,
                "position, expected, actual:",
                mismatched_positions,
            )
        case "reject_rate":
            failed = exceeds_share(n_rejected, n_records, policy.max_reject_share)
            return build_finding(name, failed, n_rejected, "of", n_records)
    raise ValueError(f"Unknown check {name!r}")


def compute_file_verdicts(
    layouts_df: DataFrame,
    invalid_df: DataFrame,
    policy: GatePolicy,
    waived: Sequence[str] = (),
) -> DataFrame:
    """Add ``findings``, ``verdict`` and record counts to each file layout, skipping the ``waived`` checks."""
    aggregates = {
        "n_rejected": "count(reject_reason)",
        "n_incomplete": "count_if(reject_reason = 'incomplete')",
    }
    for check in _VALUE_CHECK_MESSAGES:
        # Pack line and column into one bigint so that Spark uses hash aggregation instead of sort aggregation.
        aggregates |= {
            f"n_{check}": f"count({check})",
            f"first_{check}": f"min((bigint(line_no) << 32) + {check})",
        }
    file_stats_df = invalid_df.groupBy("file_id").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    )

    joined_df = layouts_df.join(file_stats_df, "file_id", "left").fillna(
        0, ["n_rejected", "n_incomplete"]
    )
    findings = F.array_compact(
        F.array(
            *[_run_check(name, policy) for name in policy.checks if name not in waived]
        )
    )
    validated_df = evaluate_once(joined_df, findings=findings)
    verdict = F.col("verdict")
    n_rejected = F.col("n_rejected")
    has_counts = verdict.isin(*COUNTED_VERDICTS)
    is_published = (verdict == "pass") & F.lit(policy.publishes)
    return validated_df.withColumn(
        "verdict", F.expr("coalesce(get(findings, 0).check, 'pass')")
    ).select(
        *layouts_df.drop("contract", "declared_types", "declared_nullable").columns,
        "findings",
        "verdict",
        F.when(has_counts, n_rejected).alias("n_rejected"),
        F.when(has_counts, n_rejected - F.col("n_incomplete")).alias("n_malformed"),
        F.when(has_counts, F.col("n_incomplete")).alias("n_incomplete"),
        F.when(is_published, F.col("n_records") - n_rejected)
        .otherwise(0)
        .alias("n_published"),
    )


def batch_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Aggregate file verdicts into a pass or fail per feed and batch, listing the failed files and checks."""
    failed = F.col("verdict") != "pass"
    return verdicts_df.groupBy("feed", "batch_id").agg(
        F.count("*").alias("n_files"),
        F.sort_array(F.collect_list(F.when(failed, F.col("file_path")))).alias(
            "failed_files"
        ),
        F.sort_array(F.collect_set(F.when(failed, F.col("verdict")))).alias(
            "failed_checks"
        ),
        F.sum("n_records").alias("n_records"),
        F.sum("n_published").alias("n_published"),
        F.bool_and(~failed).alias("passed"),
    )


def build_empty_column_findings(empty_columns_df: DataFrame) -> DataFrame:
    """Convert the result of ``find_empty_columns`` into one finding per affected file."""
    column_names = F.sort_array(F.collect_list("column_name"))
    finding = build_finding(
        "empty_column",
        F.lit(True),
        column_names,
        "null in all",
        F.max("row_count"),
        "records",
    )
    return (
        empty_columns_df.groupBy("file_id")
        .agg(finding.alias("finding"))
        .select("file_id", "finding.*")
    )
