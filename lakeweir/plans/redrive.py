"""Redrive job for files that failed the quality gate.

A CSV file that failed only on column layout need not be resent: if it has every column in its contract, it is read by
column name and revalidated. No values are filled in or inferred, and the landed files are not modified. Output goes to
``redrive`` under the gate's root: ``published`` and ``rejects``, with the same layout as the gate's, and a ``report``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.operators import contracts
from lakeweir.operators.verdicts import compute_file_verdicts, find_invalid_records
from lakeweir.plans import gate
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources.sinks import write_batches

LAYOUT_CHECKS = ("column_set", "column_order")


def get_redrive_root(root: str) -> str:
    """Return the redrive output path for the gate at ``root``."""
    return f"{root}/redrive"


def _can_realign() -> Column:
    has_all_columns = F.size(contracts.get_column_set_mismatches()["missing"]) == 0
    return (
        (F.col("file_format") == "csv")
        & F.col("verdict").isin(*LAYOUT_CHECKS)
        & has_all_columns
    )


def _validate_realigned(
    gate_result: gate.GateResult, schemas: DataFrame
) -> gate.GateResult:
    """Revalidate the files that can be realigned, using only their contract columns, in contract order."""
    files = contracts.join_contracts(gate_result.verdicts, schemas).filter(
        _can_realign()
    )
    listing_columns = gate_result.contents.files.columns
    realigned = files.selectExpr(
        *listing_columns, "raw_names", "contract", "contract.field_name AS columns"
    )
    layouts = materialize(contracts.add_declared_schema(realigned))
    invalid_records = materialize(
        find_invalid_records(layouts, gate_result.contents, gate_result.policy, ["csv"])
    )
    verdicts = materialize(
        compute_file_verdicts(
            layouts, invalid_records, gate_result.policy, waived=LAYOUT_CHECKS
        )
    )
    return replace(gate_result, verdicts=verdicts, faulty=invalid_records)


def _build_redrive_report(
    gate_result: gate.GateResult, redrive_result: gate.GateResult
) -> DataFrame:
    redrive_verdicts = redrive_result.verdicts.selectExpr(
        "file_id", "verdict AS second_verdict", "n_published AS n_recovered"
    )
    return (
        gate_result.verdicts.filter("verdict != 'pass'")
        .join(redrive_verdicts, "file_id", "left")
        .selectExpr(
            *("file_id", "feed", "batch_id", "file_path"),
            "verdict AS first_verdict",
            "second_verdict IS NOT NULL AS realigned",
            "coalesce(second_verdict, verdict) AS final_verdict",
            "coalesce(n_recovered, 0) AS n_recovered",
        )
    )


def redrive(
    gate_result: gate.GateResult, schemas: DataFrame, root: str, run_id: str
) -> DataFrame:
    """Publish recoverable records from the files that failed in ``gate_result``, and report on each failed file.

    The report is written first. A rerun overwrites the partitions for its own batches and ``run_id``.
    """
    redrive_result = _validate_realigned(gate_result, schemas)
    redrive_root = get_redrive_root(root)
    run_id_col = F.lit(run_id).alias("run_id")
    report = materialize(_build_redrive_report(gate_result, redrive_result))
    write_batches(
        report.select("*", run_id_col),
        f"{redrive_root}/report",
        gate_result.verdicts.select("feed", run_id_col),
        data_format="json",
    )

    recovered = replace(
        redrive_result, verdicts=redrive_result.verdicts.filter("verdict = 'pass'")
    )
    run_concurrently(
        schemas.sparkSession,
        lambda: gate.publish(recovered, schemas, redrive_root),
        lambda: gate.save_rejects(recovered, redrive_root, run_id),
    )
    return report


def redrive_folder(
    schemas: DataFrame, folder: str, feed: str, schema_version: int, root: str
) -> DataFrame:
    """Redrive a dated landing folder and return the report.

    Raises:
        FilesFailed: Some files must be resent. Raised after the report is written and the other files are recovered.
    """
    listing, lines = gate.scan_landing(
        schemas.sparkSession, folder, feed, schema_version
    )
    report = redrive(
        gate.evaluate_files(listing, lines, schemas),
        schemas,
        root,
        gate.get_batch_id(folder),
    )
    verdicts = report.withColumnRenamed("final_verdict", "verdict")
    gate.require_all_passed(
        verdicts, gate.get_batch_id(folder), f"{get_redrive_root(root)}/report"
    )
    return report
