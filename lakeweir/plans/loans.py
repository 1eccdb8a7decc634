"""Loan tape processing: maintain each loan's latest state and reconcile the month-end reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.columns import case_when
from lakeweir.functions.values import try_parse_as
from lakeweir.operators.contracts import get_latest_contracts
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.operators.records import (
    FileContents,
    explode_cells,
    parse_file_records,
    select_layout_columns,
    get_column_value,
    filter_well_formed,
)
from lakeweir.operators.shape import evaluate_once
from lakeweir.operators.skew import broadcast_if_small, join_lookup
from lakeweir.operators.snapshots import diff_snapshots
from lakeweir.operators.verdicts import HARD_POLICY, reject_reason
from lakeweir.session import materialize
from lakeweir.sources.keyed_table import KeyedTable

FEED = "loan_tape"

# Loan tape columns used by the reports, mapped to their types.
FIELDS = {
    "LOAN_NUM": "string",
    "REPORT_DATE": "date",
    "PRIMARY_STATUS": "string",
    "PRINCIPAL_BALANCE": "decimal",
    "DAYS_LATE": "bigint",
}

_REPORT_KEY = ["loan_num", "report_date"]
_ARRIVAL_ORDER = ["modified_at", "file_id", "line_no"]

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_SKETCH_SIZE = 2000


def get_loan_fields() -> dict[str, Column]:
    """Return typed column expressions for the loan fields used by the reports."""
    return {
        name.lower(): try_parse_as(get_column_value(name), field_type)
        for name, field_type in FIELDS.items()
    }


def _extract_loan_reports(records_df: DataFrame) -> DataFrame:
    """Add the loan fields to well-formed records, dropping those without a loan number or report date."""
    return evaluate_once(filter_well_formed(records_df), **get_loan_fields()).dropna(
        subset=_REPORT_KEY
    )


def extract_loan_states(records_df: DataFrame) -> DataFrame:
    """Select the loan fields and arrival order columns from records that have a loan number and report date."""
    return _extract_loan_reports(records_df).select(
        *map(str.lower, FIELDS), *_ARRIVAL_ORDER
    )


def open_latest_state_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table that stores each loan's latest state."""
    return KeyedTable(spark, root, ["loan_num"])


def upsert_latest(table: KeyedTable, states_df: DataFrame) -> None:
    """Upsert the output of ``extract_loan_states``, keeping each loan's latest report date even if files arrive late."""
    table.merge(
        states_df,
        lambda df: keep_last_per_key(
            df, ["loan_num"], ["report_date", *_ARRIVAL_ORDER]
        ),
    )


def diff_loan_reports(records_df: DataFrame) -> DataFrame:
    """List the loans that were added, were removed or changed status between consecutive report dates."""
    reports_df = materialize(extract_loan_states(records_df))
    dates, position = F.col("dates"), F.col("place")

    # Safe to broadcast: at most one row per calendar day, regardless of report size.
    adjacent_dates_df = (
        reports_df.agg(F.sort_array(F.collect_set("report_date")).alias("dates"))
        .select(dates, F.posexplode(dates).alias("place", "report_date"))
        .select(
            "report_date",
            F.get(dates, position - 1).alias("previous_snapshot"),
            F.get(dates, position + 1).alias("next_snapshot"),
        )
    )
    linked_df = reports_df.join(F.broadcast(adjacent_dates_df), "report_date")
    arrival_order = F.struct(*_ARRIVAL_ORDER)
    changes_df = diff_snapshots(
        linked_df,
        "report_date",
        "loan_num",
        "primary_status",
        arrival_order,
        "status_changed",
    )
    return changes_df.toDF(
        "report_date",
        "loan_num",
        "previous_date",
        "change_kind",
        "old_status",
        "new_status",
    )


def find_key_conflicts(records_df: DataFrame) -> DataFrame:
    """List the loans with conflicting records for the same report date, and the columns that differ.

    Most loans are reported once, so keys are counted first and only duplicates are exploded into cells.
    """
    reports_df = _extract_loan_reports(records_df)
    keys_df = materialize(reports_df.select(*_REPORT_KEY, "file_id", "line_no"))
    duplicate_keys_df = (
        keys_df.groupBy(*_REPORT_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_id").alias("n_files"),
        )
        .filter(F.col("n_records") > 1)
    )
    candidates_df = broadcast_if_small(
        join_lookup(
            keys_df, duplicate_keys_df, _REPORT_KEY, ["file_id", "line_no"], "inner"
        )
    )
    contents_df = reports_df.select("file_id", "line_no", "columns", "values")
    return (
        explode_cells(
            contents_df.join(candidates_df, ["file_id", "line_no"]),
            *duplicate_keys_df.columns,
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*duplicate_keys_df.columns, "column_name")
        .agg((F.min("value") != F.max("value")).alias("conflicts"))
        .filter("conflicts")
        .groupBy(*duplicate_keys_df.columns)
        .agg(F.sort_array(F.collect_list("column_name")).alias("conflict_columns"))
    )


def compute_control_totals(records_df: DataFrame) -> DataFrame:
    """Compute loan counts and balance totals per report date and validation outcome.

    ``records_df`` must include each file's ``verdict`` under the hard validation policy.
    """
    outcomes = [
        ("file_failed", F.col("verdict") != "pass"),
        ("row_rejected", reject_reason(HARD_POLICY).isNotNull()),
    ]
    balance = F.col("principal_balance")
    return (
        evaluate_once(filter_well_formed(records_df), **get_loan_fields())
        .groupBy("report_date", case_when(outcomes, "published").alias("outcome"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("loan_num").alias("n_loans"),
            F.sum(F.coalesce(balance, F.lit(0)).cast("decimal(28,2)")).alias(
                "total_principal"
            ),
            F.count_if(balance.isNull()).alias("n_unreadable"),
        )
    )


def summarize_distributions(
    layouts_df: DataFrame, contents: FileContents, schemas: DataFrame
) -> DataFrame:
    """Compute summary statistics per report date for each numeric column in the latest contract.

    Quantiles have a rank error of about 0.2%. They use a KLL sketch over integer cents, because
    ``percentile_approx`` works on doubles and could return an amount that is not in the data.
    """
    fields = (
        get_latest_contracts(schemas)
        .filter(F.col("feed") == FEED)
        .select(F.inline("contract"))
        .collect()
    )
    numeric_columns = [
        field.field_name
        for field in fields
        if field.field_type in ("bigint", "decimal")
    ]
    records_df = filter_well_formed(
        parse_file_records(
            select_layout_columns(layouts_df, ["REPORT_DATE", *numeric_columns]),
            contents,
            ["csv"],
        )
    )
    dated_df = evaluate_once(
        records_df, report_date=get_loan_fields()["report_date"]
    ).dropna(subset="report_date")
    amount = try_parse_as(F.col("value"), "decimal")
    amounts_df = evaluate_once(
        explode_cells(dated_df, "report_date"), cents=(amount * 100).cast("bigint")
    )
    sketch = F.kll_sketch_agg_bigint("cents", _SKETCH_SIZE)
    stats = {"min_value": F.min("cents"), "max_value": F.max("cents")}
    stats |= {
        name: F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability))
        for name, probability in _QUANTILES.items()
    }
    return (
        amounts_df.filter(F.isnotnull("cents"))
        .groupBy("report_date", "column_name")
        .agg(
            F.count("*").alias("n_values"),
            *[
                (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias(name)
                for name, cents in stats.items()
            ],
        )
    )
