"""Model-based data quality checks, each fitted and applied in a single run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeweir.models import (
    file_anomalies,
    identities,
    load_volume,
    sensitivity,
    vehicle_value,
)
from lakeweir.operators.catalog import join_columns_to_tables
from lakeweir.plans import loans
from lakeweir.plans.tagging import resolve_column_tags
from lakeweir.queries.governance import read_catalog_export, read_ddl_scripts
from lakeweir.queries.landing import LandingArea
from lakeweir.queries.tables import read_table
from lakeweir.session import new_work_folder

FIRST_FORECAST_DAY = date(2025, 3, 3)


def suggest_column_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a sensitivity tag for each catalog column based on the masking policies of other tables."""
    catalog_columns = join_columns_to_tables(*read_catalog_export(spark, data_dir))
    ddl_scripts = read_ddl_scripts(spark, data_dir)
    return sensitivity.suggest_tags(
        catalog_columns,
        resolve_column_tags(ddl_scripts),
        ddl_scripts,
        new_work_folder(spark, "sensitivity-model"),
    )


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's daily load volume from its history and flag anomalous days."""
    load_audit = read_table(spark, data_dir, "load_audit")
    return load_volume.forecast_from(
        load_audit, FIRST_FORECAST_DAY, new_work_folder(spark, "volume-model")
    )


def impute_vehicle_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vehicle value for each loan record to impute missing values and validate reported ones."""
    records = LandingArea(spark, data_dir, loans.FEED).records(
        "csv", columns=vehicle_value.COLUMNS
    )
    return vehicle_value.estimate_values(
        records, new_work_folder(spark, "vehicle-model")
    )


def landed_file_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the files that pass the quality gate by anomaly score relative to their feed."""
    return file_anomalies.rank_files(
        LandingArea(spark, data_dir).judged(), new_work_folder(spark, "file-baseline")
    )


def match_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve history rows to customer identities, allowing for spelling variations and missing IDs."""
    return identities.match_identities(read_table(spark, data_dir, "consent_history"))
