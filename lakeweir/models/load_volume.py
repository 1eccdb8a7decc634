"""Forecasting how many rows each table loads per day.

Each table has a log-linear model with a weekday level, a weekend level and a shared trend. For robustness,
outliers far from the median, such as duplicate loads and extreme volumes, are excluded from training.
Loads are aggregated by day first, so no group or window holds more than one row per calendar day.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.instants import utc_date
from lakeweir.operators.catalog import TABLE_KEY
from lakeweir.session import materialize
from lakeweir.sources.sinks import write_table

# A day is anomalous if its volume differs from the forecast by more than this factor.
ANOMALY_FACTOR = 3

_USUAL_SPREAD = math.log(1.5)
_TREND_DAMPING = 300


def aggregate_daily_volumes(audit: DataFrame) -> DataFrame:
    """Deduplicate loads and sum their row counts by table and UTC start date."""
    loads = audit.filter(F.isnotnull("rows_loaded")).withColumn(
        "load_day", utc_date(F.col("load_start_time"))
    )
    distinct_loads = loads.select(
        "load_id", *TABLE_KEY, "load_day", "rows_loaded"
    ).distinct()
    return distinct_loads.groupBy(*TABLE_KEY, "load_day").agg(
        F.sum("rows_loaded").alias("actual_rows")
    )


def _is_weekend() -> Column:
    return F.weekday("load_day") >= 5


def fit(volumes: DataFrame) -> DataFrame:
    """Return each table's daily ``trend`` and its mean ``day`` and log volume (``size``) for weekdays and weekends."""
    log_volume = F.col("size")
    is_weekend = F.col("is_weekend")
    features = volumes.select(
        *TABLE_KEY,
        F.log1p(F.greatest("actual_rows", F.lit(0))).alias("size"),
        F.unix_date("load_day").alias("day"),
        _is_weekend().alias("is_weekend"),
    )
    median = F.percentile_approx(log_volume, 0.5).over(
        Window.partitionBy(*TABLE_KEY, is_weekend)
    )
    day_type_stats = (
        features.withColumn("is_usual", F.abs(log_volume - median) <= _USUAL_SPREAD)
        .filter("is_usual")
        .groupBy(*TABLE_KEY, is_weekend)
        .agg(
            F.struct(F.avg("day").alias("day"), F.avg(log_volume).alias("size")).alias(
                "centre"
            ),
            F.regr_sxy(log_volume, "day").alias("covariation"),
            F.regr_sxx(log_volume, "day").alias("variation"),
        )
    )
    weekday_mean = F.max(F.when(~is_weekend, F.col("centre")))
    weekend_mean = F.max(F.when(is_weekend, F.col("centre")))
    return day_type_stats.groupBy(*TABLE_KEY).agg(
        (F.sum("covariation") / (F.sum("variation") + _TREND_DAMPING)).alias("trend"),
        F.coalesce(weekday_mean, weekend_mean).alias("working_day"),
        F.coalesce(weekend_mean, weekday_mean).alias("weekend"),
    )


def predict_volumes(volumes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_rows`` and ``is_anomaly`` to the volumes. Tables missing from the model are dropped."""
    baseline = F.when(_is_weekend(), F.col("weekend")).otherwise(F.col("working_day"))
    max_drift = F.lit(math.log(ANOMALY_FACTOR))
    drift = F.greatest(
        -max_drift,
        F.least(
            max_drift, F.col("trend") * (F.unix_date("load_day") - baseline["day"])
        ),
    )
    forecast = F.round(F.greatest(F.expm1(baseline["size"] + drift), F.lit(0.0)), 2)
    actual = F.col("actual_rows") + 1.0
    expected = F.col("expected_rows") + 1.0
    return (
        volumes.join(model, TABLE_KEY)
        .select(*volumes.columns, forecast.alias("expected_rows"))
        .withColumn(
            "is_anomaly",
            (actual > expected * ANOMALY_FACTOR) | (actual * ANOMALY_FACTOR < expected),
        )
    )


def forecast_from(audit: DataFrame, start_date: date, root: str) -> DataFrame:
    """Train on the days before ``start_date``, save the ``model``, and score all days from that date on."""
    volumes = materialize(aggregate_daily_volumes(audit))
    model = write_table(
        fit(volumes.filter(F.col("load_day") < start_date)), f"{root}/model"
    )
    return predict_volumes(volumes.filter(F.col("load_day") >= start_date), model)
