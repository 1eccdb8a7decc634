"""Rank files that pass the quality gate by how anomalous they are within their feed.

Each file is profiled by record count, record length, missing value rate and value distribution.
A feed's *baseline* is the median and IQR-based scale of each metric, and a file's anomaly score is
its largest absolute robust z-score against that baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.operators.records import parse_file_records
from lakeweir.operators.shape import add_row_numbers
from lakeweir.operators.verdicts import HARD_POLICY
from lakeweir.plans.gate import GateResult
from lakeweir.session import materialize
from lakeweir.sources.sinks import write_table

# The standard threshold for a modified z-score (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5

# Minimum scale for each metric, so that noise in a low-variance feed is not flagged.
_MIN_SPREADS = {
    "log_records": 0.25,
    "log_record_bytes": 0.05,
    "missing_share": 0.005,
    "value_surprise": 0.05,
}

_TEXT_BINS = 32
_IQR_PER_SIGMA = 1.349


def _value_bin(value: Column) -> Column:
    """Bin numbers by sign and integer digit count, and other text by hash. Missing values get a null bin."""
    integer_length = F.length(F.regexp_extract(value, r"\A(-?\d{1,18})(?:\.\d+)?\z", 1))
    number_bin = _TEXT_BINS + integer_length * 2 + value.startswith("-").cast("int")
    text_bin = F.pmod(F.hash(value), F.lit(_TEXT_BINS))
    return F.when(
        ~value.isin(*HARD_POLICY.placeholders),
        F.when(integer_length > 0, number_bin).otherwise(text_bin),
    )


def compute_file_metrics(gate_result: GateResult) -> DataFrame:
    """Compute metrics for each passing file. ``value_surprise`` is its values' mean negative log bin frequency."""
    records = parse_file_records(
        gate_result.verdicts.filter("verdict = 'pass'"), gate_result.contents
    )
    histograms = materialize(
        records.select(
            "file_id",
            "feed",
            "schema_version",
            F.posexplode("values").alias("place", "value"),
        )
        .groupBy(
            "file_id",
            "feed",
            "schema_version",
            "place",
            _value_bin(F.col("value")).alias("bin"),
        )
        .agg(F.count("*").alias("n"))
    )
    column_keys = ["feed", "schema_version", "place"]
    n = F.col("n")

    # Small enough to broadcast: one row per contract column and bin, regardless of data volume.
    frequencies = (
        histograms.filter(F.isnotnull("bin"))
        .groupBy(*column_keys, "bin")
        .agg(F.sum(n).alias("n"))
        .select(
            *column_keys,
            "bin",
            F.log(F.sum(n).over(Window.partitionBy(*column_keys)) / n).alias(
                "surprise"
            ),
        )
    )
    value_metrics = (
        histograms.join(F.broadcast(frequencies), [*column_keys, "bin"], "left")
        .groupBy("file_id")
        .agg(
            (F.sum(F.when(F.isnull("bin"), n).otherwise(0)) / F.sum(n)).alias(
                "missing_share"
            ),
            F.round(F.sum(n * F.col("surprise")) / F.sum(n), 6).alias("value_surprise"),
        )
    )
    n_lines = F.col("last_line_no") - F.col("first_line_no") + 1
    return gate_result.verdicts.join(value_metrics, "file_id").select(
        "file_id",
        "feed",
        "file_path",
        "n_records",
        F.log("n_records").alias("log_records"),
        F.log1p(F.col("size_bytes") / n_lines).alias("log_record_bytes"),
        "missing_share",
        "value_surprise",
    )


def fit(metrics: DataFrame) -> DataFrame:
    """Return each feed's baseline: the three quartiles of every metric."""
    return metrics.groupBy("feed").agg(
        *[
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"usual_{name}")
            for name in _MIN_SPREADS
        ]
    )


def score_anomalies(metrics: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``oddest_measure`` (the highest-scoring metric) and ``is_anomaly`` to file metrics."""

    def score_metric(name: str, min_scale: float) -> Column:
        quartiles = F.col(f"usual_{name}")
        scale = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA, F.lit(min_scale)
        )
        z_score = F.round(F.abs(F.col(name) - quartiles[1]) / scale, 4)
        return F.struct(
            z_score.alias("anomaly_score"), F.lit(name).alias("oddest_measure")
        )

    max_score = F.greatest(
        *[score_metric(name, min_scale) for name, min_scale in _MIN_SPREADS.items()]
    )

    # Broadcast the baseline, which has only one row per feed with a contract.
    with_baseline = metrics.join(F.broadcast(baseline), "feed")
    scored = with_baseline.withColumn("oddest", max_score).select(
        *metrics.columns, "oddest.*"
    )
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)


def rank_files(gate_result: GateResult, root: str) -> DataFrame:
    """Fit and save each feed's ``baseline``, and rank its passing files by descending anomaly score."""
    metrics = materialize(compute_file_metrics(gate_result))
    scored = score_anomalies(metrics, write_table(fit(metrics), f"{root}/baseline"))
    with_sort_key = scored.withColumn("_order", -F.col("anomaly_score"))
    return add_row_numbers(
        with_sort_key, ["_order", "file_id"], "anomaly_rank", within=["feed"]
    ).drop("_order")
