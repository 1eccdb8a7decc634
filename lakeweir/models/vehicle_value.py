"""Estimating a vehicle's value at origination from its attributes in the loan tape.

Vehicles depreciate by a percentage per year and per mile, so the model is a linear regression on the
log of the value. Predictions are out-of-fold: each loan is scored by a model that was fitted without it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.text import clean_text
from lakeweir.functions.values import try_parse_as
from lakeweir.operators.records import get_column_value, filter_well_formed
from lakeweir.operators.shape import evaluate_once, add_row_numbers, union_all
from lakeweir.operators.skew import join_lookup
from lakeweir.operators.validate import PLACEHOLDERS
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources.sinks import write_table

# The columns of the loan tape that the model reads.
COLUMNS = (
    "LOAN_NUM",
    "CONTRACT_DATE",
    "NEW_USED",
    "VEHICLE_MAKE",
    "VEHICLE_MODEL",
    "VEHICLE_TYPE",
    "VEHICLE_YEAR",
    "VEHICLE_MILEAGE",
    "VEHICLE_VALUE_AT_ORIGINATION",
)

_N_FOLDS = 4
_CATEGORICAL_FEATURES = ["make", "model", "make_and_model", "body", "condition"]
_NUMERIC_FEATURES = [
    "age",
    "age_unknown",
    "mileage",
    "mileage_unknown",
    "mileage_if_age_unknown",
    "age_if_mileage_unknown",
]

_MAX_LOG_VALUE = 37.0


@dataclass(frozen=True)
class ValidRanges:
    """Valid ranges for age in years and mileage. Out-of-range values are assumed to be typos and treated as missing."""

    age: tuple[float, float] = (-2, 60)
    mileage: tuple[float, float] = (0, 1_000_000)


def _normalize_category(name: str) -> Column:
    text = clean_text(get_column_value(name))
    return F.when(~text.isin(*PLACEHOLDERS), F.upper(text)).otherwise("?")


def extract_vehicle_features(
    records: DataFrame, valid_ranges: ValidRanges = ValidRanges()
) -> DataFrame:
    """Return each loan record's ``reported_value`` and model features. Features are never null."""
    contract_date = try_parse_as(get_column_value("CONTRACT_DATE"), "date")
    parsed = evaluate_once(
        filter_well_formed(records),
        loan_num=get_column_value("LOAN_NUM"),
        reported_value=try_parse_as(
            get_column_value("VEHICLE_VALUE_AT_ORIGINATION"), "decimal"
        ),
        make=_normalize_category("VEHICLE_MAKE"),
        model=_normalize_category("VEHICLE_MODEL"),
        body=_normalize_category("VEHICLE_TYPE"),
        condition=_normalize_category("NEW_USED"),
        years=F.year(contract_date)
        - try_parse_as(get_column_value("VEHICLE_YEAR"), "bigint").cast("double"),
        miles=try_parse_as(get_column_value("VEHICLE_MILEAGE"), "bigint").cast(
            "double"
        ),
    )
    age = F.when(F.col("years").between(*valid_ranges.age), F.col("years"))
    mileage = F.when(F.col("miles").between(*valid_ranges.mileage), F.col("miles"))
    derived_features = {
        "make_and_model": F.concat_ws(" ", "make", "model"),
        "age": age,
        "age_unknown": age.isNull().cast("double"),
        "mileage": mileage,
        "mileage_unknown": mileage.isNull().cast("double"),
        "mileage_if_age_unknown": F.when(age.isNull(), mileage),
        "age_if_mileage_unknown": F.when(mileage.isNull(), age),
    }
    features = (
        parsed.filter(F.isnotnull("loan_num"))
        .withColumns(derived_features)
        .fillna(0.0, _NUMERIC_FEATURES)
    )
    return features.select(
        "file_id",
        "line_no",
        "loan_num",
        "reported_value",
        *_CATEGORICAL_FEATURES,
        *_NUMERIC_FEATURES,
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the model in one pass over rows from ``extract_vehicle_features`` labelled with a ``log_value``."""
    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES, outputCol="categories", numFeatures=512
        ),
        VectorAssembler(
            inputCols=["categories", *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(
            labelCol="log_value",
            predictionCol="log_estimate",
            solver="normal",
            regParam=0.002,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def _select_estimates(predictions: DataFrame) -> DataFrame:
    clipped = F.greatest(F.lit(0.0), F.least("log_estimate", F.lit(_MAX_LOG_VALUE)))
    estimate = F.when(F.isnotnull("log_estimate"), F.round(F.expm1(clipped), 2))
    return predictions.select(
        "file_id",
        "line_no",
        "loan_num",
        "reported_value",
        estimate.alias("estimated_value"),
    )


def predict(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict an ``estimated_value`` for each row from ``extract_vehicle_features``."""
    return _select_estimates(model.transform(features))


def _assign_folds(features: DataFrame) -> DataFrame:
    """Assign labelled loans to folds round-robin, so even two loans can be cross-fitted. Others get a null fold."""
    loans = materialize(
        features.filter(F.isnotnull("reported_value")).select("loan_num").distinct()
    )
    numbered = add_row_numbers(
        loans.withColumn("draw", F.xxhash64("loan_num")), ["draw", "loan_num"], "place"
    )
    folds = numbered.select("loan_num", (F.col("place") % _N_FOLDS).alias("fold"))
    return join_lookup(features, folds, ["loan_num"], ["file_id", "line_no"])


def estimate_values(
    records: DataFrame, root: str, valid_ranges: ValidRanges = ValidRanges()
) -> DataFrame:
    """Estimate the vehicle value of every loan record from the reported values of other loans; null if there are none.

    The model fitted on all loans is saved as ``model`` for ``predict``, and the held-out error as ``error``.
    """
    spark, fold = records.sparkSession, F.col("fold")
    features = materialize(
        _assign_folds(materialize(extract_vehicle_features(records, valid_ranges)))
    )
    labelled = (
        features.filter(F.isnotnull("reported_value"))
        .drop("file_id", "line_no")
        .distinct()
    )
    examples = materialize(
        labelled.withColumn(
            "log_value", F.log1p(F.greatest("reported_value", F.lit(0)))
        )
    )

    def predict_fold(fold_id: int | None) -> DataFrame:
        holdout_df = features.filter(fold.eqNullSafe(fold_id))
        train_df = examples.filter(~fold.eqNullSafe(fold_id))
        if train_df.isEmpty():
            return _select_estimates(
                holdout_df.withColumn("log_estimate", F.lit(None).cast("double"))
            )
        model = fit(train_df)
        if fold_id is None:
            model.write().overwrite().save(f"{root}/model")
        return predict(holdout_df, model)

    fold_estimates = run_concurrently(
        spark, *[partial(predict_fold, fold_id) for fold_id in (None, *range(_N_FOLDS))]
    )
    estimates = materialize(union_all(fold_estimates))
    abs_error = F.abs(F.col("estimated_value") - F.col("reported_value"))
    metrics = estimates.agg(
        F.count(abs_error).alias("n_values"),
        F.avg(abs_error).alias("mean_absolute_error"),
    )
    write_table(metrics, f"{root}/error")
    return estimates
