"""Suggesting sensitivity tags from the names and attributes of already tagged columns.

The model is naive Bayes with uniform priors, so that recall on rare labels is as good as on the majority
label. It is built from counts, which makes cross-fitting a single aggregation: the training counts for a
fold of tables are the totals minus that fold's own counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.columns import bind, case_when
from lakeweir.operators import catalog
from lakeweir.operators.catalog import COLUMN_KEY, TABLE_KEY
from lakeweir.operators.governance import NON_SENSITIVE, SENSITIVE
from lakeweir.operators.skew import join_lookup
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources.sinks import write_table

UNTAGGED = "NONE"
LABELS = (UNTAGGED, NON_SENSITIVE, SENSITIVE)

_N_FOLDS = 64
_SMOOTHING_COLUMNS = 20

# Weights are fixed-point integers, so that their sum does not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def _words(text: Column) -> Column:
    return F.coalesce(
        F.regexp_extract_all(F.upper(text), F.lit(r"\p{L}+"), 0), F.array()
    )


def _add_prefix(prefix: str, words: Column) -> Column:
    return F.transform(words, lambda word: F.concat_ws(":", F.lit(prefix), word))


def extract_column_features(catalog_columns: DataFrame) -> DataFrame:
    """Return one row per catalog column and feature: name unigrams and bigrams, data type, and description bigrams."""

    def to_bigrams(words: Column) -> Column:
        return F.array_compact(
            F.transform(
                words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
            )
        )

    name_words = _words(F.col("column_name"))
    description_words = _words(catalog.get_attribute(catalog.DESCRIPTION_ATTRIBUTE))
    features = F.concat(
        _add_prefix("word", name_words),
        _add_prefix(
            "pair",
            F.concat(bind(name_words, to_bigrams), bind(description_words, to_bigrams)),
        ),
        _add_prefix("type", F.array(catalog.get_attribute(catalog.TYPE_ATTRIBUTE))),
    )
    return catalog_columns.select(
        *COLUMN_KEY, F.explode(features).alias("feature")
    ).distinct()


def get_known_labels(
    catalog_columns: DataFrame, tags: DataFrame, scripts: DataFrame
) -> DataFrame:
    """Label each catalog column with its tag, or as untagged if its table has a script that does not tag it."""
    defaults = (
        scripts.filter(F.col("file_text") != "")
        .select(*TABLE_KEY, F.lit(UNTAGGED).alias("default"))
        .distinct()
    )
    columns = (
        catalog_columns.select(*COLUMN_KEY).distinct().join(tags, COLUMN_KEY, "left")
    )
    labelled = columns.join(materialize(defaults), TABLE_KEY, "left")
    return labelled.select(
        *COLUMN_KEY, F.coalesce("sensitivity", "default").alias("known_label")
    )


def _count_labels(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[
            F.count_if(F.col("known_label") == label).alias(prefix + label)
            for label in LABELS
        ]
    )


def _get_out_of_fold_counts(counts: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Replace each fold's counts with the sum over all other folds. Each window partition has one row per fold."""
    window = Window.partitionBy(*keys)
    count_columns = [prefix + label for label in LABELS]
    return counts.withColumns(
        {name: F.sum(name).over(window) - F.col(name) for name in count_columns}
    )


def _compute_feature_weights() -> list[Column]:
    """Weight each feature by the log ratio of its frequency within a label to its overall frequency."""
    base_rate = F.try_divide(
        sum(F.col(f"n_{label}") for label in LABELS),
        sum(F.col(f"of_{label}") for label in LABELS),
    )

    def compute_weight(label: str) -> Column:
        rate = (F.col(f"n_{label}") + base_rate * _SMOOTHING_COLUMNS) / (
            F.col(f"of_{label}") + _SMOOTHING_COLUMNS
        )
        support = sum(F.col(f"n_{other}") for other in LABELS)
        shrinkage = support / (support + len(LABELS))
        return (
            F.round(F.log(F.try_divide(rate, base_rate)) * shrinkage * _WEIGHT_SCALE)
            .cast("bigint")
            .alias(label)
        )

    return [compute_weight(label) for label in LABELS]


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict a ``suggested_label`` and its ``confidence`` for each catalog column in ``features``."""
    join_keys = [name for name in model.columns if name not in LABELS]
    scores = (
        join_lookup(features, model, join_keys, COLUMN_KEY)
        .groupBy(*COLUMN_KEY)
        .agg(
            *[
                (F.coalesce(F.sum(label), F.lit(0)) / _WEIGHT_SCALE).alias(label)
                for label in LABELS
            ]
        )
    )
    max_score = F.greatest(*LABELS)
    prediction = case_when((label, F.col(label) == max_score) for label in LABELS)
    confidence = 1 / sum(F.exp(F.col(label) - max_score) for label in LABELS)
    return scores.select(
        *COLUMN_KEY, prediction.alias("suggested_label"), confidence.alias("confidence")
    )


def compute_recall_by_label(suggestions: DataFrame) -> DataFrame:
    """Return the column count and recall for each known label."""
    is_correct = (F.col("suggested_label") == F.col("known_label")).cast("int")
    labelled = suggestions.filter(F.isnotnull("known_label"))
    return labelled.groupBy("known_label").agg(
        F.count("*").alias("n_columns"), F.avg(is_correct).alias("recall")
    )


def suggest_tags(
    catalog_columns: DataFrame, tags: DataFrame, scripts: DataFrame, root: str
) -> DataFrame:
    """Suggest a label for every catalog column using out-of-fold predictions, with folds assigned by table.

    The model fitted on all tables is saved as ``model`` for ``predict``, and the recall as ``recall``.
    """
    catalog_columns = materialize(catalog_columns)
    fold = F.pmod(F.xxhash64(*TABLE_KEY), F.lit(_N_FOLDS))
    labels = materialize(
        get_known_labels(catalog_columns, tags, scripts).withColumn("fold", fold)
    )
    features = materialize(
        extract_column_features(catalog_columns).join(labels, COLUMN_KEY)
    )

    fold_sizes = _count_labels(labels, "of_", "fold")
    totals = {
        name: F.lit(total)
        for name, total in _count_labels(labels, "of_").first().asDict().items()
    }
    train_sizes = fold_sizes.withColumns(
        {name: total - F.col(name) for name, total in totals.items()}
    )
    train_counts = _get_out_of_fold_counts(
        _count_labels(features, "n_", "feature", "fold"), "n_", "feature"
    )
    fold_models = train_counts.join(F.broadcast(train_sizes), "fold").select(
        "feature", "fold", *_compute_feature_weights()
    )
    global_counts = _count_labels(features, "n_", "feature").withColumns(totals)

    suggestions = materialize(
        labels.drop("fold").join(predict(features, fold_models), COLUMN_KEY)
    )
    run_concurrently(
        catalog_columns.sparkSession,
        lambda: write_table(
            global_counts.select("feature", *_compute_feature_weights()),
            f"{root}/model",
        ),
        lambda: write_table(compute_recall_by_label(suggestions), f"{root}/recall"),
    )
    return suggestions
