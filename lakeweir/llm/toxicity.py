"""Toxicity scoring with a subword classifier trained on labeled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.sampling import collect_labelled_sample
from lakeweir.llm.subwords import SubwordBags, SubwordClassifier, SubwordSettings
from lakeweir.llm.words import sanitize_utf8, make_text_udf
from lakeweir.workers import ship_library

# Favor recall: missing a toxic document costs more than dropping a benign one.
DEFAULT_THRESHOLD = 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_bytes: int = 24 * 2**20,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordClassifier:
    """Train a classifier on the ``text`` of documents whose ``doc_id`` has a ``label`` in ``labels`` (1 = toxic).

    The sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` in total. It is class-balanced where
    possible and reweighted to the original class distribution. Null and conflicting labels are excluded. If either
    class is missing, the model predicts the smoothed toxic class prior, which is 0.1 when there are no labels.
    """
    texts = docs.select("doc_id", sanitize_utf8(F.col("text")).alias("text"))
    sample = collect_labelled_sample(texts, labels, max_rows, max_bytes, settings.seed)
    return SubwordClassifier.fit(
        sample.rows["text"].combine_chunks(), sample.labels, sample.weights, settings
    )


def _toxicity_score(docs: DataFrame, model: SubwordClassifier) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(SubwordBags(texts, model.settings)))

    ship_library(docs.sparkSession)
    return make_text_udf(score_texts, "double")(F.col("text"))


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic) and ``predicted`` (1 if ``score >= threshold``).

    Texts are scored independently, without truncation or a shuffle, so other columns, duplicate rows and null ids do
    not affect the result. Null or blank texts are scored from the model's bias alone. Existing columns with these
    names are overwritten. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("score", _toxicity_score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_toxicity_score(docs, model) < threshold)
