"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses a document's content, the other only its metadata and layout. In each round both score all
unlabelled documents, and each one's most confident predictions become pseudo-labels for the other. Finally, the two
are calibrated and combined on a held-out set of labelled documents.

Training scans the texts once and stores a few hundred features per view. No text is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.linear import LogisticModel, sigmoid
from lakeweir.llm.quality_views import (
    hash_attributes,
    extract_content_features,
    extract_page_features,
)
from lakeweir.llm.sampling import LabelledSample, clean_labels, collect_labelled_sample
from lakeweir.llm.words import WORD_PATTERN, pack, sanitize_utf8, iter_chunks, unpack
from lakeweir.operators.shape import union_all
from lakeweir.session import materialize, materialize_as_table
from lakeweir.workers import ship_library

VIEWS = ("content", "page")
DEFAULT_THRESHOLD = 0.5

_L2_PENALTIES = {"content": 0.03, "page": 3.0}
_FEATURE_DTYPE = np.dtype("<f2")

# Every Nth labelled document of each class is held out for calibration.
_CALIBRATION_STRIDE = 4

# A view rejects a round's pseudo-labels if its held-out mean squared error exceeds the baseline by more than this.
_LOSS_TOLERANCE = 0.002


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters for co-training.

    Features are collected for at most ``max_rows`` labelled documents. In each of the ``rounds``, each view adds at
    most ``per_round`` pseudo-labels per class, all with a predicted probability of at least ``confidence``.
    """

    max_rows: int = 8000
    rounds: int = 3
    per_round: int = 200
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class ViewClassifier:
    """A logistic regression on one view, followed by a second one that calibrates its log-odds."""

    regression: LogisticModel
    calibration: LogisticModel

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.logits(self.regression.logits(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and the model that combines them. ``taught`` counts the pseudo-labels each view accepted."""

    metadata: tuple[str, ...]
    classifiers: dict[str, ViewClassifier]
    combination: LogisticModel
    taught: dict[str, int]

    def probabilities(
        self, texts: pa.Array, attributes: pa.Array
    ) -> dict[str, np.ndarray]:
        """Return the combined and per-view probabilities that each document is high quality."""
        features = _extract_features(texts, attributes)
        view_log_odds = [
            self.classifiers[view].log_odds(features[view]) for view in VIEWS
        ]
        names = ["score", *(f"{view}_score" for view in VIEWS)]
        combined_log_odds = self.combination.logits(np.column_stack(view_log_odds))
        return dict(
            zip(names, map(sigmoid, [combined_log_odds, *view_log_odds]), strict=True)
        )


def _extract_features(texts: pa.Array, attributes: pa.Array) -> dict[str, np.ndarray]:
    chunks = list(iter_chunks(texts)) or [slice(0, 0)]
    return {
        "content": np.concatenate(
            [extract_content_features(texts[chunk]) for chunk in chunks]
        ),
        "page": np.concatenate(
            [extract_page_features(texts[chunk], attributes[chunk]) for chunk in chunks]
        ),
    }


def _serialize_features(texts: pa.Array, attributes: pa.Array) -> pa.Array:
    matrices = _extract_features(texts, attributes).values()
    packed = [
        pack(
            matrix.astype(_FEATURE_DTYPE).ravel(), np.full(len(matrix), matrix.shape[1])
        )
        for matrix in matrices
    ]
    return pa.StructArray.from_arrays(packed, VIEWS)


def _materialize_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Materialize both views of every document, with its ``doc_id`` and a hash ``key`` shared by duplicates."""
    input_cols = sanitize_utf8(F.col("text")), hash_attributes(docs, metadata)
    views = F.arrow_udf(_serialize_features, "content binary, page binary")(*input_cols)
    features_df = docs.select(
        "doc_id", F.xxhash64(*input_cols).alias("key"), views.alias("views")
    )
    return materialize_as_table(features_df.select("doc_id", "key", "views.*"))


def _deserialize_features(packed: pa.Array) -> np.ndarray:
    return unpack(packed, _FEATURE_DTYPE)[0].reshape(len(packed), -1).astype(np.float32)


def _log_odds(probability: float) -> float:
    return log(probability / (1 - probability))


def _platt_targets(labels: np.ndarray) -> np.ndarray:
    """Smooth labels as in Platt (1999), so that a few well-separated examples do not make a model overconfident."""
    n_pos = labels.sum()
    return np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )


class _ViewTrainer:
    """Trains one view's ``classifier`` on the training split of a labelled sample plus any accepted pseudo-labels."""

    def __init__(self, view: str, features: np.ndarray, sample: LabelledSample):
        rank_in_class = np.where(
            sample.labels == 1, np.cumsum(sample.labels), np.cumsum(1 - sample.labels)
        )
        held_out = rank_in_class % _CALIBRATION_STRIDE == 1
        self._ridge = _L2_PENALTIES[view]
        self._examples = (features[~held_out], sample.labels[~held_out])
        self._test_features = features[held_out]
        self._test_labels = sample.labels[held_out]
        self._test_weights = sample.weights[held_out] / sample.weights[held_out].mean()
        self.classifier = self._trained(*self._examples)
        self.taught = 0
        self._most_loss = self._loss(self.classifier) + _LOSS_TOLERANCE

    def calibrated(self, log_odds: np.ndarray) -> LogisticModel:
        """Fit a calibration model to the held-out labels, given columns of log-odds for those documents."""
        return LogisticModel.fit(
            log_odds, _platt_targets(self._test_labels), 0.1, self._test_weights
        )

    def kept_back_log_odds(self) -> np.ndarray:
        return self.classifier.log_odds(self._test_features)

    def _trained(self, features: np.ndarray, labels: np.ndarray) -> ViewClassifier:
        regression = LogisticModel.fit(features, labels, self._ridge)
        return ViewClassifier(
            regression, self.calibrated(regression.logits(self._test_features)[:, None])
        )

    def _loss(self, classifier: ViewClassifier) -> float:
        errors = sigmoid(classifier.log_odds(self._test_features)) - self._test_labels
        return np.average(errors**2, weights=self._test_weights)

    def learn(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Retrain with additional pseudo-labels, keeping the result only if held-out loss stays within tolerance."""
        examples = np.concatenate([self._examples[0], features]), np.concatenate(
            [self._examples[1], labels]
        )
        if self._loss(retrained := self._trained(*examples)) <= self._most_loss:
            self._examples, self.classifier = examples, retrained
            self.taught += len(labels)


def _select_pseudo_labels(
    pool: DataFrame,
    labelled_ids: DataFrame,
    classifiers: dict[str, ViewClassifier],
    prior: float,
    settings: CoTrainingSettings,
) -> pa.Table:
    """Select the most confident predictions in the whole pool for each view (``teacher``) and ``label``.

    One view can be confident yet miss a defect that the other detects, so the label must also agree with the combined
    prediction: the sum of both views' log-odds minus the ``prior`` log-odds.
    """

    def score_view(view: str) -> Column:
        def log_odds(packed: pa.Array) -> pa.Array:
            return pa.array(classifiers[view].log_odds(_deserialize_features(packed)))

        return F.round(F.arrow_udf(log_odds, "double")(view), 6).alias(view)

    unlabelled = pool.select("key", "doc_id", *map(score_view, VIEWS)).join(
        labelled_ids, "doc_id", "left_anti"
    )
    predictions = materialize(
        unlabelled.groupBy("key").agg(*(F.min(view).alias(view) for view in VIEWS))
    )
    selections = []
    for view, label in product(VIEWS, (0, 1)):
        view_margin, joint_margin = (
            (2 * label - 1) * logit
            for logit in (F.col(view), sum(map(F.col, VIEWS)) - prior)
        )
        confident = predictions.filter(
            (view_margin >= _log_odds(settings.confidence)) & (joint_margin > 0)
        )
        top_k = confident.orderBy(view_margin.desc(), "key").limit(settings.per_round)
        selections.append(
            top_k.select(
                "key", F.lit(view).alias("teacher"), F.lit(label).alias("label")
            )
        )
    return (
        pool.drop("doc_id")
        .join(F.broadcast(union_all(selections)), "key")
        .distinct()
        .toArrow()
        .sort_by("key")
    )


def _untrained_model(metadata: Sequence[str]) -> QualityModel:
    features = _extract_features(
        pa.array([], pa.string()), pa.array([], pa.list_(pa.int64()))
    )
    classifiers = {
        view: ViewClassifier(
            LogisticModel.flat(features[view].shape[1]), LogisticModel.flat(1)
        )
        for view in VIEWS
    }
    return QualityModel(
        tuple(metadata),
        classifiers,
        LogisticModel.flat(len(VIEWS)),
        dict.fromkeys(VIEWS, 0),
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train a quality model on ``docs``. ``labels`` gives some of them a ``label`` by ``doc_id``; 1 is high quality.

    ``metadata`` names the page view's columns, such as source, language and size; null is treated as its own value.
    Documents with null or conflicting labels count as unlabelled, and unlabelled documents are deduplicated.
    If either class has fewer than two labels, the model is untrained and scores every text containing a word as 0.5.
    """
    ship_library(docs.sparkSession)
    pool = _materialize_features(docs, metadata)
    sample = collect_labelled_sample(
        pool, labels, settings.max_rows, None, settings.seed
    )
    if np.bincount(sample.labels, minlength=2).min() < 2:
        return _untrained_model(metadata)

    features = {
        view: _deserialize_features(sample.rows[view].combine_chunks())
        for view in VIEWS
    }
    trainers = {view: _ViewTrainer(view, features[view], sample) for view in VIEWS}

    def get_classifiers() -> dict[str, ViewClassifier]:
        return {view: trainer.classifier for view, trainer in trainers.items()}

    labelled_ids = materialize(clean_labels(labels).select("doc_id"))
    prior = _log_odds(np.average(sample.labels, weights=sample.weights))
    for _ in range(settings.rounds):
        pseudo_labels = _select_pseudo_labels(
            pool, labelled_ids, get_classifiers(), prior, settings
        )
        if not len(pseudo_labels):
            break
        for teacher, student in (VIEWS, VIEWS[::-1]):
            batch = pseudo_labels.filter(pseudo_labels["teacher"].to_numpy() == teacher)
            if len(batch):
                trainers[student].learn(
                    _deserialize_features(batch[student].combine_chunks()),
                    batch["label"].to_numpy(),
                )
        pool = pool.filter(
            f"key NOT IN ({', '.join(f'{key}L' for key in pseudo_labels['key'].to_pylist())})"
        )

    view_log_odds = np.column_stack(
        [trainer.kept_back_log_odds() for trainer in trainers.values()]
    )
    n_accepted = {view: trainer.taught for view, trainer in trainers.items()}
    return QualityModel(
        tuple(metadata),
        get_classifiers(),
        trainers["content"].calibrated(view_log_odds),
        n_accepted,
    )


def _scores(docs: DataFrame, model: QualityModel) -> dict[str, Column]:
    def score_batch(texts: pa.Array, attributes: pa.Array) -> pa.Array:
        return pa.record_batch(model.probabilities(texts, attributes)).to_struct_array()

    ship_library(docs.sparkSession)
    text = sanitize_utf8(F.col("text"))
    scores = F.arrow_udf(
        score_batch, "score double, content_score double, page_score double"
    )(text, hash_attributes(docs, model.metadata))
    overall_score = F.when(text.rlike(WORD_PATTERN), scores["score"]).otherwise(0.0)
    return {
        "score": overall_score,
        "content_score": scores["content_score"],
        "page_score": scores["page_score"],
    }


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of high quality), the per-view scores, and ``keep`` (``score >= threshold``).

    Each document is scored independently and in full, with no shuffle, so duplicate rows and null ids have no effect.
    Null or blank text scores 0. Existing columns with the same names are replaced, and empty input gives empty output.
    """
    scored = docs.withColumns(_scores(docs, model))
    return scored.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` flags as ``keep``, leaving their columns unchanged."""
    return docs.filter(_scores(docs, model)["score"] >= threshold)
