"""License notice detection using only built-in DataFrame functions.

A classifier labels each paragraph with a license family or "unknown". A prediction is confirmed only if the paragraph
also contains most of the bigrams of one of that family's templates. The model is as small as the templates and is
embedded in the expression as literals, so paragraphs are classified map-side, without a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import bind, nested_lit
from lakeweir.llm.license_model import (
    UNKNOWN,
    LicenseModel,
    extract_bigrams,
    train_license_model,
    build_vocabulary,
    words_of,
)
from lakeweir.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from lakeweir.operators.shape import evaluate_once

# Extracted text has one paragraph per line. For hard-wrapped text, pass a pattern that matches blank lines instead.
LINE_BREAK = r"\n"

MIN_SIMILARITY = 0.6


def _split_paragraphs(docs: DataFrame, paragraph_break: str) -> DataFrame:
    paragraphs = F.split(F.coalesce("text", F.lit("")), paragraph_break)
    return docs.select(
        "doc_id", F.posexplode(paragraphs).alias("paragraph_no", "paragraph")
    )


def _ngrams(paragraph: Column, vocabulary: Iterable[str]) -> Column:
    """Return the paragraph's distinct unigrams and bigrams that are in the vocabulary."""
    vocabulary = sorted(vocabulary)
    first_words = sorted({ngram.split()[0] for ngram in vocabulary})
    normalized_text = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))

    def extract_ngrams(words: Column) -> Column:
        positions = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: words[i].isin(first_words),
        )
        unigrams = F.transform(positions, lambda i: words[i])
        bigrams = F.transform(
            positions, lambda i: F.concat(words[i], F.lit(" "), F.get(words, i + 1))
        )
        return F.array_distinct(
            F.filter(F.concat(unigrams, bigrams), lambda ngram: ngram.isin(vocabulary))
        )

    return bind(F.split(normalized_text, r"[^\p{L}\p{N}]+"), extract_ngrams)


def _template_bigrams(templates: Iterable[str]) -> list[list[str]]:
    return [
        sorted(extract_bigrams(words) or words) for words in map(words_of, templates)
    ]


def _template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams found in ``ngrams``."""
    return F.array_max(
        F.transform(
            templates,
            lambda bigrams: F.size(F.array_intersect(bigrams, ngrams))
            / F.size(bigrams),
        )
    )


def fit_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_paragraphs: int = 2000,
    paragraph_break: str = LINE_BREAK,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier, using at most ``max_paragraphs`` paragraphs of ``docs`` as examples of the unknown class.

    Paragraphs are sampled by hash, one per document, and those similar to a template are excluded.
    """
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    paragraph = bind(
        F.split("text", paragraph_break),
        lambda parts: parts[F.pmod(F.hash("text"), F.size(parts))],
    )
    candidates = docs.filter("text IS NOT NULL").select(
        sampling_hash.alias("draw"), paragraph.alias("paragraph")
    )
    sample = candidates.orderBy("draw").limit(max_paragraphs)
    with_ngrams = evaluate_once(
        sample, ngrams=_ngrams(F.col("paragraph"), build_vocabulary(templates))
    )
    template_bigrams = _template_bigrams(
        text for texts in templates.values() for text in texts
    )
    is_negative = (
        _template_similarity(
            F.col("ngrams"), nested_lit(template_bigrams, "array<array<string>>")
        )
        < MIN_SIMILARITY
    )
    negatives = sorted(
        with_ngrams.filter(is_negative).select("draw", "ngrams").collect()
    )
    return train_license_model(
        templates, hard_negatives, [row.ngrams for row in negatives], seed
    )


def _predict_probabilities(ngrams: Column, model: LicenseModel) -> Column:
    weights = nested_lit(model.weights, "map<string,array<double>>")
    logits = F.aggregate(
        F.filter(ngrams, lambda ngram: ngram.isin(*model.weights)),
        nested_lit(model.bias, "array<double>"),
        lambda acc, ngram: F.zip_with(
            acc, weights[ngram], lambda logit, weight: logit + weight
        ),
    )

    def stable_exp(values: Column) -> Column:
        return bind(
            F.array_max(values),
            lambda max_logit: F.transform(
                values, lambda value: F.exp(value - max_logit)
            ),
        )

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return bind(bind(logits, stable_exp), normalize)


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = MIN_SIMILARITY,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Return one row per paragraph: ``doc_id``, zero-based ``paragraph_no``, ``paragraph`` and its classification.

    ``predicted`` is the most probable class (the first on a tie), with its ``probability``. ``unknown_probability`` is
    the probability of the unknown class. ``similarity`` is the highest fraction of a template's bigrams found in the
    paragraph, over the predicted family's templates. ``license`` is that family if the combined probability of all
    known licenses reaches ``min_probability`` and ``similarity`` reaches ``min_similarity``, otherwise "unknown".
    Null text is treated as one empty paragraph.
    """
    bigrams_by_class = [[], *map(_template_bigrams, model.templates.values())]
    vocabulary = {
        *model.weights,
        *(
            bigram
            for family in bigrams_by_class
            for template in family
            for bigram in template
        ),
    }
    with_ngrams = evaluate_once(
        _split_paragraphs(docs, paragraph_break),
        ngrams=_ngrams(F.col("paragraph"), vocabulary),
    )
    scored = evaluate_once(
        with_ngrams, probabilities=_predict_probabilities(F.col("ngrams"), model)
    )

    class_index = F.expr(
        "int(array_position(probabilities, array_max(probabilities))) - 1"
    )
    similarity = _template_similarity(
        F.col("ngrams"),
        nested_lit(bigrams_by_class, "array<array<array<string>>>")[class_index],
    )
    predictions = evaluate_once(
        scored,
        predicted=nested_lit(model.classes, "array<string>")[class_index],
        probability=F.array_max("probabilities"),
        unknown_probability=F.col("probabilities")[0],
        similarity=similarity,
    )
    is_confirmed = (1 - F.col("unknown_probability") >= min_probability) & (
        F.col("similarity") >= min_similarity
    )
    return predictions.drop("ngrams", "probabilities").withColumn(
        "license", F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = MIN_SIMILARITY,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Return one row per ``doc_id`` with the ``license`` of its best notice, or "unknown" if it has none.

    The best notice is the confirmed paragraph with the highest ``similarity``, then ``probability``, then
    ``paragraph_no``. All three columns are null if there is no notice. ``licenses`` lists every confirmed family,
    ``n_notices`` counts confirmed paragraphs, and ``n_unconfirmed`` counts those predicted but not confirmed, which
    are worth reviewing. ``unknown_probability`` is the minimum over all paragraphs.

    Text is never truncated, and null or empty text is classified as unknown. Rows with the same id, including null,
    are aggregated as one document. Other columns are ignored, and empty input produces an empty result.
    """
    paragraphs = classify_paragraphs(
        docs, model, min_probability, min_similarity, paragraph_break
    )
    is_notice = F.col("license") != UNKNOWN
    notice = F.when(
        is_notice, F.struct("similarity", "probability", "paragraph_no", "license")
    )
    summary = paragraphs.groupBy("doc_id").agg(
        F.max(notice).alias("best"),
        F.array_sort(F.collect_set(F.when(is_notice, F.col("license")))).alias(
            "licenses"
        ),
        F.count_if(is_notice).alias("n_notices"),
        F.count_if(F.col("predicted") != F.col("license")).alias("n_unconfirmed"),
        F.min("unknown_probability").alias("unknown_probability"),
    )
    return summary.select(
        "doc_id",
        F.coalesce("best.license", F.lit(UNKNOWN)).alias("license"),
        *(f"best.{name}" for name in ("probability", "similarity", "paragraph_no")),
        *("licenses", "n_notices", "n_unconfirmed", "unknown_probability"),
    )
