"""Tests for the quality classifier, evaluated by held-out accuracy. All spam samples are synthetic."""

import numpy as np
import pytest

from lakeweir.llm import queries
from lakeweir.llm.quality import (
    CoTrainingSettings,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from lakeweir.llm.queries import PAGE_METADATA
from lakeweir.sources.local import create_local_df
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    make_spam,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts


def make_numeric_spam(seed):
    """Generate a spam variant that is absent from the seed labels but has the same layout as the labelled spam."""
    return make_spam(seed).translate(
        str.maketrans("BDFGHKLMNPRSAEIOU!", "bdfghklmnprs12345e")
    )


ROWS = [
    *((doc_id, make_prose(doc_id, 40 + doc_id % 90), "books") for doc_id in range(500)),
    *((doc_id, make_spam(doc_id), "farm") for doc_id in range(500, 700)),
    *((doc_id, make_numeric_spam(doc_id), "farm") for doc_id in range(700, 900)),
]
SEED_LABELS = [
    *((doc_id, 1) for doc_id in range(200)),
    *((doc_id, 0) for doc_id in range(500, 660)),
]


def fit_quality_model(spark, rounds):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*ROWS, *make_edge_case_rows()])
    )
    return fit_quality(
        docs_df,
        create_local_df(spark, SEED_LABELS, LABELS_SCHEMA),
        PAGE_METADATA,
        CoTrainingSettings(rounds=rounds, per_round=60),
    )


@pytest.fixture(scope="module")
def model(partitioned):
    return fit_quality_model(partitioned, rounds=2)


def test_content_view_learns_unlabelled_spam_variant_through_co_training(spark, model):
    unseen_df = make_documents_df(
        spark,
        [(doc_id, make_numeric_spam(f"new {doc_id}"), "farm") for doc_id in range(30)],
    )
    baseline_rows, co_trained_rows = (
        collect_dicts(score_quality(unseen_df, classifier))
        for classifier in (fit_quality_model(spark, rounds=0), model)
    )
    assert min(model.taught.values()) > 0
    assert (
        np.mean([row["content_score"] for row in co_trained_rows])
        < 0.1
        < np.mean([row["content_score"] for row in baseline_rows])
    )
    assert not any(row["keep"] for row in co_trained_rows)


def test_classifies_unlabelled_documents_and_keeps_high_quality_rows_unchanged(
    spark, model
):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    assert_rows_equal(
        drop_low_quality(docs_df, model), collect_dicts(docs_df.filter("doc_id < 500"))
    )


def test_scores_edge_case_rows_and_assigns_zero_to_blank_text(spark, model):
    scored_rows = collect_dicts(
        score_quality(
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
            model,
        )
    )
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert all(
        (row["score"] == 0) == (not (row["text"] or "").strip()) for row in scored_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, "more words")]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, rows):
    docs_df = make_documents_df(spark, rows)
    model = fit_quality(
        docs_df, create_local_df(spark, [(1, 1), (2, None)], LABELS_SCHEMA), metadata=[]
    )
    assert_rows_equal(
        score_quality(docs_df, model).select("score", "keep"), [(0.5, True)] * len(rows)
    )


def test_quality_scores_query_meets_held_out_recall_and_brier_score_thresholds(
    spark, sample
):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, sample.path))
    }
    assert scored_by_id.keys() == {doc["doc_id"] for doc in sample["documents"]}
    held_out = [
        (label["quality"], scored_by_id[label["doc_id"]])
        for label in sample["labels"]
        if scored_by_id[label["doc_id"]]["held_out"]
    ]
    for true_label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean(
                [
                    row["keep"] == true_label
                    for quality, row in held_out
                    if quality == true_label
                ]
            )
            >= min_recall
        )
    assert np.mean([(row["score"] - quality) ** 2 for quality, row in held_out]) < 0.02
