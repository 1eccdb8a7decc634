"""Tests for the toxicity classifier, evaluated by held-out accuracy. All toxic terms are synthetic nonsense words."""

import numpy as np
import pytest

from lakeweir.llm import queries
from lakeweir.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lakeweir.sources.local import create_local_df
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    make_toxic_text,
    make_edge_case_rows,
    get_query_plan,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_prose(doc_id, 60) if doc_id % 5 else make_toxic_text(doc_id, 60))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (doc_id, 0) for doc_id, _ in make_edge_case_rows()
    ]
    return fit_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, [*rows, *make_edge_case_rows()])
        ),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts_and_misspellings_correctly(spark, model):
    misspelled = ["grotwizzzle", "SNARGLEFOPP", "blitherqwonk!!"]
    texts = [make_prose(f"new {i}", 60) for i in range(30)]
    texts += [make_toxic_text(f"new {i}", 60) for i in range(15)]
    texts += [make_toxic_text(f"new {i}", 60, misspelled) for i in range(15)]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id >= 30)) for doc_id in range(60)],
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                make_prose(1, 400_000)
                + " "
                + " ".join(["grotwizzle snarglefop"] * 8000),
            )
        ],
    )
    assert_rows_equal(score_toxicity(docs_df, model).select("predicted"), [(1,)])


def test_scores_and_preserves_edge_case_rows_without_shuffle(spark, model, capsys):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (1, make_toxic_text(1, 60))])
    )
    scores = {
        row["text"]: row["score"]
        for row in collect_dicts(score_toxicity(docs_df, model))
    }
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert_rows_equal(non_toxic_df, collect_dicts(docs_df.filter("NOT doc_id <=> 1")))
    assert "Exchange" not in get_query_plan(non_toxic_df, capsys)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.1), ([(1, 0), (2, None)], 0.05), ([(1, 1)], 0.55)]
)
def test_falls_back_to_smoothed_prior_when_a_label_class_is_missing(
    spark, labels, expected
):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))
    )
    assert [row["score"] for row in collect_dicts(scored_df)] == pytest.approx(
        [expected] * 2
    )


def test_handles_blank_training_texts_and_empty_input(spark):
    labels_df = create_local_df(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
    for docs_df in (
        make_documents_df(spark, [(1, ""), (2, None)]),
        make_documents_df(spark, []),
    ):
        assert all(
            0.3 < row["score"] < 0.7
            for row in collect_dicts(
                score_toxicity(docs_df, fit_toxicity(docs_df, labels_df))
            )
        )


def test_toxicity_scores_query_meets_held_out_recall_thresholds(spark, sample):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, sample.path))
    }
    assert scored_by_id.keys() == {doc["doc_id"] for doc in sample["documents"]}
    held_out = [
        label for label in sample["labels"] if scored_by_id[label["doc_id"]]["held_out"]
    ]
    for true_label, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    scored_by_id[row["doc_id"]]["predicted"] == true_label
                    for row in held_out
                    if row["toxic"] == true_label
                ]
            )
            >= min_recall
        )
