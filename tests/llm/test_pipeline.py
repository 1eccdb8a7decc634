"""End-to-end tests for the corpus pipeline, checking that each stage's output feeds into the next."""

from collections import Counter

import corpus_pipeline
from lakeweir.sources.local import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    make_toxic_text,
    make_spam,
    make_edge_case_rows,
    reference_token_ids,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts

CLEAN = range(200)
JUNK = range(200, 260)
TOXIC = range(300, 360)
COPIES = range(400, 430)


def write_tables(spark, data_dir, rows):
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in [*CLEAN, *JUNK, *TOXIC]
        if doc_id % 4
    ]
    create_local_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")


def test_drops_spam_toxic_and_duplicate_documents_then_mixes_and_packs(spark, root):
    texts = {doc_id: make_prose(doc_id, 60) for doc_id in CLEAN} | {
        doc_id: make_prose(doc_id - 400, 60) for doc_id in COPIES
    }
    texts |= {doc_id: make_spam(doc_id) for doc_id in JUNK} | {
        doc_id: make_toxic_text(doc_id, 60) for doc_id in TOXIC
    }
    write_tables(
        spark,
        root,
        [
            *((doc_id, text, "aab"[doc_id % 3]) for doc_id, text in texts.items()),
            *make_edge_case_rows(),
        ],
    )

    docs_df = spark.read.parquet(f"{root}/documents.parquet")
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, root).write.parquet(f"{root}/{name}")
        docs_df = spark.read.parquet(f"{root}/{name}")
        outputs[name] = collect_dicts(docs_df)

    retained_ids = {
        name: {row["doc_id"] for row in rows} & texts.keys()
        for name, rows in outputs.items()
    }
    assert retained_ids["quality"] == {*CLEAN, *TOXIC, *COPIES}
    assert retained_ids["toxicity"] == {*CLEAN, *COPIES}
    assert retained_ids["near_duplicates"] == {*CLEAN}
    mix_counts = Counter(
        (row["doc_id"], len(reference_token_ids(row["text"]))) for row in outputs["mix"]
    )
    assert max(mix_counts.values()) in (2, 3) and retained_ids["mix"] < {*CLEAN}
    assert (
        Counter(
            (piece["doc_id"], piece["doc_tokens"])
            for piece in outputs["pack"]
            if piece["start"] == 0
        )
        == mix_counts
    )


def test_all_stages_handle_empty_input(spark, root):
    write_tables(spark, root, [])
    assert_rows_equal(corpus_pipeline.run(spark, root), [])
