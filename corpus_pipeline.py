"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Every stage takes the session, the previous stage's output, and the data directory that contains the labels. All
stages except the last preserve the input schema, including extra columns, and empty input always gives empty output.
Each result is checkpointed to Parquet, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.llm import queries
from lakeweir.llm.mixing import assign_cyclic_weights, resample_documents
from lakeweir.llm.packing import pack_documents
from lakeweir.llm.quality import drop_low_quality, fit_quality
from lakeweir.llm.simhash import drop_near_duplicates
from lakeweir.llm.toxicity import drop_toxic, fit_toxicity
from lakeweir.session import new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects or whose text is null or blank."""
    labels = queries.read_labels(spark, sf_dir, "quality")
    return drop_low_quality(docs, fit_quality(docs, labels, queries.PAGE_METADATA))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the subword classifier flags as toxic. Null text is treated as empty."""
    return drop_toxic(
        docs, fit_toxicity(docs, queries.read_labels(spark, sf_dir, "toxic"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Null counts as a source, and upsampled rows keep their id."""
    return resample_documents(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        max_epochs=queries.MAX_EPOCHS,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents into sequences, keeping copies of a document apart. Null text yields one end token."""
    return pack_documents(
        docs,
        queries.tokenizer_path(),
        queries.END_ID,
        queries.SEQUENCE_LENGTH,
        spread_repeats=True,
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    work_dir = new_work_folder(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
