"""Queries that run the corpus operators with production settings over the full tables in a data directory.

The directory holds ``documents``, ``labels`` and ``embeddings`` as ``NAME.parquet``. Vocabulary files are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.llm.embedding_dedup import cluster_embeddings
from lakeweir.llm.language_model import score_documents
from lakeweir.llm.licenses import fit_licenses, scan_licenses
from lakeweir.llm.mixing import assign_cyclic_weights, mix_sources
from lakeweir.llm.neighbours import nearest_neighbours
from lakeweir.llm.packing import pack_documents
from lakeweir.llm.quality import fit_quality, score_quality
from lakeweir.llm.simhash import cluster_by_simhash
from lakeweir.llm.token_files import read_token_files, write_token_files
from lakeweir.llm.toxicity import fit_toxicity, score_toxicity
from lakeweir.queries.tables import table_path
from lakeweir.session import new_work_folder

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
PAGE_METADATA = ("source", "lang", "n_chars")
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read the ``quality`` or the ``toxic`` labels as ``doc_id`` and ``label``."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def tokenizer_path() -> str:
    """Return the path to the production vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of five folds."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        held_out=_in_fold(1, 5),
        order=3,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the segments, with a checksum in place of token ids."""
    segments = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(),
        END_ID,
        SEQUENCE_LENGTH,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as seekable token files, and read back each one's offset, length and checksum."""
    output_dir = new_work_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(),
        END_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, and flag one per cluster to keep."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, within=F.col("label")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    return cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence declared in each document, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_licenses(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. Labels in the ``held_out`` quarter are reserved for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out), PAGE_METADATA
    )
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "keep",
        "content_score",
        "page_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document. Labels in the ``held_out`` quarter are reserved for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings, using every 20th embedding as a query."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    ).neighbours
