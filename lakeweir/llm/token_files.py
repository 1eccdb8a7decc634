"""Write a corpus as compressed token id shards, and read it back in full or by document id.

A corpus is a directory containing ``shards`` in the ``seekable`` format and a Parquet ``manifest`` with one row per
shard. Each task attempt uses unique file names, and Spark commits the manifest rows of only one attempt. Executor loss
or speculative execution can therefore leave orphan files, but they are never visible to readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeweir.functions.columns import nested_lit
from lakeweir.llm import seekable
from lakeweir.llm.tokens import TOKEN_TYPE, encoder
from lakeweir.llm.words import lengths_to_offsets, pack, sanitize_utf8, iter_chunks
from lakeweir.session import materialize
from lakeweir.sources import filesystem
from lakeweir.workers import resolve_filesystem, ship_library

_SHARD_SCHEMA = pa.schema(
    {
        "range_no": pa.int32(),
        "shard_no": pa.int32(),
        "file_name": pa.string(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "start": pa.int64(),
    }
)

# Approximate number of tokens per batch when reading.
_TOKENS_PER_BATCH = 2**20

# Combine small work items into one task, since each task writes its own output file. Files are expensive: on a
# mounted disk, Hadoop without its native library forks the executor JVM several times per file to set permissions.
_RANGES_PER_TASK = 64
_TOKENS_PER_TASK = 2**24


def _choose_task_count(spark: SparkSession, n_pieces: int, full_tasks: float) -> int:
    """Return the larger of ``ceil(full_tasks)`` and the default parallelism, capped at ``n_pieces`` (minimum 1)."""
    return min(
        max(ceil(full_tasks), spark.sparkContext.defaultParallelism), max(n_pieces, 1)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            ids, lengths = encoder(tokenizer_path).encode(batch["text"][chunk], end_id)
            yield from zip(
                batch["doc_id"][chunk].to_pylist(),
                np.split(ids, np.cumsum(lengths)[:-1]),
                strict=True,
            )


def _write_manifest(shard_metadata: DataFrame, path: str) -> None:
    """Write the shard manifest, converting each partition-relative ``start`` to a global token offset."""
    n_partitions = int(
        shard_metadata.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_files = _choose_task_count(
        shard_metadata.sparkSession, n_partitions, n_partitions / _RANGES_PER_TASK
    )
    # Keep each range partition's rows together so that they all come from the same task attempt.
    shards = materialize(shard_metadata.repartitionById(n_files, "range_no"))
    token_counts = dict(shards.groupBy("range_no").agg(F.sum("n_tokens")).collect())
    offsets = list(
        accumulate(
            (token_counts.get(i, 0) for i in range(max(token_counts, default=0))),
            initial=0,
        )
    )
    partition_offset = nested_lit(offsets, "array<bigint>")[F.col("range_no")]
    shards.withColumn("start", partition_offset + F.col("start")).write.parquet(path)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**27,
    shard_docs: int = 2**18,
    level: int = 3,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the corpus to a new directory, sorted by ``doc_id``.

    A shard is closed after the document that brings it to ``shard_tokens`` or ``shard_docs``. A null or empty text
    is encoded as ``end_id`` alone, and long texts are never split across frames. Null ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored. Empty input writes an empty manifest.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    ship_library(spark)
    shard_folder = f"{filesystem.qualify_path(spark, folder)}/shards"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = resolve_filesystem(shard_folder)
        partition_id = TaskContext.get().partitionId()
        documents = _tokenize_batches(batches, tokenizer_path, end_id)
        start = 0
        for shard_no, first_doc in zip(count(), documents):
            name = f"{partition_id:06}-{shard_no:03}-{uuid.uuid4().hex}.zst"
            fs.create_dir(fs_path)
            with fs.open_output_stream(
                f"{fs_path}/{name}", compression=None, buffer_size=2**20
            ) as sink:
                writer = seekable.Writer(sink, encoder(tokenizer_path).id_type, level)
                for doc_id, ids in chain([first_doc], documents):
                    writer.add(doc_id, ids)
                    if (
                        writer.n_tokens >= shard_tokens
                        or len(writer.doc_ids) >= shard_docs
                    ):
                        break
                writer.finish()
            yield pa.record_batch(
                [
                    [partition_id],
                    [shard_no],
                    [name],
                    [writer.n_tokens],
                    [writer.doc_ids],
                    [start],
                ],
                _SHARD_SCHEMA,
            )
            start += writer.n_tokens

    # Use the input partition id as the last sort key so that duplicate rows can span multiple range partitions.
    sort_keys = ["doc_id", "digest", "origin"]
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_utf8(F.col("text")).alias("text"),
        F.xxhash64("text").alias("digest"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    _write_manifest(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA)),
        f"{folder}/manifest",
    )


def _read_shard(
    path: str, start: int, doc_indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as source:
        reader = seekable.Reader(source)
        offsets = start + lengths_to_offsets(reader.lengths)
        batch_ids = (
            lengths_to_offsets(reader.lengths[doc_indices])[:-1] // _TOKENS_PER_BATCH
        )
        for batch_indices in np.split(
            doc_indices, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            lengths = reader.lengths[batch_indices]
            token_ids = pack(reader.read(batch_indices).astype(TOKEN_TYPE), lengths)
            columns = [
                reader.doc_ids.take(batch_indices),
                offsets[batch_indices],
                lengths,
                token_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )


def _read_shards(
    batches: Iterator[pa.RecordBatch], shard_folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start, doc_indices in zip(
            batch["file_name"], batch["start"], batch["places"], strict=True
        ):
            try:
                yield from _read_shard(
                    f"{shard_folder}/{name}",
                    start.as_py(),
                    doc_indices.values.to_numpy(),
                )
            except seekable.CorruptFileError as error:
                raise seekable.CorruptFileError(
                    f"{shard_folder}/{name}: {error}"
                ) from error


def read_token_files(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read a corpus, optionally filtered to the ``doc_id`` values in ``wanted``, verifying each document's checksum.

    Each row has ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` (packed little-endian
    32-bit integers). Only shards containing requested documents are opened, and only those documents' frames are
    fetched. Null, unknown and repeated ids in ``wanted`` add no rows.
    """
    ship_library(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    if wanted is None:
        requests = manifest.selectExpr(
            "file_name", "start", "sequence(0, size(doc_ids) - 1) AS places"
        )
    else:
        doc_locations = manifest.select(
            "file_name", "start", F.posexplode("doc_ids").alias("place", "doc_id")
        )
        matches = doc_locations.join(wanted.select("doc_id"), "doc_id", "left_semi")
        requests = matches.groupBy("file_name", "start").agg(
            F.array_sort(F.collect_list("place")).alias("places")
        )

    # Each request row is tiny but represents a whole shard, so base the task count on tokens rather than input size.
    n_shards, n_tokens = manifest.agg(F.count("*"), F.sum("n_tokens")).first()
    partitioned_requests = requests.repartition(
        _choose_task_count(spark, n_shards, (n_tokens or 0) / _TOKENS_PER_TASK)
    )
    read_partition = partial(
        _read_shards, shard_folder=f"{filesystem.qualify_path(spark, folder)}/shards"
    )
    return partitioned_requests.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
