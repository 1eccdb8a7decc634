"""Round-trip tests for token files. All file corruption is injected by the tests."""

import io
import shutil
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from lakeweir.llm import queries, seekable, token_files
from lakeweir.llm.queries import END_ID
from lakeweir.llm.token_files import read_token_files, write_token_files
from lakeweir.sources.local import create_local_df
from tests.brute_force.values import key_by
from tests.llm.corpus import (
    make_documents_df,
    unpack_token_ids,
    make_edge_case_rows,
    reference_token_ids,
    make_prose,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts

ROWS = [*((i * 37 % 101, make_prose(i, i)) for i in range(101)), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def corpus(partitioned, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("token files é"))
    docs_df = with_conflicting_columns(make_documents_df(partitioned, ROWS))
    write_token_files(
        docs_df, corpus_dir, vocabulary_path(), END_ID, shard_tokens=1500, shard_docs=12
    )
    return corpus_dir


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory):
    """Write a small corpus with many more shuffle partitions than cores and return the session, directory and rows."""
    session = spark.newSession()
    n_partitions = 5 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(n_partitions))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus_dir = str(tmp_path_factory.mktemp("scattered"))
    rows = [
        (doc_id, make_prose(doc_id, doc_id % 9)) for doc_id in range(3 * n_partitions)
    ]
    write_token_files(
        make_documents_df(session, rows[::-1]),
        corpus_dir,
        vocabulary_path(),
        END_ID,
        shard_docs=2,
    )
    return session, corpus_dir, rows


def make_small_token_file(id_type):
    sink = io.BytesIO()
    writer = seekable.Writer(sink, np.dtype(id_type), level=3)
    for doc_id, token_ids in [
        (None, [5]),
        (7, range(40)),
        (2**62, [np.iinfo(id_type).max, 2]),
    ]:
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return sink.getvalue()


def read_file_contents(content):
    reader = seekable.Reader(pa.BufferReader(content))
    return (
        reader.doc_ids.to_pylist(),
        reader.lengths.tolist(),
        reader.read([0, 1, 2]).tolist(),
    )


def test_round_trip_returns_all_documents_in_doc_id_order(spark, corpus):
    read_rows = sorted(
        collect_dicts(read_token_files(spark, corpus)), key=key_by("start")
    )
    actual = [(row["doc_id"], unpack_token_ids(row["token_ids"])) for row in read_rows]
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row["doc_id"] for row in read_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row["start"] for row in read_rows] == list(
        accumulate((row["n_tokens"] for row in read_rows[:-1]), initial=0)
    )


def test_standard_zstd_decoder_decompresses_shards_to_raw_token_ids(spark, corpus):
    compressed = b"".join(
        path.read_bytes() for path in sorted(Path(corpus, "shards").iterdir())
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    read_rows = sorted(
        collect_dicts(read_token_files(spark, corpus)), key=key_by("start")
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in read_rows for token in unpack_token_ids(row["token_ids"])
    ]


def test_reads_only_requested_frames_and_ignores_orphan_files(spark, corpus, tmp_path):
    copy_dir = str(shutil.copytree(corpus, tmp_path / "copy"))
    Path(copy_dir, "shards", "left-by-a-lost-task.zst").write_bytes(b"cut")
    shard = (
        spark.read.parquet(f"{copy_dir}/manifest")
        .filter("doc_ids[0] BETWEEN 1 AND 80 AND size(doc_ids) > 2")
        .first()
    )
    with open(f"{copy_dir}/shards/{shard.file_name}", "r+b") as shard_file:
        shard_file.write(b"damage")

    requested_ids_df = create_local_df(
        spark,
        [(shard.doc_ids[1],), (shard.doc_ids[1],), (-7,), (None,), (555,)],
        "doc_id bigint",
    )
    actual = {
        row["doc_id"]: unpack_token_ids(row["token_ids"])
        for row in collect_dicts(read_token_files(spark, copy_dir, requested_ids_df))
    }
    assert actual == {
        doc_id: reference_token_ids(text)
        for doc_id, text in ROWS
        if doc_id in (shard.doc_ids[1], -7)
    }
    with pytest.raises(Exception, match=f"{shard.file_name}: Frame 0"):
        read_token_files(spark, copy_dir).count()


def test_combines_small_partitions_into_one_manifest_file_and_read_task_per_core(
    scattered,
):
    session, corpus_dir, rows = scattered
    n_cores = session.sparkContext.defaultParallelism
    tokens_df = read_token_files(session, corpus_dir)
    assert len(list(Path(corpus_dir, "manifest").glob("part-*"))) == n_cores
    assert tokens_df.rdd.getNumPartitions() == n_cores

    token_ids = [reference_token_ids(text) for _, text in rows]
    actual = sorted(
        (row["doc_id"], row["start"], unpack_token_ids(row["token_ids"]))
        for row in collect_dicts(tokens_df)
    )
    assert actual == list(
        zip(range(len(rows)), accumulate(map(len, token_ids), initial=0), token_ids)
    )


def test_read_task_count_scales_with_token_count(scattered, monkeypatch):
    session, corpus_dir, rows = scattered
    n_tasks = 2 * session.sparkContext.defaultParallelism
    n_tokens = sum(len(reference_token_ids(text)) for _, text in rows)
    monkeypatch.setattr(token_files, "_TOKENS_PER_TASK", n_tokens / (n_tasks - 0.5))
    assert read_token_files(session, corpus_dir).rdd.getNumPartitions() == n_tasks


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_single_byte_corruption_is_detected_or_harmless(id_type):
    content = make_small_token_file(id_type)
    expected = ([None, 7, 2**62], [1, 40, 2], [5, *range(40), np.iinfo(id_type).max, 2])
    assert read_file_contents(content) == expected
    for offset, byte in enumerate(content):
        try:
            assert (
                read_file_contents(
                    content[:offset] + bytes([byte ^ 6]) + content[offset + 1 :]
                )
                == expected
            )
        except seekable.CorruptFileError:
            continue


@pytest.mark.parametrize("n_kept", [0, 20, -1])
def test_rejects_truncated_file(n_kept):
    with pytest.raises(seekable.CorruptFileError):
        read_file_contents(make_small_token_file("<u2")[:n_kept])


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, root):
    write_token_files(make_documents_df(spark, []), root, vocabulary_path(), END_ID)
    assert_rows_equal(read_token_files(spark, root), [])
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), root, vocabulary_path(), END_ID)


def test_stored_token_ids_query_round_trips_full_corpus(spark, sample):
    docs = sorted(sample["documents"], key=key_by("doc_id"))
    token_ids = [np.array(reference_token_ids(doc["text"]), "<u4") for doc in docs]
    expected = zip(
        (doc["doc_id"] for doc in docs),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows_equal(queries.stored_token_ids(spark, sample.path), expected)
