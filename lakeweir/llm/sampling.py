"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import nested_lit
from lakeweir.operators.shape import union_all
from lakeweir.session import materialize


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``rows`` in random order, with their ``labels`` and ``weights`` (inverse sampling rate per class)."""

    rows: pa.Table
    labels: np.ndarray
    weights: np.ndarray


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``label`` of 0 or 1, dropping ids with conflicting labels."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def _limit_to_byte_budget(
    df: DataFrame, sort_keys: list[Column], max_bytes: int
) -> DataFrame:
    """Scan a bounded DataFrame in sampling order, keeping rows whose text fits their class's remaining byte budget."""
    bytes_used, selected_ids = [0, 0], []
    for _, doc_id, label, n_bytes in sorted(
        df.select(*sort_keys, "label", F.octet_length("row.text")).collect()
    ):
        if bytes_used[label] + (n_bytes or 0) <= max_bytes // 2:
            bytes_used[label] += n_bytes or 0
            selected_ids.append(doc_id)
    return df.filter(
        F.array_contains(nested_lit(selected_ids, "array<bigint>"), F.col("doc_id"))
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None, seed: int
) -> LabelledSample:
    """Collect a stratified sample of ``docs``, limiting each class to half of ``max_rows`` and ``max_bytes`` of text.

    Whole rows are collected, so pass only the required columns, and set ``max_bytes`` to None if ``text`` is not among
    them. Rows with the same id are deduplicated by keeping the one whose values sort first.
    """
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    matched = materialize(
        clean_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = dict(matched.groupBy("label").count().collect())
    sampled = union_all(
        matched.filter(F.col("label") == label).orderBy(*sort_keys).limit(max_rows // 2)
        for label in (0, 1)
    )

    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = materialize(
        joined.groupBy("doc_id", "label").agg(F.min("row").alias("row"))
    )

    limited = (
        deduplicated
        if max_bytes is None
        else _limit_to_byte_budget(deduplicated, sort_keys, max_bytes)
    )
    table = (
        limited.withColumn("draw", sort_keys[0])
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    classes = table["label"].to_numpy().astype(np.int64)
    class_weights = [class_sizes.get(label, 0) for label in (0, 1)] / np.maximum(
        np.bincount(classes, minlength=2), 1
    )
    return LabelledSample(
        pa.Table.from_struct_array(table["row"].combine_chunks()),
        classes,
        class_weights[classes],
    )
