"""Approximate nearest neighbour search by inner product, using multiple shifted space-filling curves.

Each curve projects the vectors to a few dimensions, applies a random shift and sorts them by Hilbert key. Each query
scans a window of rows on both sides of its position on every curve, and the top candidates from all windows are ranked
by exact score. The required window size depends on the data, so it is calibrated: brute-force search finds the true
neighbours of a sample of queries, and the smallest window that reaches the target recall is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeweir.llm.hilbert import hilbert_keys, to_unit_cube
from lakeweir.llm.ordering import add_running_total
from lakeweir.llm.vectors import as_matrix, is_finite_nonzero, normalize_rows
from lakeweir.operators.skew import broadcast_if_small
from lakeweir.session import materialize
from lakeweir.sources.local import create_local_df
from lakeweir.workers import ship_library

_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MATCH_SPARK_SCHEMA = from_arrow_schema(_MATCH_ARROW_SCHEMA)

# Number of queries scored against their candidates in each batch.
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class CurveSettings:
    """Settings for an index of ``n_curves`` curves, each with ``dimensions`` dimensions.

    A task processes ``segment_rows`` rows of a curve and about as many queries. The grid is fitted on at most
    ``fit_rows`` rows, and the window is calibrated on at most ``probe_queries`` queries.
    """

    n_curves: int = 8
    dimensions: int = 12
    segment_rows: int = 2**14
    fit_rows: int = 2048
    probe_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``window`` size used on each side, and its ``recall`` on the probe queries."""

    neighbours: DataFrame
    window: int
    recall: float


class CurveEncoder:
    """Maps vectors to their Hilbert key on each curve.

    An extra coordinate maps all indexed vectors onto a sphere and the queries onto its equator, which reduces maximum
    inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
    """

    def __init__(self, sample: np.ndarray, radius: float, settings: CurveSettings):
        self._radius = radius
        points = self._on_sphere(sample, np.zeros(len(sample), bool))
        self._centre = points.mean(axis=0)
        rng = np.random.default_rng(settings.seed)
        shape = (
            settings.n_curves,
            points.shape[1],
            min(settings.dimensions, points.shape[1]),
        )
        axes = np.linalg.qr(rng.standard_normal(shape))[0]
        self._axes = axes / np.maximum(
            ((points - self._centre) @ axes).std(axis=(1, 2), keepdims=True), 1e-9
        )
        self._shifts = rng.uniform(-0.5, 0.5, (settings.n_curves, shape[2]))

    def _on_sphere(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        scaled = np.where(
            is_query[:, None], normalize_rows(vectors), vectors / self._radius
        )
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per vector and one column per curve."""
        centred = self._on_sphere(vectors, is_query) - self._centre
        shifted = centred @ self._axes + self._shifts[:, None]
        return np.column_stack(
            [hilbert_keys(to_unit_cube(points)) for points in shifted]
        )


@dataclass(frozen=True)
class _Points:
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Points:
        return cls(
            table["vec_id"].to_numpy(), as_matrix(table["embedding"].combine_chunks())
        )

    def __getitem__(self, index: slice) -> _Points:
        return _Points(self.ids[index], self.vectors[index])


def _top_k_matches(
    queries: _Points, candidates: _Points, is_allowed: np.ndarray | bool, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` allowed candidates for each query, excluding self-matches.

    A matrix product selects the shortlist. Its rounding error depends on a row's position in the matrix, so the final
    scores are recomputed in component order to make identical vectors tie exactly.
    """
    approx_scores = np.where(
        is_allowed & (queries.ids[:, None] != candidates.ids),
        queries.vectors @ candidates.vectors.T,
        -np.inf,
    )
    limit = min(
        k + len(candidates.ids) - len(np.unique(candidates.ids)), len(candidates.ids)
    )
    tolerance = (
        1e-12
        * np.abs(queries.vectors).sum(axis=1)
        * max(candidates.vectors.max(), -candidates.vectors.min())
    )
    cutoff = np.partition(approx_scores, -limit, axis=1)[:, -limit] - tolerance
    query_idx, candidate_idx = np.nonzero(
        (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_components, candidate_components in zip(
        queries.vectors.T, candidates.vectors.T, strict=True
    ):
        scores += query_components[query_idx] * candidate_components[candidate_idx]
    order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit
    ]
    return pa.record_batch(
        [
            queries.ids[query_idx[top_idx]],
            candidates.ids[candidate_idx[top_idx]],
            scores[top_idx],
        ],
        _MATCH_ARROW_SCHEMA,
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _brute_force_search(candidates: DataFrame, queries: _Points, k: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (_Points.of(pa.table(batch)) for batch in batches):
            for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
                yield _top_k_matches(
                    queries[start : start + _QUERY_BATCH_SIZE], block, True, k
                )

    return _rank_matches(
        candidates.select("vec_id", "embedding").mapInArrow(
            search_partition, _MATCH_SPARK_SCHEMA
        ),
        k,
    )


def _calibrate_window(
    positions: DataFrame, ground_truth: DataFrame, recall: float
) -> tuple[int, float]:
    """Return the smallest window that reaches the target ``recall`` across all curves, and its measured recall."""
    query_positions = positions.where("is_query").selectExpr(
        "vec_id AS query_id", "curve", "place AS home"
    )
    probe_matches = query_positions.join(F.broadcast(ground_truth), "query_id")
    true_neighbours = probe_matches.groupBy("query_id", "vec_id", "curve").agg(
        F.min("home").alias("home")
    )
    distance = F.expr("IF(place >= home, place - home + 1, home - place)")
    pairs = positions.where("NOT is_query").join(
        F.broadcast(true_neighbours), ["vec_id", "curve"]
    )
    min_distances = np.array(
        [
            row[-1]
            for row in pairs.groupBy("query_id", "vec_id")
            .agg(F.min(distance))
            .collect()
        ]
        or [1]
    )
    window = int(np.quantile(min_distances, recall, method="higher"))
    return window, float(np.mean(min_distances <= window))


def _search_segment(segment: pa.Table, window: int, k: int) -> pa.Table:
    segment = segment.sort_by("place")
    is_query = segment["is_query"].to_numpy()
    positions = segment["place"].to_numpy()
    matches = []
    if 0 < is_query.sum() < len(segment):
        queries = _Points.of(segment.filter(is_query))
        candidates = _Points.of(segment.filter(~is_query))
        query_positions = positions[is_query, None]
        positions = positions[~is_query]
        for start in range(0, len(query_positions), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            search_range = slice(
                *np.searchsorted(
                    positions,
                    [
                        query_positions[batch].min() - window,
                        query_positions[batch].max() + window,
                    ],
                )
            )
            if search_range.start < search_range.stop:
                in_window = (
                    positions[search_range] >= query_positions[batch] - window
                ) & (positions[search_range] < query_positions[batch] + window)
                matches.append(
                    _top_k_matches(
                        queries[batch], candidates[search_range], in_window, k
                    )
                )
    return pa.Table.from_batches(matches, _MATCH_ARROW_SCHEMA)


def _search_windows(
    points: DataFrame, positions: DataFrame, window: int, k: int, segment_rows: int
) -> DataFrame:
    """Search the segments that each query's windows overlap. For hot segments, salt queries and replicate rows."""
    first_segment = F.expr(
        f"greatest(place - IF(is_query, {window}, 0), 0) div {segment_rows}"
    )
    last_segment = F.expr(f"(place + IF(is_query, {window} - 1, 0)) div {segment_rows}")
    assignments = positions.withColumn(
        "segment", F.explode(F.sequence(first_segment, last_segment))
    )
    n_salts = F.ceil(F.count("*") / segment_rows).alias("n_lanes")
    salt_counts = assignments.where("is_query").groupBy("curve", "segment").agg(n_salts)
    salts = F.expr(
        "IF(is_query, array(pmod(xxhash64(point), n_lanes)), sequence(0L, n_lanes - 1))"
    )
    salted = (
        assignments.join(broadcast_if_small(salt_counts), ["curve", "segment"])
        .join(points.select("point", "embedding"), "point")
        .select(
            "curve",
            "segment",
            F.explode(salts).alias("lane"),
            "vec_id",
            "is_query",
            "place",
            "embedding",
        )
    )
    grouped = salted.groupBy("curve", "segment", "lane")
    return grouped.applyInArrow(
        lambda segment: _search_segment(segment, window, k), _MATCH_SPARK_SCHEMA
    )


def _sample_points(points: DataFrame, n_rows: int, seed: int) -> pa.Table:
    return (
        points.orderBy(F.xxhash64(F.lit(seed), "vec_id", "embedding"))
        .limit(n_rows)
        .toArrow()
    )


def _prepare_points(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Union and deduplicate the valid vectors and queries, and assign each a unique ``point`` id."""

    def select_valid(df: DataFrame, is_query: bool) -> DataFrame:
        valid_df = df.where(
            F.col("vec_id").isNotNull() & is_finite_nonzero(F.col("embedding"))
        )
        return valid_df.select(
            F.col("vec_id").cast("bigint"),
            "embedding",
            F.lit(is_query).alias("is_query"),
        )

    points = select_valid(vectors, False).union(select_valid(queries, True)).distinct()
    return materialize(points.withColumn("point", F.monotonically_increasing_id()))


def _infer_dimension_and_radius(vectors: DataFrame) -> Row | None:
    """Return the most common vector ``length``, and the largest norm among vectors of that length as ``radius``."""
    norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
    by_length = vectors.groupBy(F.size("embedding").alias("length"))
    length_stats = by_length.agg(
        F.count("*").alias("n_rows"), F.max(norm).alias("radius")
    )
    return length_stats.orderBy(F.desc("n_rows"), "length").first()


def _compute_curve_positions(points: DataFrame, encoder: CurveEncoder) -> DataFrame:
    """Range-sort all points by key on each ``curve``, and add ``place``, the number of preceding non-query rows.

    Queries do not advance the position. Within a key, queries sort first, followed by the other rows in id order.
    """

    def compute_keys(embeddings: pa.Array, is_query: pa.Array) -> pa.Array:
        matrix = encoder.keys(
            as_matrix(embeddings), is_query.to_numpy(zero_copy_only=False)
        )
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.int64())
        )

    keys = F.arrow_udf(compute_keys, "array<bigint>")("embedding", "is_query")
    keyed = points.select(
        "point", "vec_id", "is_query", F.posexplode(keys).alias("curve", "key")
    )
    order_by = ["curve", "key", F.desc("is_query"), "vec_id", "point"]
    return materialize(
        add_running_total(keyed, order_by, F.expr("IF(is_query, 0, 1)"), "place").drop(
            "key"
        )
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    settings: CurveSettings = CurveSettings(),
) -> SearchResult:
    """Find the top ``k`` rows of ``vectors`` by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. The neighbours have ``query_id``, a one-based ``rank``,
    ``vec_id`` and the exact double-precision ``score``. Ties go to the smaller id, and if there are fewer than ``k``
    candidates, all are returned. ``recall`` is the target fraction of true neighbours to find. Vectors spread uniformly
    over many dimensions need windows that together cover most rows; the result reports the window size used.

    A row or query is skipped if its id is null, if its vector is null or zero or has a null or non-finite component,
    or if its length is not the most common one in ``vectors``. A duplicate id is returned once, with its best score.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "Ask for at least one neighbour, and a recall above 0 and at most 1"
        )
    spark = vectors.sparkSession
    ship_library(spark)
    empty_result = SearchResult(
        _rank_matches(create_local_df(spark, [], _MATCH_SPARK_SCHEMA), k), 0, 1.0
    )

    points = _prepare_points(vectors, queries)
    vector_stats = _infer_dimension_and_radius(points.where("NOT is_query"))
    if vector_stats is None:
        return empty_result
    points = points.where(F.size("embedding") == vector_stats.length)
    probes = _sample_points(
        points.where("is_query"), settings.probe_queries, settings.seed
    )
    if not len(probes):
        return empty_result

    candidates = points.where("NOT is_query")
    encoder = CurveEncoder(
        _Points.of(
            _sample_points(candidates, settings.fit_rows, settings.seed)
        ).vectors,
        vector_stats.radius,
        settings,
    )
    positions = _compute_curve_positions(points, encoder)
    window, measured_recall = _calibrate_window(
        positions, _brute_force_search(candidates, _Points.of(probes), k), recall
    )
    window = max(window, k + 1)
    return SearchResult(
        _rank_matches(
            _search_windows(points, positions, window, k, settings.segment_rows), k
        ),
        window,
        measured_recall,
    )
