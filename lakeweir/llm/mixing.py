"""Weighted mixing of corpus sources, using only built-in DataFrame functions and without sorting documents.

Each document gets a sampling hash. A source's target size is a number of full epochs plus a remainder, which is filled
by the documents whose hash is below a threshold. To find the threshold, sizes are bucketed and summed by hash prefix.
Only the bucket where the cumulative size crosses the remainder is split further, until it contains a single hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.llm.ordering import add_running_total
from lakeweir.llm.words import word_count
from lakeweir.operators.shape import union_all
from lakeweir.operators.skew import broadcast_if_small, join_lookup
from lakeweir.session import materialize, materialize_as_table

_SAMPLING_HASH_BITS = 56
_BUCKET_BITS = 8

_MIX_COLUMNS = ("share", "size", "source_size", "target", "copies", "taken")


def _source() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    ).alias("draw")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    ranked = add_running_total(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, share: float, max_epochs: float) -> Column:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    size_cap = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * size_per_weight > size_cap
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(F.col("weight") * size_per_weight, size_cap)
        size_per_weight = max(
            size_per_weight, (share * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _refine_threshold_search(
    searches: DataFrame, candidates: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the child bucket where the cumulative size crosses its ``remainder``."""
    parent_bucket = F.shiftright("child", _BUCKET_BITS)
    preceding_window = (
        Window.partitionBy("source_key", parent_bucket)
        .orderBy("child")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        candidates.groupBy("source_key", F.shiftright("draw", shift).alias("child"))
        .agg(
            F.sum("size").alias("mass"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        .withColumns(
            {
                "bucket": parent_bucket,
                "before": F.coalesce(F.sum("mass").over(preceding_window), F.lit(0)),
            }
        )
    )
    boundary_buckets = searches.join(histogram, ["source_key", "bucket"]).filter(
        "remainder - before BETWEEN 0 AND mass - 1"
    )
    return boundary_buckets.selectExpr(
        "source_key",
        "share",
        "child AS bucket",
        "remainder - before AS remainder",
        "IF(lowest = highest, lowest + IF(2 * (remainder - before) >= mass, 1, 0), NULL) AS threshold",
    )


def _find_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source and share, find the hash threshold whose sampled size is closest to ``remainder``."""
    searches = budgets.filter("remainder > 0").selectExpr(
        "source_key", "share", "0L AS bucket", "remainder"
    )
    candidates, thresholds = doc_sizes, []
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        refined = materialize_as_table(
            _refine_threshold_search(searches, candidates, shift)
        )
        thresholds.append(
            refined.filter("threshold IS NOT NULL").select(
                "source_key", "share", "threshold"
            )
        )
        searches = refined.filter("threshold IS NULL").drop("threshold")
        if searches.isEmpty():
            break
        boundary_buckets = broadcast_if_small(searches.select("source_key", "bucket"))
        bucketed = candidates.withColumn("bucket", F.shiftright("draw", shift))
        candidates = materialize(
            bucketed.join(boundary_buckets, ["source_key", "bucket"], "left_semi")
        )
    return union_all(thresholds)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in a mix, returning each input row once per share.

    ``weights`` has ``source`` and ``weight`` columns. Missing sources get weight 0, and duplicate entries are summed.
    Each value in ``shares`` is a budget, as a fraction of the total corpus size. Mixes are nested: a larger mix never
    has fewer copies of a document than a smaller one. ``size`` is the document size, by default its word count. Each
    source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and its total ``taken`` (copies times
    size) is within half a document of the target. The same rows and ``seed`` give the same mix regardless of
    partitioning.

    A null source is treated as a separate source. Null or blank text has size 0 but is still copied for each full epoch
    of its source. Rows with the same ``doc_id`` and ``text``, including nulls, have the same hash and are sampled as
    one large document. Input columns are preserved unless an added column has the same name. Empty input produces an
    empty result.
    """
    copy_counts = _compute_copy_counts(docs, weights, shares, max_epochs, size, seed)
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _MIX_COLUMNS
    ]
    return copy_counts.select(*passthrough_columns, *_MIX_COLUMNS)


def resample_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to its ``mix_sources`` copy count."""
    copy_counts = _compute_copy_counts(docs, weights, [share], max_epochs, size, seed)
    return copy_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float],
    max_epochs: float,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if not shares or min(shares) < 0 or max_epochs <= 0:
        raise ValueError(
            "A mix needs at least one share, none negative, and a positive number of epochs"
        )
    size_expr = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    doc_sizes = materialize(
        docs.select(_source(), _sampling_hash(seed), size_expr.alias("size"))
    )

    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize_as_table(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    targets = [
        F.struct(
            F.lit(share).alias("share"),
            _allocate_budget(sources, share, max_epochs).alias("target"),
        )
        for share in sorted(set(map(float, shares)))
    ]
    budgets = sources.select(
        "source_key", "source_size", F.inline(F.array(*targets))
    ).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    sampling_plan = broadcast_if_small(
        budgets.join(
            _find_sampling_thresholds(doc_sizes, budgets),
            ["source_key", "share"],
            "left",
        )
    )

    keyed_docs = docs.select(
        _source(),
        _sampling_hash(seed),
        size_expr.alias("size"),
        F.struct("*").alias("row"),
    )
    copies = F.expr("passes + IF(draw < threshold, 1, 0)")
    return join_lookup(
        keyed_docs, sampling_plan, ["source_key"], ["draw"], "inner"
    ).withColumns({"copies": copies, "taken": copies * F.col("size")})
