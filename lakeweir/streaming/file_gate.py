"""Apply the quality gate to a stream of file arrivals.

Verdicts are partitioned by landing day, and a micro-batch reads only the partitions for its own files. Its cost
therefore depends on the incoming data, not on how long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.instants import utc_date
from lakeweir.operators.shape import conform_to_schema
from lakeweir.operators.skew import prefilter_by_broadcast_keys
from lakeweir.operators.validate import drop_flagged
from lakeweir.plans import gate
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources import filesystem
from lakeweir.sources.keyed_table import KeyedTable
from lakeweir.sources.local import create_local_df
from lakeweir.sources.sinks import write_batches
from lakeweir.streaming.runner import run_micro_batches

_SCORE_KEY = ["feed", "landing_day", "verdict"]
_VERDICT_SCHEMA = (
    "file_id bigint, feed string, verdict string, n_records bigint, n_published bigint, landing_day date, "
    "micro_batch bigint"
)


def _scores(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(*_SCORE_KEY).agg(
        F.count("*").alias("n_files"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_published").alias("n_published"),
    )


def _read_verdict_partitions(base_path: str, files: DataFrame) -> DataFrame:
    """Read the verdict partitions for the landing days in ``files``, without listing other partitions."""
    spark = files.sparkSession
    days = files.select("landing_day").distinct().collect()
    partition_paths = (
        filesystem.build_partition_path(base_path, day.asDict()) for day in days
    )
    if existing_paths := [
        path for path in partition_paths if filesystem.exists(spark, path)
    ]:
        return (
            spark.read.schema(_VERDICT_SCHEMA)
            .option("basePath", base_path)
            .parquet(*existing_paths)
        )
    return create_local_df(spark, [], _VERDICT_SCHEMA)


def gate_arrivals(
    arrivals: DataFrame,
    read_lines: Callable[[], DataFrame],
    schemas: DataFrame,
    root: str,
    every: str | None = None,
) -> DataFrame:
    """Validate each arriving file once, publish the data that passes, and return the daily scorecard per feed.

    ``read_lines`` must include a file's lines as soon as it appears in ``arrivals``. Every output has a partition per
    micro-batch, which a retry overwrites. Duplicate arrivals of a file for the same landing day are skipped.
    """
    spark = arrivals.sparkSession
    verdicts_path = f"{root}/verdicts"
    score_schema = _scores(create_local_df(spark, [], _VERDICT_SCHEMA)).schema
    scorecard = KeyedTable(spark, f"{root}/scorecard", _SCORE_KEY, schema=score_schema)

    def process_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        dated_arrivals = micro_batch.withColumns(
            {
                "landing_day": utc_date(F.col("modified_at")),
                "micro_batch": F.lit(micro_batch_id),
            }
        )
        prior_verdicts = materialize(
            _read_verdict_partitions(verdicts_path, dated_arrivals).filter(
                F.col("micro_batch") < micro_batch_id
            )
        )
        new_files = materialize(
            drop_flagged(
                dated_arrivals.dropDuplicates(["file_id"]), prior_verdicts, ["file_id"]
            )
        )
        if new_files.isEmpty():
            return
        gate_result = gate.evaluate_files(
            new_files,
            prefilter_by_broadcast_keys(read_lines(), new_files.select("file_id")),
            schemas,
        )
        verdicts = conform_to_schema(gate_result.verdicts, prior_verdicts.schema)
        partitions = verdicts.select("landing_day", "micro_batch")
        run_concurrently(
            spark,
            partial(gate.publish, gate_result, schemas, root, "micro_batch"),
            partial(gate.save_findings, gate_result, root, str(micro_batch_id)),
            partial(gate.save_rejects, gate_result, root, str(micro_batch_id)),
            partial(write_batches, verdicts, verdicts_path, partitions, sparse=True),
        )
        scorecard.upsert(_scores(prior_verdicts.union(verdicts)))

    run_micro_batches(arrivals, root, process_batch, every)
    return scorecard.read()
