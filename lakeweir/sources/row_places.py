"""Late materialization of a large Parquet column for a small set of rows, by file path and row index.

A join would shuffle that column for every row unless the requested rows were small enough to broadcast. Here only
the requested rows are shuffled, each to the task that reads its source file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeweir.workers import resolve_filesystem, ship_library

_LOCATION_COLUMNS = ["_stored_in", "_stored_at"]
_ROWS_PER_BATCH = 4096


def row_location_columns() -> list[Column]:
    """Return the file path and row index columns that locate each row of a Parquet scan."""
    path_col = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return [
        column.alias(name)
        for column, name in zip(
            [path_col, F.col("_metadata.row_index")], _LOCATION_COLUMNS, strict=True
        )
    ]


def fetch_column(df: DataFrame, field: StructField) -> DataFrame:
    """Replace the ``row_location_columns`` in ``df`` with the value of ``field`` read from each location."""

    def read_values(requested_rows: pa.Table) -> Iterator[pa.Array]:
        arrow_fs, fs_path = resolve_filesystem(requested_rows["_stored_in"][0].as_py())
        row_indices = requested_rows["_stored_at"].to_numpy()
        offset = 0
        with pq.ParquetFile(fs_path, filesystem=arrow_fs) as parquet_file:
            for batch in parquet_file.iter_batches(
                _ROWS_PER_BATCH, columns=[field.name], use_threads=False
            ):
                yield batch[0].take(
                    row_indices[
                        slice(
                            *np.searchsorted(row_indices, [offset, offset + len(batch)])
                        )
                    ]
                    - offset
                )
                offset += len(batch)

    def append_values(file_rows: pa.Table) -> pa.Table:
        sorted_rows = file_rows.sort_by("_stored_at")
        return sorted_rows.drop_columns(_LOCATION_COLUMNS).append_column(
            field.name, pa.chunked_array(read_values(sorted_rows))
        )

    ship_library(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_by_file = df.repartition(num_partitions, "_stored_in").groupBy("_stored_in")
    return grouped_by_file.applyInArrow(
        append_values,
        StructType([*df.drop(*_LOCATION_COLUMNS).schema, field]).toNullable(),
    )
