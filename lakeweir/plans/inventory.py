"""Landing area inventory, used to detect truncated and duplicate deliveries.

The job writes the ``inventory`` table and the ``unreadable_objects`` report under its root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.operators.shape import evaluate_once, add_row_numbers
from lakeweir.operators.skew import add_group_aggregates
from lakeweir.plans.gate import derive_file_id
from lakeweir.session import materialize
from lakeweir.sources.files import (
    extract_relative_folders,
    list_files,
    scan_lines,
    with_read_errors,
)
from lakeweir.sources.keyed_table import KeyedTable

# Number of parts in a fingerprint, and hex digits per part (the most that fit in a signed 64-bit integer).
_PARTS, _DIGITS = 4, 15


def open_inventory_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of all files in the landing area as of the last inventory refresh."""
    return KeyedTable(spark, f"{root}/inventory", ["file_id"])


def compute_content_digests(lines_df: DataFrame) -> DataFrame:
    """Compute each file's ``content_bytes`` and ``fingerprint``, treating every line as LF-terminated.

    Each line is hashed with its position in the file, and the hashes are combined with XOR. This makes the
    fingerprint order-sensitive while spreading a large file across many tasks, without shuffling any text.
    """

    def aggregate_fingerprint_part(part_index: int) -> Column:
        part_value = F.conv(
            F.substring("placed", part_index * _DIGITS + 1, _DIGITS), 16, 10
        ).cast("bigint")
        return F.lpad(F.lower(F.hex(F.bit_xor(part_value))), _DIGITS, "0")

    hashed_df = lines_df.selectExpr(
        "file_id",
        "line_no",
        "octet_length(line_text) + 1 AS n_bytes",
        "unhex(sha2(line_text, 256)) AS digest",
    )
    numbered_df = add_row_numbers(
        materialize(hashed_df), ["line_no"], "place", within=["file_id"]
    )
    positional_hashes_df = evaluate_once(
        numbered_df, placed=F.expr("sha2(concat(digest, binary(string(place))), 256)")
    )
    fingerprint = F.concat(*map(aggregate_fingerprint_part, range(_PARTS)))
    return positional_hashes_df.groupBy("file_id").agg(
        F.sum("n_bytes").alias("content_bytes"), fingerprint.alias("fingerprint")
    )


def refresh_inventory(files_df: DataFrame, lines_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the inventory with the files listed in ``files_df`` and return it.

    ``size_matches`` is true if a file's lines add up to its listed size; a truncated last line makes it false.
    ``copy_of`` is the id of the feed's earliest file with the same content. It is null for originals and empty files.
    """
    empty_file_defaults = {"content_bytes": 0, "fingerprint": "0" * _PARTS * _DIGITS}
    fingerprinted_df = materialize(
        files_df.join(compute_content_digests(lines_df), "file_id", "left").fillna(
            empty_file_defaults
        )
    )
    first_file_agg = {
        "first_id": F.min_by("file_id", F.struct("modified_at", "file_id"))
    }
    inventory_df = add_group_aggregates(
        fingerprinted_df, ["feed", "fingerprint"], first_file_agg, ["file_id"]
    ).selectExpr(
        *(
            "file_id",
            "feed",
            "batch_id",
            "file_path",
            "modified_at",
            "size_bytes",
            "content_bytes",
        ),
        "content_bytes = size_bytes AS size_matches",
        "fingerprint",
        "IF(content_bytes > 0, nullif(first_id, file_id), NULL) AS copy_of",
    )
    table = open_inventory_table(files_df.sparkSession, root)
    table.overwrite(inventory_df)
    return table.read()


def refresh_inventory_from_folder(
    spark: SparkSession, folder: str, root: str
) -> DataFrame:
    """Refresh the inventory from the raw bytes of every object under a folder, regardless of name, size or depth.

    The first two folders in an object's relative path give its feed and batch. Unreadable objects are reported.
    """
    listing_df = with_read_errors(list_files(spark, folder))
    listing_df.filter(F.isnotnull("read_error")).write.mode("overwrite").json(
        f"{root}/unreadable_objects"
    )

    readable_df = listing_df.filter(F.isnull("read_error"))
    relative_folders = extract_relative_folders(spark, folder)
    path_columns = {
        "feed": F.get(relative_folders, 0),
        "batch_id": F.get(relative_folders, 1),
    }
    files_df = readable_df.select(derive_file_id(), "*").withColumns(path_columns)
    return refresh_inventory(
        files_df,
        scan_lines(readable_df, verbatim=True).select(derive_file_id(), "*"),
        root,
    )
