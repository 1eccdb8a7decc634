"""Atomic upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.columns import pack_struct, quoted
from lakeweir.operators.dedupe import keep_last_per_key
from lakeweir.operators.shape import conform_to_schema, union_all
from lakeweir.operators.skew import prefilter_by_broadcast_keys
from lakeweir.session import materialize, run_concurrently
from lakeweir.sources import filesystem
from lakeweir.sources.local import create_local_df
from lakeweir.sources.sinks import build_sized_writer


@dataclass(frozen=True)
class _Commit:
    """Metadata for a table snapshot: its data directories and the label of the write that produced it."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    base: str = ""
    changes: Sequence[str] = ()
    label: str | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base directory plus subsequent change directories.

    Each write goes to a new directory and becomes visible once a small commit file references it, so an
    interrupted write leaves the previous snapshot readable. An upsert writes only the changed rows, and the table
    is compacted when it has more than ``max_changes`` change directories. Files are never deleted from storage,
    and concurrent writers are not supported. Key comparison is null-safe.

    ``partition_by`` and ``schema`` apply to a new table and are recorded in its first commit. If ``schema`` is
    provided, reads before that commit return an empty DataFrame.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    schema: StructType | None = None
    max_changes: int = 8

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._is_committed(1)

    def state(self) -> str:
        """Return an identifier for the current snapshot, which changes with every commit."""
        return (
            f"{filesystem.qualify_path(self.spark, self.root)}@{self._latest().number}"
        )

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return (
            filesystem.exists(self.spark, self._label_path(label))
            or self._latest().label == label
        )

    def read(
        self, predicate: Column | None = None, lookup_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame.

        A filtered read scans each directory once and prunes the data before any shuffle.

        Args:
            predicate: A filter condition that rows must satisfy.
            lookup_keys_df: Column values that the caller needs. If all its columns are key columns, non-matching
                rows are filtered out when it is cheap to do so; see ``prefilter_by_broadcast_keys``.
        """
        commit = self._latest()
        if predicate is not None or lookup_keys_df is not None:
            return self._read_part(
                F.lit(True) if predicate is None else predicate, lookup_keys_df, commit
            )
        if not commit.number:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been committed under {self.root}")
            return create_local_df(self.spark, [], self.schema)
        *older_dirs, latest_dir = commit.base, *commit.changes
        df = self._scan([latest_dir], commit)
        if older_dirs:
            changed_keys_df = self._scan(commit.changes, commit).select(
                self._key.alias("_key"), F.expr("_commit AS _later")
            )
            is_superseded = (self._key == F.col("_key")) & F.expr(
                "coalesce(_commit, 0) < _later"
            )
            df = (
                self._scan(older_dirs, commit)
                .join(changed_keys_df, is_superseded, "left_anti")
                .union(df)
            )
        return df.filter("_deleted IS NOT TRUE").drop("_deleted", "_commit")

    def overwrite(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the entire contents of the table with ``df``."""
        commit = self._latest()
        schema = df.schema.toNullable().jsonValue()
        self._commit(
            commit, label, schema=schema, base=self._write(df, commit), changes=()
        )

    def upsert(
        self,
        df: DataFrame,
        deletes: DataFrame | None = None,
        label: str | None = None,
        alongside: Sequence[Callable[[], object]] = (),
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``deletes`` in a single commit.

        Args:
            deletes: Rows whose keys are deleted. Each key may appear at most once across ``df`` and ``deletes``.
            label: Idempotency key. The write is skipped if this label has already been committed.
            alongside: Other writes that run concurrently and must succeed before the commit.
        """
        if label is not None and self.has_label(label):
            return
        commit = self._latest()
        schema = (
            StructType.fromJson(commit.schema)
            if commit.number
            else (self.schema or df.schema).toNullable()
        )
        df = conform_to_schema(df, schema)
        if commit.number:
            tombstone_dfs = (
                []
                if deletes is None
                else [deletes.selectExpr(*map(quoted, self.keys), "true AS _deleted")]
            )
            changes_df = union_all(
                [df.selectExpr("*", "false AS _deleted"), *tombstone_dfs]
            )
            df = changes_df.selectExpr("*", f"{commit.number + 1}L AS _commit")
        data_dir, *_ = run_concurrently(
            self.spark, partial(self._write, df, commit), *alongside
        )
        commit_updates = (
            {"changes": (*commit.changes, data_dir)}
            if commit.number
            else {"base": data_dir}
        )
        self._commit(commit, label, schema=schema.jsonValue(), **commit_updates)
        if len(commit.changes) >= self.max_changes:
            self.compact()

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``combine`` to ``df`` and the existing rows with matching keys, then upsert the result.

        ``combine`` reduces its input to one row per key, for example the latest. It is also applied to
        ``df`` alone, so it must give the same result whether rows are combined at once or incrementally.
        """
        incoming_df = combine(df)
        if self.exists():
            incoming_df = materialize(incoming_df)
            existing_df = self.read().join(
                incoming_df.select(self._key.alias("_key")),
                self._key == F.col("_key"),
                "left_semi",
            )
            incoming_df = combine(existing_df.unionByName(incoming_df))
        self.upsert(incoming_df)

    def compact(self) -> None:
        """Compact the change directories into one. The base is rewritten only once they reach half its size."""
        commit = self._latest()
        if not commit.changes:
            return
        base_bytes, *change_bytes = (
            filesystem.get_content_summary(self.spark, self._path(data_dir))[1]
            for data_dir in (commit.base, *commit.changes)
        )
        if 2 * sum(change_bytes) >= base_bytes:
            self.overwrite(self.read())
        else:
            latest_changes_df = keep_last_per_key(
                self._scan(commit.changes, commit), self.keys, ["_commit"]
            )
            self._commit(commit, None, changes=[self._write(latest_changes_df, commit)])

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current snapshot, for a retention job to expire."""
        commit = self._latest()
        unreferenced_dirs = set(
            filesystem.list_child_names(self.spark, self._path(""))
        ) - {commit.base, *commit.changes}
        return [self._path(data_dir) for data_dir in sorted(unreferenced_dirs)]

    def _path(self, data_dir: str) -> str:
        return f"{self.root}/data/{data_dir}"

    @property
    def _key(self) -> Column:
        return pack_struct(self.keys)

    def _scan(self, data_dirs: Sequence[str], commit: _Commit) -> DataFrame:
        """Read data directories with the ``_deleted`` and ``_commit`` metadata columns, which are null in the base."""
        schema = (
            StructType.fromJson(commit.schema)
            .add("_deleted", "boolean")
            .add("_commit", "long")
        )
        reader = self.spark.read.schema(schema).option("basePath", self._path(""))
        return reader.parquet(*map(self._path, data_dirs)).selectExpr(
            *map(quoted, schema.names)
        )

    def _read_part(
        self, predicate: Column, lookup_keys_df: DataFrame | None, commit: _Commit
    ) -> DataFrame:
        def prefilter_by_keys(df: DataFrame) -> DataFrame:
            if lookup_keys_df is None or not set(lookup_keys_df.columns) <= set(
                self.keys
            ):
                return df
            return prefilter_by_broadcast_keys(df, lookup_keys_df).select(
                *map(quoted, df.columns)
            )

        if not commit.changes:
            return prefilter_by_keys(self.read().filter(predicate))
        column_names = StructType.fromJson(commit.schema).names
        key_cols = [*map(quoted, self.keys)]
        value_cols = [name for name in column_names if name not in self.keys]
        candidates_df = prefilter_by_keys(
            self._scan([commit.base], commit)
            .filter(predicate)
            .union(self._scan(commit.changes, commit))
        )

        # A change that fails the predicate may still supersede a matching row, so keep its key and null its values.
        values = F.when(
            predicate & F.expr("_deleted IS NOT TRUE"), pack_struct(value_cols)
        )
        return (
            candidates_df.select(*key_cols, "_commit", values.alias("_values"))
            .withColumn(
                "_last_commit", F.max("_commit").over(Window.partitionBy(*key_cols))
            )
            .filter("_commit <=> _last_commit AND _values IS NOT NULL")
            .select(*key_cols, "_values.*")
            .select(*map(quoted, column_names))
        )

    def _write(self, df: DataFrame, commit: _Commit) -> str:
        data_dir = f"write_id=w{uuid.uuid4().hex}"
        writer = (
            build_sized_writer(df, *commit.partition_by)
            if commit.partition_by
            else df.write.format("parquet")
        )
        writer.save(self._path(data_dir))
        return data_dir

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:010d}.json"

    def _label_path(self, label: str) -> str:
        return filesystem.build_partition_path(f"{self.root}/labels", {"label": label})

    def _is_committed(self, commit_number: int) -> bool:
        return filesystem.exists(self.spark, self._commit_path(commit_number))

    def _latest(self) -> _Commit:
        """Return the latest commit. Commit numbers are contiguous, so a binary search avoids listing them all."""
        upper_bound = next(
            4**exponent for exponent in count() if not self._is_committed(4**exponent)
        )
        commit_number = bisect(
            range(1, upper_bound),
            False,
            upper_bound // 4,
            key=lambda n: not self._is_committed(n),
        )
        if not commit_number:
            return _Commit(partition_by=self.partition_by)
        return _Commit(
            **json.loads(
                filesystem.read_text(self.spark, self._commit_path(commit_number))
            )
        )

    def _commit(
        self, previous_commit: _Commit, label: str | None, **updates: object
    ) -> None:
        if previous_commit.label is not None:
            filesystem.write_text(
                self.spark,
                self._label_path(previous_commit.label),
                str(previous_commit.number),
            )
        commit = replace(
            previous_commit, number=previous_commit.number + 1, label=label, **updates
        )
        filesystem.write_text_atomically(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )
