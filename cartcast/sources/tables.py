"""Versioned Parquet tables that support appends and upserts for incremental and streaming jobs.

Plain Parquet directories can't be updated atomically: an interrupted write leaves a mix of old
and new rows. Here, each write goes to a new `version=N` directory and becomes visible only once a
small commit file references it. Upserts store only the changed rows, so their cost scales with the
size of the change rather than the table. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.filesystem import HadoopPath
from cartcast.operators.joins import estimated_bytes, semi_join

COMMITS = "_commits"
VERSION = "version"
DELETED = "_deleted"
# Compact after this many upsert or append versions have accumulated, to keep reads fast.
MAX_PENDING_UPSERTS = 16
MAX_APPENDS = 16


@dataclasses.dataclass(frozen=True)
class Commit:
    """Table state after a write: the base versions and the upserts applied to them in order."""

    schema: dict[str, Any]
    key: list[str]
    partition_by: list[str]
    version: int = 0
    base_versions: Sequence[int] = ()
    upsert_versions: Sequence[int] = ()
    staged_versions: Sequence[int] = ()
    last_append: int | None = None
    properties: dict[str, Any] = dataclasses.field(default_factory=dict)


class Table:
    """A versioned Parquet table backed by a commit log.

    Write methods accept `properties`: small JSON values, such as the deliveries already applied,
    that are committed atomically with the data. Jobs use them to detect replays.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._root = HadoopPath(spark, path)
        self._commits_seen = 0

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Open the table at `path`, creating an empty one if needed. Upserts require a `key`."""
        table = cls(spark, path)
        if not table.exists():
            if set(table._root.names()) - {COMMITS}:
                raise FileExistsError(f"{path} holds something other than a table")
            table._commit(Commit(schema.jsonValue(), list(key), list(partition_by)))
        return table

    @classmethod
    def seeded(
        cls,
        path: str,
        df: DataFrame,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        **properties: Any,
    ) -> Table:
        """Open or create the table at `path`. Evaluate and write `df` only if the table is new."""
        table = cls.ensure(
            df.sparkSession, path, df.schema, key=key, partition_by=partition_by
        )
        if table.is_new():
            table.replace(df, **properties)
        return table

    def exists(self) -> bool:
        return self._root.is_folder() and self._commit_file(0).exists()

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return self._current().version == 0

    @property
    def properties(self) -> dict[str, Any]:
        return self._current().properties

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't change or invalidate the DataFrame."""
        state = self._current()
        df = self._scan(state, state.base_versions)
        if state.upsert_versions:
            changes = self._scan(state, state.upsert_versions)
            unchanged_df = df.join(changes.select(*state.key), state.key, "left_anti")
            df = unchanged_df.unionByName(_get_live_records(changes, state.key))
        return df.select(*_column_names(state))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a key in `keys_df`."""
        state = self._current()
        history = self._scan(state, [*state.base_versions, *state.upsert_versions])
        matched_df = semi_join(history, keys_df, state.key)
        return _get_live_records(matched_df, state.key).select(*_column_names(state))

    def last_appended(self) -> DataFrame:
        """Return the rows written by the latest `append`."""
        state = self._current()
        versions = [] if state.last_append is None else [state.last_append]
        return self._scan(state, versions).select(*_column_names(state))

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the table with `df`."""
        state = self._write(df, properties)
        self._commit(
            dataclasses.replace(
                state, base_versions=[state.version], upsert_versions=[]
            )
        )

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append `df` to the table, which must not have a key."""
        if self._current().key:
            raise ValueError(f"{self._root} has a key; upsert into it instead")
        state = self._write(df, properties)
        versions = [*state.base_versions, state.version]
        self._commit(
            dataclasses.replace(
                state, base_versions=versions, last_append=state.version
            )
        )
        if len(versions) >= MAX_APPENDS:
            self._merge_appends()

    def stage(
        self, df: DataFrame, *, first: bool, last: bool, **properties: Any
    ) -> None:
        """Stage one batch of an overwrite. Readers see old data until the `last` batch commits."""
        state = self._write(df, properties)
        staged = [*(() if first else state.staged_versions), state.version]
        if last:
            state = dataclasses.replace(state, base_versions=staged, upsert_versions=[])
            staged = []
        self._commit(dataclasses.replace(state, staged_versions=staged))

    def last_staged(self) -> DataFrame:
        """Return the rows from the latest write, which is assumed to be a `stage` call."""
        state = self._current()
        return self._scan(state, [state.version]).select(*_column_names(state))

    def upsert(
        self, df: DataFrame, *, delete: Column | None = None, **properties: Any
    ) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `delete` are deleted."""
        state = self._current()
        if not state.key:
            raise ValueError(f"{self._root} has no key; append to it instead")
        if not state.base_versions:
            inserts_df = df if delete is None else df.filter(~delete.eqNullSafe(True))
            self.replace(inserts_df, **properties)
            return
        state = self._write(df, properties, delete)
        versions = [*state.upsert_versions, state.version]
        self._commit(dataclasses.replace(state, upsert_versions=versions))
        if len(versions) >= MAX_PENDING_UPSERTS:
            self._merge_upserts()

    def compact(self) -> None:
        """Rewrite the current snapshot as a single version with rebalanced file sizes."""
        self.replace(self.read().hint("rebalance", *self._current().partition_by))

    def obsolete_folders(self) -> list[str]:
        """List version directories that are no longer referenced, for the owner to clean up."""
        state = self._current()
        referenced = {
            *state.base_versions,
            *state.upsert_versions,
            *state.staged_versions,
        }
        referenced.add(state.last_append)
        obsolete_dirs = (
            self._folder(n) for n in range(1, state.version) if n not in referenced
        )
        return [str(directory) for directory in obsolete_dirs if directory.exists()]

    def _merge_appends(self) -> None:
        """Merge the latest appends into one version using size-tiered compaction.

        A large older version is rewritten only once at least as much data is appended after it.
        """
        state = self._current()
        sizes = [self._folder(version).size() for version in state.base_versions]
        eligible_starts = (
            n for n in range(len(sizes) - 2) if sizes[n] <= sum(sizes[n + 1 :])
        )
        start = next(eligible_starts, len(sizes) - 2)
        to_retain = state.base_versions[:start]
        to_merge = state.base_versions[start:]
        state = self._write(
            self._scan(state, to_merge).hint("rebalance", *state.partition_by), {}
        )
        self._commit(
            dataclasses.replace(state, base_versions=[*to_retain, state.version])
        )

    def _merge_upserts(self) -> None:
        """Merge upserts into one version, or fully compact if they exceed half the base size."""
        state = self._current()
        changes = self._scan(state, state.upsert_versions)
        if (
            estimated_bytes(changes)
            > estimated_bytes(self._scan(state, state.base_versions)) / 2
        ):
            self.compact()
        else:
            state = self._write(
                _get_latest_versions(changes, state.key), {}, F.col(DELETED)
            )
            self._commit(dataclasses.replace(state, upsert_versions=[state.version]))

    def _write(
        self, df: DataFrame, properties: dict[str, Any], delete: Column | None = None
    ) -> Commit:
        """Write to the next unused version, skipping any left uncommitted by an interrupted run."""
        state = self._current()
        version = next(
            n for n in count(state.version + 1) if not self._folder(n).exists()
        )
        tombstone_columns = [] if delete is None else [delete.alias(DELETED)]
        writer = df.select(*_column_names(state), *tombstone_columns).write
        writer.parquet(str(self._folder(version)), partitionBy=state.partition_by)
        return dataclasses.replace(
            state, version=version, properties=state.properties | properties
        )

    def _scan(self, state: Commit, versions: Sequence[int]) -> DataFrame:
        schema = (
            StructType.fromJson(state.schema)
            .add(DELETED, "boolean")
            .add(VERSION, "long")
        )
        if not versions:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", str(self._root))
        return reader.parquet(*(str(self._folder(version)) for version in versions))

    def _folder(self, version: int) -> HadoopPath:
        return self._root / f"{VERSION}={version}"

    def _commit_file(self, commit_number: int) -> HadoopPath:
        return self._root / f"{COMMITS}/{commit_number}.json"

    def _commit_count(self) -> int:
        """Count commits. Numbering is contiguous, so list once and then probe for newer files."""
        commits_dir = self._root / COMMITS
        num_commits = self._commits_seen or sum(
            name.endswith(".json") for name in commits_dir.names()
        )
        while self._commit_file(num_commits).exists():
            num_commits += 1
        self._commits_seen = num_commits
        return num_commits

    def _commit(self, state: Commit) -> None:
        self._commit_file(self._commit_count()).write_json(dataclasses.asdict(state))

    def _current(self) -> Commit:
        num_commits = self._commit_count()
        if not num_commits:
            raise FileNotFoundError(f"no table at {self._root}")
        return Commit(**self._commit_file(num_commits - 1).read_json())


def _column_names(state: Commit) -> list[str]:
    return StructType.fromJson(state.schema).names


def _get_latest_versions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    version_window = Window.partitionBy(*key).orderBy(F.desc(VERSION))
    return df.withColumn("_age", F.row_number().over(version_window)).filter("_age = 1")


def _get_live_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, unless that record is a tombstone."""
    return (
        _get_latest_versions(df, key)
        .filter(~F.col(DELETED).eqNullSafe(True))
        .drop("_age")
    )
