"""Parquet tables that are updated only through atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from missionlake.operators.keyed import find_new_rows, last_per_key
from missionlake.runtime.files import Location
from missionlake.sources.commits import Commit, CommitLog

# Target file size for compaction. Files of at least a quarter of this size are not rewritten.
TARGET_FILE_BYTES = 128 << 20
# Number of consecutive small commits that triggers routine compaction.
SMALL_COMMITS = 16


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._commits = CommitLog(self.folder)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def commits(self, before: int | None = None) -> list[int]:
        """Return the commit numbers in ascending order. A compacted commit is listed by its first number."""
        return [commit.first for commit in self._between(0, before)]

    def next_commit(self) -> int:
        return self._commits.next_number()

    def has_commit(self, number: int) -> bool:
        """Return whether the table has reached the given commit number."""
        return number < self.next_commit()

    def _between(self, since: int, before: int | None) -> list[Commit]:
        return [
            c
            for c in self._commits.current()
            if c.last >= since and (before is None or c.first < before)
        ]

    def _paths(self, commits: Sequence[Commit]) -> list[str]:
        return [(self.folder / commit.name).path for commit in commits]


class AppendTable(_Table):
    """A table that contains the rows of all its commits.

    Compaction does not change any rows or ``read`` results, but it invalidates previously read DataFrames.
    """

    def append(self, rows: DataFrame, number: int | None = None) -> int:
        """Append rows as a single commit and return the row count. Empty input creates no commit.

        If the rows depend on an earlier read of the table, pass the ``next_commit`` seen at that time:
        the append then raises ``FileExistsError`` if another job has committed in between.
        """
        observation = Observation()

        def write(path: str) -> bool:
            rows.observe(observation, F.count("*").alias("rows")).selectExpr(
                *self.schema.names
            ).write.parquet(path)
            return observation.get["rows"] > 0

        self._commits.add(write, number)
        return observation.get["rows"]

    def absent(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        before: int | None = None,
    ) -> DataFrame:
        """Return the first row for each key not in the table, optionally checking only commits before ``before``."""
        return find_new_rows(
            rows,
            self.read(before=before) if self.commits(before) else None,
            keys,
            order_by,
        )

    def append_absent(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        number: int | None = None,
    ) -> int:
        """Append the rows returned by ``absent`` and return the row count. Keys stay unique in the table."""
        number = self.next_commit() if number is None else number
        return self.append(self.absent(rows, keys, order_by, before=number), number)

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the commits from ``since`` (inclusive) to ``before`` (exclusive)."""
        commits = self._between(since, before)
        if not commits:
            return _empty_df(self.spark, self.schema)
        end = commits[-1].last + 1 if before is None else before
        if commits[0].first < since or commits[-1].last >= end:
            return (
                self._numbered(commits)
                .filter(F.col("_commit").between(since, end - 1))
                .drop("_commit")
            )
        return self.spark.read.schema(self.schema).parquet(
            *self._paths(commits), recursiveFileLookup=True
        )

    def compact(self, order_by: Sequence[str] = ()) -> None:
        """Compact consecutive commits with small files into fewer files, range-partitioned by ``order_by``."""
        self._commits.retire_merged()
        usage = {
            commit: (self.folder / commit.name).usage()
            for commit in self._commits.current()
        }
        for is_small, group in groupby(
            usage,
            lambda commit: usage[commit].size
            < usage[commit].files * TARGET_FILE_BYTES // 4,
        ):
            commits = list(group)
            is_compacted = len(commits) == 1 and (
                commits[0].is_merged or not usage[commits[0]].size
            )
            if is_small and not is_compacted:
                self._merge(commits, order_by)

    def tidy(self, order_by: Sequence[str] = ()) -> None:
        """Compact the latest commits once enough are small, so the commit count scales with data size, not writes."""
        commits = self._commits.current()
        if len(commits) >= SMALL_COMMITS:
            small_commits = list(
                takewhile(
                    lambda c: (self.folder / c.name).usage().size
                    < TARGET_FILE_BYTES // 4,
                    reversed(commits),
                )
            )
            if len(small_commits) >= SMALL_COMMITS:
                self._merge(small_commits[::-1], order_by)

    def retain(self, keep: Callable[[DataFrame], DataFrame], number: int) -> None:
        """Compact all commits into one ending at ``number``, retaining only the rows that ``keep`` selects."""
        commits = self._commits.current()
        self._commits.merge(
            keep(self._numbered(commits)).write.parquet, commits[0].first, number
        )

    def forget(self, before: int) -> None:
        """Expire the commits that end before the given commit number."""
        self._commits.retire(
            commit for commit in self._commits.current() if commit.last < before
        )

    def _merge(self, commits: Sequence[Commit], order_by: Sequence[str]) -> None:
        num_files = (
            sum((self.folder / commit.name).usage().size for commit in commits)
            // TARGET_FILE_BYTES
            + 1
        )
        df = self._numbered(commits)
        df = (
            df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)
            if order_by
            else df.coalesce(num_files)
        )
        self._commits.merge(df.write.parquet, commits[0].first, commits[-1].last)

    def _numbered(self, commits: Sequence[Commit]) -> DataFrame:
        """Read rows with their original commit number in ``_commit``, which compacted files store as a column."""
        schema = StructType(list(self.schema.fields)).add("_commit", "long")
        df = self.spark.read.schema(schema).parquet(
            *self._paths(commits), recursiveFileLookup=True
        )
        commit_from_path = F.regexp_extract(
            "_metadata.file_path", ".*/commit=([0-9]+)", 1
        ).cast("long")
        return df.withColumn("_commit", F.coalesce("_commit", commit_from_path))


class SnapshotTable(_Table):
    """A table that contains the rows of its latest commit. The previous snapshot is retained for active readers."""

    _SUPERSEDED_KEPT = 1

    def replace(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        write = (
            rows.selectExpr(*self.schema.names).write.partitionBy(*partition_by).parquet
        )
        self._commits.replace(write, number, self._SUPERSEDED_KEPT)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the not yet written commit ``before``."""
        paths = self._paths(self._between(0, before)[-1:])
        if not paths:
            return _empty_df(self.spark, self.schema)
        # Restore the column order, since Spark moves partition columns to the end.
        return self.spark.read.schema(self.schema).parquet(*paths).to(self.schema)


class PublishedTable(SnapshotTable):
    """A snapshot table for any Parquet reader: its directory exposes only the current rows."""

    _SUPERSEDED_KEPT = 0


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are compacted into a new base snapshot every ``fold_after`` upserts, which bounds the
    merge cost for readers without rewriting the table on every upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        fold_after: int = 16,
    ) -> None:
        self.key = key
        self.fold_after = fold_after
        self._base = SnapshotTable(spark, f"{path}/base", schema)
        change_schema = StructType(list(self._base.schema.fields)).add(
            "_change_no", "long"
        )
        self._changes = AppendTable(spark, f"{path}/changes", change_schema)

    def has_commit(self, number: int) -> bool:
        return self._changes.has_commit(number) or self._base.has_commit(number)

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert rows with new keys and replace those with existing keys. Keys must be unique in ``rows``."""
        first_uncompacted = self._base.next_commit()
        number = (
            max(self._changes.next_commit(), first_uncompacted)
            if number is None
            else number
        )
        self._changes.append(
            rows.withColumn("_change_no", F.lit(number).cast("long")), number
        )
        if number + 1 - first_uncompacted >= self.fold_after:
            self._base.replace(self.read(), number)
            self._changes.forget(before=first_uncompacted)

    def read(self) -> DataFrame:
        first_uncompacted = self._base.next_commit()
        changes = self._changes.read(since=first_uncompacted)
        latest_changes = last_per_key(changes, [self.key], ["_change_no"]).drop(
            "_change_no"
        )
        unchanged = self._base.read(before=first_uncompacted).join(
            latest_changes, self.key, "left_anti"
        )
        return unchanged.unionByName(latest_changes).select(*self._base.schema.names)


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
