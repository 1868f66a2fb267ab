"""A file-based table that stores each commit in its own subdirectory.

Plain file writes are not safe to retry: a repeated append duplicates rows, and an overwrite deletes the table
before the new data is complete. Here each write goes to a new subdirectory and is committed once Spark writes
its ``_SUCCESS`` marker. Readers therefore never see partial writes. A write's label is its idempotency key:
the write is skipped if that label has already been committed.

Appends have sequence numbers starting at 1, and each subdirectory name encodes the range it covers::

    00000001-00000001-v0-monday     an append
    00000000-00000001-v1-repair     a replacement that supersedes everything through append 1
    00000002-00000002-v0-tuesday    another append

Only one job may append at a time. A replacement can run concurrently, because later appends stay visible and
are not compacted with the appends it supersedes.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightloom.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from freightloom.operators.stacking import create_empty_df
from freightloom.sources.files import Folder

_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-v(\d+)-([\w.-]+)")
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Options that let text formats round-trip microseconds, newlines, leading/trailing whitespace and empty strings.
FORMAT_OPTIONS = {
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Commit:
    """A write covering appends ``first`` through ``last``. It also covers the base table if ``first`` is 0."""

    first: int
    last: int
    version: int
    label: str

    @property
    def is_append(self) -> bool:
        return self.version == 0

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}-v{self.version}-{self.label}"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table, with the sequence number of the last append it includes."""

    rows: DataFrame
    last_append: int


class FolderTable:
    """A table of commits on top of an optional ``base`` Parquet table, which is read in place and never modified.

    Compaction runs every ``merge_every`` appends so that a stream does not leave thousands of small directories
    a day. Superseded directories are retained for another ``merge_every`` appends to let in-flight queries finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        base: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        merge_every: int = 240,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._base = base
        self._format = file_format
        self._options = {**FORMAT_OPTIONS.get(file_format, {}), **(options or {})}
        self._merge_every = merge_every
        self._finished: set[Commit] = set()

    def exists(self) -> bool:
        return self._base is not None or bool(self.current_loads())

    def read(self, without: str | None = None) -> DataFrame:
        """Read the table, optionally excluding the append labelled ``without``. A missing table has no rows."""
        return self._read_with_base(
            [commit for commit in self.current_loads() if commit.label != without]
        )

    def read_filed(self, partition_col: str, fallback_expr: Column) -> DataFrame:
        """Read the table with a replacement's ``partition_col``, so that filters on it can prune partitions.

        For rows not partitioned by that column, such as later appends, it is computed from ``fallback_expr``.
        """
        commits = self.current_loads()
        path = self._folder.child(commits[0].name) if commits else None
        if not path or not any(
            name.startswith(f"{partition_col}=")
            for name in Folder(self.spark, path).names()
        ):
            return self._read_with_base(commits).withColumn(
                partition_col, fallback_expr
            )
        appended_df = self._read(commits[1:]).withColumn(partition_col, fallback_expr)
        return self.spark.read.load(
            path, self._format, appended_df.schema, **self._options
        ).unionByName(appended_df)

    def read_load(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self._read(self._labelled(label))

    def has_load(self, label: str | None) -> bool:
        if label is None:
            return False
        return any(commit.label == label for commit in self._finished) or bool(
            self._labelled(label)
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows, creating the table if needed. This is a no-op if ``label`` has already been committed."""
        if self.has_load(label):
            return
        if len(self._unmerged_appends()) >= self._merge_every:
            self.discard_own_superseded()
            self.merge_appends()
        sequence_number = self.next_number()
        self._write(
            rows, Commit(sequence_number, sequence_number, 0, label or uuid4().hex)
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current rows, for a job that will transform them and call ``replace``."""
        commits = self.current_loads()
        return Snapshot(
            self._read_with_base(commits), commits[-1].last if commits else 0
        )

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        instead_of: Snapshot | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows``. Readers see the new data only once the write is complete.

        If the rows were derived from a snapshot, pass it as ``instead_of`` to preserve later appends.
        """
        if self.has_load(label):
            return
        commit = self._successor(
            0,
            self.next_number() - 1 if instead_of is None else instead_of.last_append,
            label,
        )
        self._write(rows, commit, partition_by)
        if commit not in self.current_loads():
            raise RuntimeError(
                f"Another job rewrote {self._folder.path} meanwhile; run this one again"
            )

    def merge_appends(self) -> int:
        """Compact the appends since the last compaction or replacement and return how many were compacted."""
        appends = self._unmerged_appends()
        if len(appends) < 2:
            return 0
        self._write(
            self._read(appends).hint("rebalance"),
            self._successor(appends[0].first, appends[-1].last),
        )
        return len(appends)

    def current_loads(self) -> list[Commit]:
        """Return the completed commits that make up the current table, oldest first."""
        active_commits: list[Commit] = []
        for commit in sorted(
            self._all_loads(),
            key=lambda commit: (commit.last, commit.version),
            reverse=True,
        ):
            if (
                not active_commits or commit.last < active_commits[-1].first
            ) and self._is_finished(commit):
                active_commits.append(commit)
        return active_commits[::-1]

    def current_paths(self) -> list[str]:
        """Return the paths of the active commits, for use by external readers."""
        return [self._folder.child(commit.name) for commit in self.current_loads()]

    def superseded_paths(self) -> list[str]:
        """Return the paths that new readers no longer use, for cleanup by a retention policy."""
        return [self._folder.child(commit.name) for commit in self._superseded()]

    def discard_own_superseded(self) -> None:
        """Delete the superseded commits written by this instance. Long-running streams require this cleanup."""
        for commit in self._superseded():
            self._folder.remove_if_own(commit.name)

    def next_number(self) -> int:
        return max((commit.last for commit in self._all_loads()), default=0) + 1

    def _all_loads(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Commit(int(match[1]), int(match[2]), int(match[3]), match[4])
            for match in matches
        ]

    def _unmerged_appends(self) -> list[Commit]:
        last_replaced = max(
            (commit.last for commit in self._all_loads() if commit.first == 0),
            default=0,
        )
        newest_first = reversed(self.current_loads())
        return list(
            takewhile(
                lambda commit: commit.is_append and commit.last > last_replaced,
                newest_first,
            )
        )[::-1]

    def _is_finished(self, commit: Commit) -> bool:
        if commit not in self._finished and self._folder.contains(
            f"{commit.name}/{_SUCCESS_MARKER}"
        ):
            self._finished.add(commit)
        return commit in self._finished

    def _labelled(self, label: str) -> list[Commit]:
        return [
            commit
            for commit in self._all_loads()
            if commit.label == label and self._is_finished(commit)
        ]

    def _superseded(self) -> list[Commit]:
        """Return the superseded commits.

        Excludes writes that may be in progress and the latest append, whose label may be needed after a restart.
        """
        active_commits = self.current_loads()
        if not active_commits:
            return []
        latest_append = active_commits[-1].last
        latest_version = max(commit.version for commit in active_commits)

        def is_superseded(commit: Commit) -> bool:
            if commit.first == 0:
                return (
                    active_commits[0].first == 0
                    and commit.version < active_commits[0].version
                )
            return (
                commit.last < latest_append
                if commit.is_append
                else commit.version < latest_version
            )

        return sorted(
            filter(is_superseded, set(self._all_loads()) - set(active_commits)),
            key=lambda commit: commit.name,
        )

    def _successor(self, first: int, last: int, label: str | None = None) -> Commit:
        version = max((commit.version for commit in self._all_loads()), default=0) + 1
        return Commit(first, last, version, label or uuid4().hex)

    def _write(
        self, rows: DataFrame, commit: Commit, partition_by: Sequence[str] = ()
    ) -> None:
        if not _COMMIT_NAME_PATTERN.fullmatch(commit.name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {commit.label!r}"
            )
        if self.schema is not None:
            rows = rows.selectExpr(*self.schema.fieldNames(), *partition_by)
        writer = rows.write.format(self._format).options(
            **self._options, **_SUCCESS_MARKER_OPTIONS
        )
        path = self._folder.new_child(commit.name)
        if commit.first == 0:
            # Compaction must see a replacement as soon as it starts, but Spark only creates
            # the output directory in the final stage.
            Folder(self.spark, path).create()
        writer.partitionBy(list(partition_by)).mode("append").save(path)
        self._finished.add(commit)

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.format(self._format).options(
            **self._options, recursiveFileLookup="true"
        )
        if commits:
            return reader.load(
                [self._folder.child(commit.name) for commit in commits],
                schema=self.schema,
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.path}")
        return create_empty_df(self.spark, self.schema)

    def _read_with_base(self, commits: Sequence[Commit]) -> DataFrame:
        if self._base is None or (commits and commits[0].first == 0):
            return self._read(commits)
        base_df = self.spark.read.load(self._base, format="parquet", schema=self.schema)
        return base_df.unionByName(self._read(commits)) if commits else base_df
