"""Day-partitioned Parquet tables with atomic multi-table commits.

Each write creates a new directory, ``<root>/<table>/day=<date>/<commit>.<id>/``. The JSON commit
log in ``<root>/commits/`` has one record per committed directory, listing the directories that it
supersedes. A table consists of the directories that are committed and not superseded. Commits are
atomic, so a job that fails midway has committed nothing and can safely be rerun.

An overwrite supersedes only what its job has read, so appends can run concurrently with any job.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from radiocov.session import run_concurrently
from radiocov.sources.dated import Days, Table
from radiocov.sources.filesystem import Folder

_COMMIT_SCHEMA = (
    "folder string, commit string, table string, day string, supersedes array<string>"
)
_publish_lock = threading.Lock()


class CommitConflictError(RuntimeError):
    """A concurrent job committed conflicting writes. Nothing was committed; retry the job."""


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._home = Folder(spark, root)
        self.root = self._home.path
        self._known: dict[str, list[Row]] = {}

    def _writes(self, table: Table, commit_names: set[str]) -> list[Row]:
        """Return the given commits' writes to a table. Commits are immutable, so they are cached."""
        if uncached := {
            name: []
            for name in commit_names - self._known.keys()
            if self.has_commit(name)
        }:
            paths = [f"{self.root}/commits/{name}" for name in uncached]
            for write in self.spark.read.json(
                paths, _COMMIT_SCHEMA, mode="FAILFAST"
            ).collect():
                uncached[write.commit].append(write)
            self._known.update(uncached)
        writes = (write for name in commit_names for write in self._known.get(name, ()))
        return sorted(write for write in writes if write.table == table.name)

    def _current(self, table: Table, days: set[str]) -> list[Row]:
        folders = (
            name for day in days for name in self._home.names(f"{table.name}/day={day}")
        )
        writes = self._writes(table, {name.partition(".")[0] for name in folders})
        superseded = {folder for write in writes for folder in write.supersedes or ()}
        return [
            write
            for write in writes
            if write.day in days and write.folder not in superseded
        ]

    def _on(self, table: Table, days: Days | None) -> list[Row]:
        if days is None:
            days = (name.removeprefix("day=") for name in self._home.names(table.name))
        return self._current(table, table.stored_days(days))

    def days(self, table: Table, candidate_days: Days | None = None) -> list[str]:
        """Return the days whose partitions are not empty."""
        non_empty_days = set()
        for write in self._on(table, candidate_days):
            if (
                write.day not in non_empty_days
                and not self._home.child(write.folder).is_empty()
            ):
                non_empty_days.add(write.day)
        return sorted(non_empty_days)

    def folders(self, table: Table, days: Days | None = None) -> list[str]:
        return [f"{self.root}/{write.folder}" for write in self._on(table, days)]

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table. If ``days`` is given, other partitions are pruned without being listed."""
        return table.scan(self._home, [write.folder for write in self._on(table, days)])

    def read_alongside(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the table's partitions for the days present in ``df``."""
        return self.read(table, () if self.is_new(table) else table.days_of(df))

    def read_commits(self, table: Table, commit_names: Iterable[str]) -> DataFrame:
        """Read the rows written by the given commits, without listing partitions."""
        return table.scan(
            self._home,
            [write.folder for write in self._writes(table, set(commit_names))],
        )

    def is_new(self, table: Table) -> bool:
        """Return whether the table has never been written to, so jobs can skip reading it."""
        return not self._home.exists(table.name)

    def has_commit(self, name: str) -> bool:
        return self._home.exists(f"commits/{name}")

    @contextmanager
    def update(self, name: str | None = None) -> Iterator["Update"]:
        """Open a transaction that commits all writes on exit, or none if the block raises.

        A given ``name`` can be committed only once and must not contain dots.
        """
        update = Update(self, name or uuid.uuid4().hex)
        yield update
        update._publish()

    def append(self, table: Table, df: DataFrame) -> None:
        with self.update() as update:
            update.write(table, df)

    def unlisted_folders(self, table: Table) -> list[str]:
        """Return superseded and uncommitted directories, for cleanup while no job is running."""
        partitions = (
            f"{table.name}/{partition}" for partition in self._home.names(table.name)
        )
        all_folders = {
            f"{self.root}/{partition}/{name}"
            for partition in partitions
            for name in self._home.names(partition)
        }
        return sorted(all_folders - set(self.folders(table)))


class Update(Warehouse):
    """A transaction whose writes commit atomically. Each partition is snapshotted on first read."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse.spark, warehouse.root)
        self._warehouse = warehouse
        self._known = warehouse._known
        self._name = name
        self._seen: dict[tuple[Table, str], list[Row]] = {}
        self._written: list[dict] = []
        self._overlaps: list[tuple[str, Callable[[], bool]]] = []

    def _current(self, table: Table, days: set[str]) -> list[Row]:
        uncached_days = {day for day in days if (table, day) not in self._seen}
        writes = self._warehouse._current(table, uncached_days)
        self._seen.update(
            {(table, day): [w for w in writes if w.day == day] for day in uncached_days}
        )
        return [write for day in sorted(days) for write in self._seen[table, day]]

    def write(
        self,
        table: Table,
        df: DataFrame,
        replacing: Days = (),
        files_by: str | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Write rows to a table using ``Table.save`` and return a DataFrame over the new files.

        Partitions in ``replacing`` are overwritten, even if ``df`` has no rows for them.
        """
        overwrite_days = set(map(str, replacing))
        data_folders = []
        snapshot_writes = self._current(table, overwrite_days)
        with self._home.temporary() as staging_dir:
            written_days = table.save(
                df, Folder(self.spark, staging_dir), files_by, tasks
            )
            for day in written_days | overwrite_days:
                folder = f"{table.name}/day={day}/{self._name}.{uuid.uuid4().hex[:12]}"
                if day in written_days:
                    self._home.move_in(f"{staging_dir}/day={day}", folder)
                    data_folders.append(folder)
                else:
                    self._home.make(folder)
                superseded = (
                    [w.folder for w in snapshot_writes if w.day == day]
                    if day in overwrite_days
                    else None
                )
                log_entry = {
                    "folder": folder,
                    "commit": self._name,
                    "table": table.name,
                    "day": day,
                }
                self._written.append(log_entry | {"supersedes": superseded})

        def has_concurrent_overwrite() -> bool:
            writes = self._warehouse._current(table, overwrite_days)
            return any(
                write.supersedes is not None and write not in snapshot_writes
                for write in writes
            )

        self.refuse_if(
            has_concurrent_overwrite, f"another job has replaced a day of {table.name}"
        )
        return table.scan(self._home, data_folders)

    def write_all(
        self, dfs_by_table: Mapping[Table, DataFrame], replacing: Days = ()
    ) -> dict[Table, DataFrame]:
        """Call ``write`` for several tables concurrently."""
        overwrite_days = list(replacing)
        write_fns = [
            partial(self.write, table, df, overwrite_days)
            for table, df in dfs_by_table.items()
        ]
        return dict(zip(dfs_by_table, run_concurrently(*write_fns), strict=True))

    def refuse_if(self, has_conflict: Callable[[], bool], reason: str) -> None:
        """Register a pre-commit conflict check, to avoid duplicating another job's rows."""
        self._overlaps.append((reason, has_conflict))

    def _publish(self) -> None:
        if self._written:
            with _publish_lock, self._home.child("commits").publishing(
                self._name
            ) as staging_dir:
                json_lines = "\n".join(map(json.dumps, self._written))
                Folder(self.spark, staging_dir).write_text("writes.json", json_lines)
                if reasons := [
                    reason for reason, has_conflict in self._overlaps if has_conflict()
                ]:
                    raise CommitConflictError(*reasons)
