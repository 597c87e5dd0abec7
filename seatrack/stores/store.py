"""Parquet tables with atomic multi-table commits.

Overwriting a table in place loses data if the job fails midway. Instead, each change is written to
a new directory and takes effect only when a small commit log entry is published. Incomplete changes
are never visible, and committed changes are identified by label so that they are not reapplied. A
store supports a single writer at a time.

Compaction and cleanup keep a long-lived store small. Appends are compacted once a table has too many
directories, and a writer deletes its own directories a few commits after they are superseded. Data
left by earlier writers is never deleted; ``Store.unused_folders`` lists what can be removed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatrack.sources.files import UniqueFolder, HadoopPath

_UNPARTITIONED = ""


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store, partitioned by ``date_column`` if set."""

    name: str
    schema: str
    date_column: str | None = None

    def partitions(self, dates: Collection[date]) -> list[str]:
        return [f"{self.date_column}={day}" for day in dates]


class ChangeSet:
    """The changes staged for one commit. They are written immediately but become visible only on commit."""

    def __init__(self, store: Store):
        self._store = store
        self.writes: list[dict] = []
        self.notes: dict[str, int] = {}

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, compacting the smaller half of an unpartitioned table's versions if it is at the limit."""
        versions_to_compact, existing_df = self._store.folders_to_merge(table)
        if versions_to_compact:
            df = existing_df.unionByName(df.to(existing_df.schema)).hint("rebalance")
        self._write(table, df, [], versions_to_compact)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        dates: Collection[date] = (),
        in_ranges: bool = False,
    ) -> None:
        """Overwrite an unpartitioned table, or the given ``dates`` of a partitioned table, with ``df``.

        Set ``in_ranges`` if ``df`` is already range-partitioned by date, to avoid another shuffle.
        """
        self._write(
            table,
            df,
            table.partitions(dates) if table.date_column else [_UNPARTITIONED],
            in_ranges=in_ranges,
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        superseded: list[str],
        merged: Sequence[str] = (),
        in_ranges: bool = False,
    ) -> None:
        version, target = self._store.new_version(table)
        df = df.to(StructType.fromDDL(table.schema))
        if table.date_column:
            # Rebalancing limits the files per date while still spreading skewed dates across tasks.
            df = df if in_ranges else df.hint("rebalance", table.date_column)
            df.write.partitionBy(table.date_column).parquet(str(target))
            written = [
                name
                for name in target.names()
                if name.startswith(f"{table.date_column}=")
            ]
        else:
            df.write.parquet(str(target))
            written = [_UNPARTITIONED]
        self.writes.append(
            {
                "table": table.name,
                "version": version,
                "superseded": superseded,
                "merged": merged,
                "written": written,
            }
        )


class Store:
    """The committed state of the tables in a directory, with the commit ``labels`` and latest metadata (``notes``).

    Unpartitioned tables have at most ``max_folders`` versions. Superseded versions stay readable for ``grace_commits``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        commits_per_summary: int = 100,
        max_folders: int = 32,
        grace_commits: int = 10,
    ):
        self.spark = spark
        self.labels: list[str] = []
        self.notes: dict[str, int] = {}
        self._versions: dict[str, dict[str, list[str]]] = {}
        self._folder = HadoopPath(spark, store_dir)
        self._log = self._folder / "_commits"
        self._commits_per_summary = commits_per_summary
        self._max_folders = max_folders
        self._grace_commits = grace_commits
        self._n_commits = 0
        # Maps each version written by this instance to its directory and the last commit in which it was active.
        self._own_folders: dict[str, tuple[UniqueFolder, int]] = {}
        for entry in self._entries_since_summary():
            self._take_in(entry)

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``dates``. The result is empty if nothing has been committed."""
        active = self._versions.get(table.name, {})
        base_path = f"{self._folder}/{table.name}"
        partitions = active if dates is None else table.partitions(dates)
        paths = [
            f"{base_path}/{version}/{partition}"
            for partition in partitions
            for version in active.get(partition, ())
        ]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{table.schema}>>)) LIMIT 0"
            )
        return (
            self.spark.read.schema(table.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .drop("version")
        )

    def new_version(self, table: Table) -> tuple[str, UniqueFolder]:
        """Allocate a new table version and return its name and directory."""
        version_dir = UniqueFolder(self.spark, f"{self._folder}/{table.name}/version=")
        version = str(version_dir).rpartition("/")[2]
        self._own_folders[version] = version_dir, self._n_commits
        return version, version_dir

    def folders_to_merge(self, table: Table) -> tuple[list[str], DataFrame | None]:
        """Return the smaller half of an unpartitioned table's versions and their rows, if compaction is due."""
        versions = self._versions.get(table.name, {}).get(_UNPARTITIONED, [])
        if len(versions) < self._max_folders:
            return [], None
        base_path = self._folder / table.name
        smallest = sorted(versions, key=lambda version: (base_path / version).size())[
            : len(versions) // 2 + 1
        ]
        return smallest, self.spark.read.schema(table.schema).parquet(
            *(f"{base_path}/{version}" for version in smallest)
        )

    @contextmanager
    def commit(self, label: str | None = None) -> Iterator[ChangeSet]:
        """Atomically commit the changes staged in this block, at most one per table, if the block succeeds.

        A ``label`` is retained indefinitely. Sequential commits can record a sequence number in ``notes`` instead.
        """
        changes = ChangeSet(self)
        yield changes
        entry = {"label": label, "notes": changes.notes, "writes": changes.writes}
        if (self._n_commits + 1) % self._commits_per_summary == 0:
            entry["summary"] = [self.labels, self.notes, self._versions]
        temp_path = self._log / f"{uuid.uuid4()}.draft"
        temp_path.write_text(json.dumps(entry))
        temp_path.publish_as(self._log / f"{self._n_commits:010d}.json")
        self._n_commits += 1
        self._take_in(entry)
        self._expire_own_folders()

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories. They are safe to delete while nothing else uses the store."""
        unused = []
        for table, partitions in self._versions.items():
            for version in (self._folder / table).names():
                version_dir = self._folder / f"{table}/{version}"
                active = {
                    partition
                    for partition, versions in partitions.items()
                    if version in versions
                }
                if not active:
                    unused.append(str(version_dir))
                elif _UNPARTITIONED not in active:
                    unused += [
                        f"{version_dir}/{name}"
                        for name in version_dir.names()
                        if "=" in name and name not in active
                    ]
        return unused

    def _entries_since_summary(self) -> list[dict]:
        """Read the log from the latest checkpoint (summary entry) onward, so opening a store avoids a full replay."""
        entries = []
        for name in reversed(self._log.names()):
            if name.endswith(".json"):
                self._n_commits = self._n_commits or int(name.removesuffix(".json")) + 1
                entries.append(json.loads((self._log / name).read_text()))
                if "summary" in entries[-1]:
                    break
        return entries[::-1]

    def _expire_own_folders(self) -> None:
        active = {
            version
            for table in self._versions.values()
            for versions in table.values()
            for version in versions
        }
        for version, (version_dir, last_active_commit) in list(
            self._own_folders.items()
        ):
            if version in active:
                self._own_folders[version] = version_dir, self._n_commits
            elif self._n_commits - last_active_commit > self._grace_commits:
                version_dir.remove()
                del self._own_folders[version]

    def _take_in(self, entry: dict) -> None:
        if "summary" in entry:
            self.labels, self.notes, self._versions = entry["summary"]
        if entry["label"] is not None:
            self.labels.append(entry["label"])
        self.notes.update(entry["notes"])
        for write in entry["writes"]:
            active = self._versions.setdefault(write["table"], {})
            for partition in write["superseded"]:
                active.pop(partition, None)
            for version in write.get("merged", ()):
                active[_UNPARTITIONED].remove(version)
            for partition in write["written"]:
                active.setdefault(partition, []).append(write["version"])


def collect_distinct_dates(df: DataFrame, date_expr: str) -> list[date]:
    """Collect the distinct values of ``date_expr`` to find affected partitions. The date range bounds the result."""
    return sorted(row[0] for row in df.selectExpr(date_expr).distinct().collect())
