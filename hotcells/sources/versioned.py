"""Versioned Parquet tables that jobs can safely update across runs without a table format.

A store is a directory of numbered versions. Each version contains one or more tables and is
committed with an atomic rename, so readers never see partial output from a failed job. Committed
data is never overwritten or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.sources.folders import Folder
from hotcells.sources.tables import create_empty_df

VERSION_PATTERN = re.compile(r"v(\d{10})")
LABEL_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")

# Version metadata directories. Each contains one empty subdirectory whose name is the value.
LABEL, SETTINGS = "_label", "_settings"


class VersionedStore:
    """An append-only store of versions under ``root``, whose labels track what has been loaded.

    ``settings`` identifies the configuration that the tables depend on, such as a grid. Opening a
    store that was written with different settings raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: str = "default"
    ) -> None:
        self.spark = spark
        self._settings = settings
        self.root = Folder(spark, root).path
        matches = map(VERSION_PATTERN.fullmatch, Folder(spark, root).children())
        versions = [int(match[1]) for match in matches if match]
        self._numbers = range(versions[0], versions[-1] + 1) if versions else range(0)
        if (latest := self.latest()) and (
            actual := self._note(latest, SETTINGS)
        ) != settings:
            raise ValueError(f"{root} was written with {actual}, not {settings}")

    def newest_first(self) -> Iterator[str]:
        """Return a lazy iterator over version paths, newest first."""
        self._catch_up()
        return (
            f"{self.root}/{_format_version(number)}"
            for number in reversed(self._numbers)
        )

    def latest(self) -> str | None:
        """Return the path of the latest version, or ``None`` if the store is empty."""
        return next(self.newest_first(), None)

    def next_name(self) -> str:
        """Return the directory name of the next version to be committed."""
        return _format_version(self._numbers.stop)

    def labels(self, last: int | None = None) -> list[str]:
        """Return version labels, oldest first, optionally limited to the ``last`` most recent."""
        return [
            self._note(version, LABEL) for version in islice(self.newest_first(), last)
        ][::-1]

    @contextmanager
    def committing(self, label: str) -> Iterator[str]:
        """Yield a staging path for tables and commit it as the next version on success.

        No version is created if nothing is written. Uses optimistic concurrency control: the commit
        fails if another writer commits first, so it is never based on stale reads within the block.
        """
        if not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label must match {LABEL_PATTERN.pattern}, unlike {label!r}"
            )
        with self._catch_up().publishing() as staging_dir:
            yield staging_dir.path
            if staging_dir.exists():
                (staging_dir / f"{LABEL}/{label}").create()
                (staging_dir / f"{SETTINGS}/{self._settings}").create()

    def read_latest(self, table_name: str, schema: str) -> DataFrame:
        """Read a table from the latest version, or return an empty DataFrame if it is absent."""
        path = f"{self.latest()}/{table_name}"
        table_exists = self.latest() and Folder(self.spark, path).exists()
        return self.read([path] if table_exists else [], schema)

    def read_all(self, table_name: str, schema: str) -> DataFrame:
        """Read an append-only table across all versions."""
        return self.read(
            [f"{self.root}/v*/{table_name}"] if self.latest() else [], schema
        )

    def read(self, paths: Sequence[str], schema: str) -> DataFrame:
        """Read Parquet data from ``paths``, or return an empty DataFrame if there are none."""
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _catch_up(self) -> Folder:
        """Discover new versions without a full listing and return the next version's directory."""
        while (
            next_dir := Folder(self.spark, f"{self.root}/{self.next_name()}")
        ).exists():
            self._numbers = range(self._numbers.start, self._numbers.stop + 1)
        return next_dir

    def _note(self, version_path: str, metadata_key: str) -> str:
        return Folder(self.spark, f"{version_path}/{metadata_key}").children()[0]


def _format_version(number: int) -> str:
    return f"v{number:010d}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in a versioned store with one row per key, updated by upserts.

    An upsert writes only the changed rows, as a delta. Once ``max_changes`` deltas have
    accumulated, the next upsert writes a full snapshot, which bounds read amplification.
    """

    store: VersionedStore
    name: str
    schema: str
    keys: list[str]
    max_changes: int = 16

    def read(self, only: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Read the current rows. ``only`` is an optional key filter, applied before any join."""
        snapshot, deltas = self._parts()
        snapshot_df = only(self.store.read(snapshot, self.schema))
        if not deltas:
            return snapshot_df
        delta_df = only(self.store.read(deltas, self.schema))
        unchanged = snapshot_df.join(delta_df, self.keys, "left_anti").select(
            *snapshot_df.columns
        )
        return unchanged.unionByName(
            delta_df if len(deltas) == 1 else only(self._newest(deltas))
        )

    def upsert(self, version_path: str, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` into a pending version. It must have at most one row per key."""
        snapshot, deltas = self._parts()
        if not snapshot:
            updates_df.write.parquet(f"{version_path}/{self.name}")
        elif len(deltas) < self.max_changes:
            updates_df.write.parquet(f"{version_path}/{self.name}-changes")
        else:
            unchanged = self.read().join(updates_df, self.keys, "left_anti")
            unchanged.unionByName(updates_df).write.parquet(
                f"{version_path}/{self.name}"
            )

    def compact(self) -> None:
        """Commit a new snapshot if any deltas have been written since the last one."""
        with self.store.committing("compaction") as version_path:
            _, deltas = self._parts()
            if deltas:
                self.read().write.parquet(f"{version_path}/{self.name}")

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the deltas written after it."""
        deltas = []
        for version_path in self.store.newest_first():
            table_names = Folder(self.store.spark, version_path).children()
            if self.name in table_names:
                return [f"{version_path}/{self.name}"], deltas
            if f"{self.name}-changes" in table_names:
                deltas.append(f"{version_path}/{self.name}-changes")
        return [], deltas

    def _newest(self, deltas: list[str]) -> DataFrame:
        """Return the latest delta row for each key, relying on paths sorting in version order."""
        delta_df = self.store.read(deltas, self.schema)
        latest_row = F.max_by(F.struct(*delta_df.columns), "_metadata.file_path").alias(
            "newest"
        )
        return delta_df.groupBy(*self.keys).agg(latest_row).select("newest.*")
