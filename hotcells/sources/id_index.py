"""A persisted table that uses file-level min/max statistics to look up ids without a full scan."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.operators.box_join import BoxJoin, Span
from hotcells.operators.lookup import make_id_filter
from hotcells.sources.versioned import VersionedStore

FILE_SCHEMA = "file string, low bigint, high bigint, size bigint"
ROWS_PER_FILE = 2**20


@dataclass(frozen=True)
class IdIndex:
    """Parquet files sorted by an integer ``key``, with a manifest of their key ranges.

    A batch reads only the files whose key range contains one of its ids. An update rewrites just
    those files, compacting any small files along with them. The cost of a batch therefore scales
    with its size, and the file count scales with the number of rows rather than batches. Once the
    index exists, every version of the store must update it.
    """

    store: VersionedStore
    name: str
    schema: str
    rows_per_file: int = ROWS_PER_FILE
    key: str = "trip_id"

    def open(self, keys_df: DataFrame) -> IndexLookupResult:
        """Find the files that may contain the keys in ``keys_df``, which should be materialized."""
        manifest = self._files()
        range_join = BoxJoin(
            manifest, [Span(self.key, "low", "high", tile=self.rows_per_file)]
        )
        matched = range_join.pairs(keys_df.select(self.key)).select(manifest.columns)
        small = manifest.where(f"4 * size < {self.rows_per_file:d}")
        files = sorted(
            name for (name,) in matched.union(small).select("file").distinct().collect()
        )
        df = self.store.read(
            [f"{self.store.root}/{name}" for name in files], self.schema
        )
        return IndexLookupResult(
            self, files, df, df.transform(make_id_filter(keys_df, self.key))
        )

    def write(
        self, version_path: str, df: DataFrame, replaced_files: list[str]
    ) -> None:
        """Write ``df`` to a pending version, replacing ``replaced_files`` in the manifest."""
        path = f"{version_path}/{self.name}"
        file_count = max(1, math.ceil(df.count() / self.rows_per_file))
        sorted_df = df.repartitionByRange(file_count, self.key).sortWithinPartitions(
            self.key
        )
        sorted_df.write.parquet(path)
        file_path = F.concat(
            F.lit(f"{self.store.next_name()}/{self.name}/"), "_metadata.file_name"
        )
        by_file = self.store.read([path], self.schema).groupBy(file_path.alias("file"))
        new_entries = by_file.agg(F.min(self.key), F.max(self.key), F.count("*"))
        retained_entries = self._files().where(~F.col("file").isin(replaced_files))
        retained_entries.union(new_entries).hint("rebalance").write.parquet(
            f"{path}-files"
        )

    def _files(self) -> DataFrame:
        return self.store.read_latest(f"{self.name}-files", FILE_SCHEMA)


@dataclass(frozen=True)
class IndexLookupResult:
    """The ``files`` a lookup selected, all their ``rows``, and the matching rows in ``found``."""

    index: IdIndex
    files: list[str]
    rows: DataFrame
    found: DataFrame

    def upsert(self, version_path: str, updates_df: DataFrame) -> None:
        """Insert or replace rows. Every key in ``updates_df`` must have been part of the lookup."""
        unchanged_df = self.rows.join(updates_df, self.index.key, "left_anti")
        self.index.write(version_path, unchanged_df.unionByName(updates_df), self.files)
