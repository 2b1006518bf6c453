"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hotcells.runtime import session_settings
from hotcells.sources.folders import Folder
from hotcells.sources.tables import create_empty_df
from hotcells.sources.versioned import VersionedStore

RAW_PICKUP_SCHEMA = (
    "tpep_pickup_datetime string, pickup_longitude string, pickup_latitude string"
)


class StreamJob(ABC):
    """One or more streaming queries over a feed, with tables and checkpoints under ``root``."""

    feed_schema = f"trip_id bigint, {RAW_PICKUP_SCHEMA}, received_at timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the job, or resume from its checkpoints, with any ``DataStreamWriter`` trigger.

        ``partitions`` is the number of shuffle partitions and defaults to the session setting. A
        stateful job keeps the partition count from its first run and writes state files for every
        partition in each micro-batch.
        """
        settings = self._settings()
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writers = [
            writer.option("checkpointLocation", self._checkpoint(query_name))
            for query_name, writer in self._writers(stream_df).items()
        ]
        with session_settings(self.spark, settings):
            return [(w.trigger(**trigger) if trigger else w).start() for w in writers]

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input so far. Call between micro-batches or after stopping."""

    @abstractmethod
    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    def _settings(self) -> dict[str, str]:
        """Return SQL settings for the job's queries, which capture them at startup."""
        return {}

    def _checkpoint(self, query_name: str) -> str:
        return f"{self.root}/checkpoints/{query_name}"

    def _to_table(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends to ``<root>/<name>`` via Spark's exactly-once file sink."""
        return df.writeStream.format("parquet").option("path", f"{self.root}/{name}")

    def _table(self, name: str, schema: str) -> DataFrame:
        table_dir = Folder(self.spark, f"{self.root}/{name}")
        if not table_dir.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(table_dir.path)


class StatefulJob(StreamJob):
    """A job that aggregates in the state store, with key cardinality bounded by a grid or layer."""

    def _open_state(
        self, query_name: str, schema: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the key-value rows still in a query's state store and apply ``transform``."""
        if not Folder(self.spark, f"{self._checkpoint(query_name)}/commits").children():
            return create_empty_df(self.spark, schema)
        return transform(
            self.spark.read.format("statestore").load(self._checkpoint(query_name))
        )


def make_idempotent_batch_writer(
    store: VersionedStore, write_batch: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``write_batch`` in a ``foreachBatch`` function that commits one version per batch.

    Spark may replay the last batch after a restart. The latest version's label shows whether that
    batch was already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        with store.committing(label) as version_path:
            if label not in store.labels(last=1):
                write_batch(batch_df, version_path)
            else:
                # An already committed batch must still run for Spark to update the state store.
                batch_df.write.format("noop").mode("append").save()

    return commit_batch
