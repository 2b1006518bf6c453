"""Streaming file sources: input directories into which batches of Parquet files are moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.functions.clock import epoch_second
from hotcells.runtime import core_count, create_scratch_folder, session_settings
from hotcells.sources.folders import Folder
from hotcells.streaming.job import StreamJob


def read_feed(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Stream the Parquet files under ``input_dir``, reading only the columns in ``schema``."""
    # By default, Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(input_dir, recursiveFileLookup=True)


def arrival_time_bucket(trips: DataFrame, num_buckets: int) -> Column:
    """Bucket ``received_at`` into ``num_buckets`` equal-width intervals, numbered from 0."""
    arrival_sec = epoch_second("received_at")
    min_sec, max_sec = trips.agg(F.min(arrival_sec), F.max(arrival_sec)).first()
    if min_sec is None:
        return F.lit(0)
    return F.floor((arrival_sec - min_sec) * num_buckets / (max_sec - min_sec + 1))


def replay_table(df: DataFrame, batch_id: Column, job: StreamJob) -> None:
    """Replay a table through a streaming job, one micro-batch per ``batch_id`` in ascending order.

    Use this to backtest a job and its thresholds on historical data. State is not reused after the
    replay, so it gets one partition per currently available core.
    """
    spark = df.sparkSession
    scratch_dir = Folder(spark, create_scratch_folder(spark))
    pending_dir = scratch_dir / "waiting"
    input_dir = (scratch_dir / "inbox").create()
    stream_df = read_feed(spark, input_dir.path, job.feed_schema)
    batched_df = df.select(
        *stream_df.columns, F.format_string("%09d", batch_id).alias("delivery")
    )
    batched_df.write.partitionBy("delivery").parquet(pending_dir.path)

    # The next batch is always ready, so skip no-data micro-batches that only advance the watermark.
    with session_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        queries = job.start(stream_df, partitions=core_count(spark))
    try:
        for name in pending_dir.children():
            (pending_dir / name).move_to(input_dir / name)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
