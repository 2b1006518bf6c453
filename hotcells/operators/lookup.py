"""Size-aware joins that broadcast a small side to avoid shuffling the large table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.functions.literals import identifier
from hotcells.operators.columns import unique_column_name
from hotcells.runtime import BROADCAST_LIMIT_BYTES
from hotcells.sources.tables import create_small_df

# Per-entry overhead of a broadcast hash table.
ENTRY_BYTES = 32

# A skewed key is salted until each bucket holds at most about 1 / KEY_SHARES of the table's rows.
KEY_SHARES = 4096
FEWEST_ROWS_PER_LANE = 16


def estimate_row_bytes(columns: list[str]) -> Column:
    """Conservatively estimate a row's broadcast size in bytes, for any column types."""
    return F.octet_length(F.struct(*columns).cast("string")) + (
        8 * len(columns) + ENTRY_BYTES
    )


def is_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    ((size_bytes,),) = df.agg(F.sum(estimate_row_bytes(df.columns))).collect()
    return (size_bytes or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. For skewed keys, see :func:`lookup_join`."""
    return F.broadcast(df) if is_small(df, limit) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Broadcast join ``df`` to ``lookup_df`` if it fits, or use a salted join to handle skew."""
    if is_small(lookup_df, limit):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting the skewed keys of ``df`` across tasks.

    A skewed key gets salt buckets in proportion to its row count. Each row of ``df`` is assigned
    one bucket, and matching ``lookup_df`` rows are replicated to all of them. The salt is a hash of
    the row's content and partition id, so it is stable across task retries and also spreads
    duplicate rows. Fewer than ``KEY_SHARES`` keys can be skewed, which bounds the only broadcast.
    """
    hash_col, buckets_col, salt_col = (
        unique_column_name(name, df, lookup_df) for name in ("key", "lanes", "lane")
    )
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys)
    )
    buckets_by_hash = _salt_buckets_by_hash(df.select(key_hash.alias("hash")))
    if not buckets_by_hash:
        return df.join(lookup_df, list(keys), how)
    columns = [list(buckets_by_hash), list(buckets_by_hash.values())]
    bucket_counts = F.broadcast(
        create_small_df(df.sparkSession, columns, f"{hash_col} long, {buckets_col} int")
    )

    def with_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        joined = side.withColumn(hash_col, key_hash).join(
            bucket_counts, hash_col, "left"
        )
        return joined.withColumn(salt_col, salt_expr).drop(hash_col, buckets_col)

    num_buckets = F.coalesce(buckets_col, F.lit(1))
    content = F.struct(*map(identifier, df.columns)).cast("string")
    row_hash = F.xxhash64(content, F.spark_partition_id())
    salted = with_salt(df, F.pmod(row_hash, num_buckets).cast("int"))
    replicated = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def _salt_buckets_by_hash(hashes: DataFrame) -> dict[int, int]:
    """Return the bucket count per skewed key hash, using one rollup for key and total counts."""
    top_keys = (
        hashes.rollup("hash")
        .count()
        .orderBy(F.desc("count"), "hash")
        .limit(KEY_SHARES + 1)
    )
    counts = dict(top_keys.collect())
    bucket_size = max(counts.pop(None, 0) // KEY_SHARES + 1, FEWEST_ROWS_PER_LANE)
    return {
        key: -(-count // bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }


def make_id_filter(
    ids_df: DataFrame, key: str, limit: int = BROADCAST_LIMIT_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to rows whose integer ``key`` is in ``ids_df``.

    The id range is pushed down to the scan, which skips row groups outside it.
    """
    ids = ids_df.select(key)
    ((count, min_id, max_id),) = ids.agg(F.count(key), F.min(key), F.max(key)).collect()
    if not count:
        return lambda df: df.limit(0)
    if count * ENTRY_BYTES <= limit:
        ids = F.broadcast(ids)
    return lambda df: df.where(F.col(key).between(min_id, max_id)).join(
        ids, key, "left_semi"
    )
