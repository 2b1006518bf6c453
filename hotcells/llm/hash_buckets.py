"""Multi-level shuffle that co-locates equal hashes using a bounded number of packed rows per slice.

With millions of buckets, a text slice that wrote to every final bucket would emit one row per hash.
Instead, each slice writes to a bounded number of coarse buckets. Each coarse bucket is salted into
sub-partitions (*lanes*) no larger than a final bucket. A lane merges its input and repartitions it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from hotcells.llm.tasks import map_slices

# A slice or lane writes to at most 2 ** FAN_OUT_BITS buckets. FEWEST_BITS ensures that small inputs
# are still distributed.
FAN_OUT_BITS, FEWEST_BITS = 10, 9


@dataclass(frozen=True)
class ShuffleLevel:
    """One shuffle stage, which buckets hashes by their leading ``bits`` bits."""

    bits: int
    lanes: int

    def address(self, hashes: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Split sorted hashes by bucket; return each run's ``bucket``, ``lane`` and offsets."""
        buckets = (hashes >> 64 - self.bits).astype(np.int64)
        offsets = np.flatnonzero(np.diff(buckets, prepend=-1, append=-2))
        task = TaskContext.get()
        lane = (int(hashes.sum()) + (task.partitionId() if task else 0)) % self.lanes
        return {
            "bucket": buckets[offsets[:-1]],
            "lane": np.full(len(offsets) - 1, lane),
        }, offsets


def plan_shuffle_levels(min_buckets: float) -> list[ShuffleLevel]:
    """Return the fewest shuffle levels that produce at least ``min_buckets`` final buckets."""
    total_bits = max(FEWEST_BITS, math.ceil(math.log2(max(min_buckets, 1))))
    num_levels = math.ceil(total_bits / FAN_OUT_BITS)
    level_bits = (
        total_bits * level // num_levels for level in range(1, num_levels + 1)
    )
    return [ShuffleLevel(bits, 2 ** (total_bits - bits)) for bits in level_bits]


def shuffle_to_buckets[Items](
    df: DataFrame,
    levels: list[ShuffleLevel],
    read: Callable[[pa.RecordBatch], Items],
    pack: Callable[[Items, ShuffleLevel], pa.RecordBatch],
    merge: Callable[[pa.Table, ShuffleLevel], Items],
    payload_schema: str,
) -> GroupedData:
    """Pack ``df`` into rows with ``payload_schema`` and group them by final bucket."""
    schema = f"bucket long, lane long, {payload_schema}"

    def make_repacker(
        level: ShuffleLevel, next_level: ShuffleLevel
    ) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(pack(merge(group, level), next_level))

    packed_df = map_slices(df, lambda batch: pack(read(batch), levels[0]), schema)
    for level, next_level in pairwise(levels):
        packed_df = packed_df.groupBy("bucket", "lane").applyInArrow(
            make_repacker(level, next_level), schema
        )
    return packed_df.groupBy("bucket")
