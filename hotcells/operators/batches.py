"""Helpers for the few steps that work on Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def as_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Some numeric columns side by side."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut batches sorted by integer ``keys`` anew, so that no group is split between two tables.

    Each table comes with its rows' group numbers from 0. Unlike ``applyInArrow``, this handles
    thousands of small groups in one call.
    """
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        held.append(batch)
        if all(held[0][key][0] == batch[key][-1] for key in keys):
            continue
        table = pa.Table.from_batches(held)
        groups = _group_numbers(table, keys)
        last_start = np.searchsorted(groups, groups[-1])
        yield table.slice(0, last_start), groups[:last_start]
        held = list(filter(len, table.slice(last_start).to_batches()))
    if held:
        table = pa.Table.from_batches(held)
        yield table, _group_numbers(table, keys)


def _group_numbers(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    values = as_matrix(table, keys)
    return np.cumsum(np.diff(values, axis=0, prepend=values[:1]).any(axis=1))
