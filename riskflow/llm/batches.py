"""Helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TARGET_BATCH_SIZE = 4 * 2**20
_RECORD_OVERHEAD_SIZE = 1024


def portions(
    batches: Iterable[pa.RecordBatch], column: str, size: int = TARGET_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``size`` bytes or elements of a column.

    A task's working memory then follows this size, or its longest row, and not the batch.
    """
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = measure(values).fill_null(0).to_numpy()
        portion_nos = sizes_to_offsets(sizes)[:-1] // size
        starts = np.flatnonzero(np.diff(portion_nos, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_record_batches(
    records: Iterable[dict[str, Any]], schema: pa.Schema, largest_field: str
) -> Iterator[pa.RecordBatch]:
    """Gather records into batches of about ``PORTION_SIZE``, judged by their largest field."""
    gathered, size = [], 0
    for record in records:
        gathered.append(record)
        size += _RECORD_OVERHEAD_SIZE + len(record[largest_field] or "")
        if size >= TARGET_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(gathered, schema)
            gathered, size = [], 0
    if gathered:
        yield pa.RecordBatch.from_pylist(gathered, schema)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
