"""Arrow batches of bounded size for the operators that work on whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each slice.

    A row is never cut: a text longer than ``limit`` gets a slice of its own.  A list's
    values count four bytes each.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = (pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type)
                   else pc.binary_length(values))
        sizes = pc.fill_null(lengths, 0).to_numpy(False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def repeat_ids(ids: pa.Array, counts) -> pa.Array:
    """Each id as often as its row has results."""
    return ids.take(pa.array(np.repeat(np.arange(len(ids)), counts)))
