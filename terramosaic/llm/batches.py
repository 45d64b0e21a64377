"""Arrow batches cut at group borders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(parts: Iterator[pa.RecordBatch], place: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where each group begins, from sorted batches.

    ``place`` counts the rows of each group from 0.  Only the last, unfinished group is held back until the
    next batch.
    """
    rest = None
    for part in parts:
        table = pa.Table.from_batches([part])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        starts = np.flatnonzero(table.column(place).to_numpy() == 0)
        if not len(starts):
            continue
        rest = table.slice(starts[-1])
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
    if rest is not None and len(rest):
        yield rest, np.array([0])
