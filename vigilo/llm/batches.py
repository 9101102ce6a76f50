"""Arrow batches in parts of bounded size, so that long texts don't add up in a task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4 << 20


def parts(batch: pa.RecordBatch, column: str, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts in `column` have at most `most` bytes together; a longer text is alone in its slice.

    Afterwards, unused memory goes back to the system, as Spark keeps Python workers for later stages.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    at = 0
    while at < len(batch):
        together = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), most, "right")))
        yield batch.slice(at, together)
        at += together
    pa.default_memory_pool().release_unused()
