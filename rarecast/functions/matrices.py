"""Arrow and NumPy conversion helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length double lists to a matrix, one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), len(vectors[0]))


def coalesce_arrays(
    arrays: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.ChunkedArray]:
    """Combine consecutive arrays until they reach ``target_bytes``. Never yields an empty array."""
    buffer, buffered_bytes = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.chunked_array(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.chunked_array(buffer)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time to limit memory use for large rows."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield from batch.slice(row_idx, 1).to_pylist()
