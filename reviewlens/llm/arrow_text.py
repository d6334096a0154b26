"""Vectorised access to text columns inside Arrow batches.

``mapInArrow`` functions see whole record batches. These helpers expose the
UTF-8 bytes of a text column as one numpy array with document offsets, in
slices of bounded size, so that byte and word work runs once per slice
instead of once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 19


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, offsets)``: ``data`` holds the bytes of the rows'
    texts back to back and ``offsets`` the start of each plus the end. Null
    texts count as empty."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            part = offsets[row:end + 1]
            yield batch.slice(row, end - row), data[part[0]:part[-1]], part - part[0]
            row = end


def text_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and int64 offsets of a string array; nulls are empty."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if array.null_count:
        array = array.fill_null("")
    width = np.int64 if pa.types.is_large_string(array.type) else np.int32
    _, raw_offsets, raw_data = array.buffers()
    if len(array) == 0 or raw_offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    offsets = np.frombuffer(raw_offsets, width)[array.offset:array.offset + len(array) + 1].astype(np.int64)
    data = np.frombuffer(raw_data, np.uint8) if raw_data is not None else np.zeros(0, np.uint8)
    return data, offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each ``[offsets[i], offsets[i + 1])``; empty
    segments sum to zero."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
