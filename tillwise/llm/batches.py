"""Helpers for applying vectorized functions to a DataFrame's text column in size-bounded slices."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2**20
# Added to each row's size so that the number of rows per slice is also bounded.
ROW_OVERHEAD = 256


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into contiguous slices. A slice may exceed ``limit``, but by less than the size of its last row."""
    padded_sizes = sizes.astype(np.int64) + ROW_OVERHEAD
    slice_ids = (np.cumsum(padded_sizes) - padded_sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *starts.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield slices of about 1 MB, cleaned by `sanitize_utf8`. Texts are never split, and nulls become empty strings."""
    for row_slice in slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy()):
        yield sanitize_utf8(texts[row_slice].fill_null("").cast(pa.large_string()))


def sanitize_utf8(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Replace each invalid UTF-8 byte with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape")
            for data in texts.view(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped],
            pa.large_string(),
        )
    return texts


def map_texts(
    func: Callable[[pa.LargeStringArray], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives slices from `iter_text_slices` and returns one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )
        release_memory()
        return values

    # Mark as nondeterministic, or Catalyst would re-evaluate the UDF in every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(text_col)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Python workers would otherwise retain it, even when idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where this package cannot be imported."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def to_utf8_buffers(texts: pa.LargeStringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_utf8_buffers(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
