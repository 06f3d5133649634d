"""Arrow batches of text, cut to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


def _slices(batches: Iterable[pa.RecordBatch], size: Callable[[pa.RecordBatch], pa.Array], most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the sizes of each slice's rows add up to about ``most``, or one row if that is larger.

    After each slice, Arrow gives its free memory back to the system; a worker
    lives through many tasks and would otherwise keep the most it ever used.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(size(batch), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices that hold about ``most`` bytes of the text ``column``, or one row if that is longer."""
    return _slices(batches, lambda b: pc.binary_length(b.column(column)), most)


def list_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES // 8) -> Iterator[pa.RecordBatch]:
    """Slices that hold about ``most`` items in the lists of ``column``, or one row if that is longer."""
    return _slices(batches, lambda b: pc.list_value_length(b.column(column)), most)


def lists(parts: list[bytes], dtype: np.dtype, arrow_type: pa.DataType) -> pa.Array:
    """A list column from each row's packed values."""
    values = np.frombuffer(b"".join(parts), dtype=dtype)
    ends = np.cumsum([0, *(len(p) // np.dtype(dtype).itemsize for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, type=arrow_type))


def widened(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` with further fields, written as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
