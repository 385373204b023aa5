"""Conversions between Arrow and NumPy within a task, in size-limited batches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum bytes of text that a task processes at once. A longer text gets its own batch.
MAX_BATCH_BYTES = 2 * 2**20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A text's token ids are packed with this dtype into one binary value that is opaque to Spark.
ID_TYPE = np.dtype("<u4")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and the default size is 64 MB. The setting is
    not restored, because lazily evaluated DataFrames only read it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_batch_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Apply ``batch_slices`` to the byte lengths of ``texts``, which must not contain nulls."""
    return batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a zero-copy list array over ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over the buffer of ``data``, split at byte ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def gather_lists(
    table: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them in groups delimited by ``offsets``."""
    gathered = table.take(indices)
    return list_array(gathered.offsets.to_numpy()[offsets], gathered.values)


def pack_ids(lists: pa.Array) -> pa.Array:
    """Pack each list of token ids into a binary value. A null list becomes empty bytes."""
    ids = lists.flatten().to_numpy().astype(ID_TYPE)
    return binary_array(ID_TYPE.itemsize * list_offsets(lists), ids)


def unpack_ids(packed: pa.Array) -> pa.Array:
    """Unpack each binary value into a list of token ids. Null becomes an empty list."""
    byte_strings = packed.fill_null(b"").to_pylist()
    ids = np.frombuffer(b"".join(byte_strings), ID_TYPE).astype(np.int32)
    return list_array(
        lengths_to_offsets(list(map(len, byte_strings))) // ID_TYPE.itemsize, ids
    )


def pack_ids_column(ids: Column | str) -> Column:
    """Apply ``pack_ids`` to an array column."""
    return F.arrow_udf(pack_ids, "binary")(ids)


def unpack_ids_column(packed: Column | str) -> Column:
    """Apply ``unpack_ids`` to a binary column."""
    return F.arrow_udf(unpack_ids, "array<int>")(packed)


def id_count(packed: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.length(packed) / ID_TYPE.itemsize).cast("long")
