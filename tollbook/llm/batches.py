"""Utilities for running NumPy code on Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**19
# Lower than Spark's 64 MiB default, since each running task holds several copies of a batch in the JVM and in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert the text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a function that maps a chunk of non-null texts to one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, chunks(texts, chunk_bytes))
        release_memory()

    configure_workers(SparkSession.active())
    udf = arrow_udf(process_batches, return_type)
    return lambda column: udf(sanitize_text(column))


def configure_workers(spark: SparkSession) -> None:
    """Apply low-memory defaults to Python workers, unless already configured, and add the library to their path.

    The path only helps local workers. On a cluster, ship the library with `--py-files`.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    # Share the system allocator so that Arrow can reuse memory freed by NumPy.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (library_root := str(Path(__file__).resolve().parents[2])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` bytes without splitting any text."""
    _, offsets = to_byte_buffers(texts)
    starts = np.flatnonzero(run_starts(offsets[:-1] // chunk_bytes))
    for start, count in zip(starts, np.diff(starts, append=len(texts)), strict=True):
        yield texts.slice(start, count)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the n + 1 offsets that delimit its values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of `values` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Unsigned sums wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
