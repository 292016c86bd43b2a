"""Utilities for running this package's NumPy code in Spark's Python workers."""

from __future__ import annotations

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from clicktide.folders import Folder
from clicktide.session import new_work_folder

CHUNK_BYTES = 1 << 20

_shipped_to = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors by distributing a zip archive through the shared folder."""
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was submitted with the job as an archive and the executors already have it.
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_work_folder(spark, "code"))
    folder.write_bytes("clicktide-workers.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / "clicktide-workers.zip").uri())
    _shipped_to.add(spark.sparkContext)


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF for a text column. ``make_transform`` runs once per task and returns the per-chunk function."""
    ship_package(SparkSession.active())

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _map_chunks(make_transform(), batches, chunk_bytes)
        release_memory()

    return arrow_udf(process_texts, return_type)


def _map_chunks(
    transform: Callable[[pa.Array], pa.Array],
    batches: Iterator[pa.Array],
    chunk_bytes: int,
) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.concat_arrays(
            [transform(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    **kwargs: object,
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches, **kwargs)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release freed memory to the OS. Otherwise, an idle worker's peak allocation stays unavailable to the JVM."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes`` bytes to bound memory usage. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1, dtype=np.int64
    )
    for start, stop in pairwise(run_bounds(end_offsets // chunk_bytes)):
        yield pc.fill_null(texts[start:stop], "").cast(pa.large_string())


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(keys)]])
        if len(keys)
        else np.zeros(1, np.int64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches. The caller must bound the group size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        elif pending and pending[0][key][0] != batch[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
