"""Helpers for applying NumPy and Arrow functions to text columns in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from footfall.session import add_package_to_worker_path

SLICE_BYTES = 1 << 18

# Overhead added to each row's text size, to limit the row count in slices of short texts.
_BYTES_PER_ROW = 512
# A worker holds a batch, its results and their copies at once, so Spark's 64 MB default is too big.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 8 << 20


def as_text(column: Column | str) -> Column:
    """Cast a column to valid UTF-8 strings, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_slices(
    row_sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``slice_bytes`` by at most one row."""
    slice_ids = np.cumsum(row_sizes.astype(np.int64) + _BYTES_PER_ROW) // slice_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *boundaries, len(row_sizes)])
    )


def configure_workers(spark: SparkSession) -> None:
    """Make the library importable on Python workers and cap the Arrow batch size if it is unset."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *texts: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``texts`` in an Arrow UDF that returns ``return_type``.

    ``func`` takes one Arrow string array without nulls per column, and returns one value per row.
    """
    configure_workers(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        row_sizes = sum(pc.binary_length(column).to_numpy() for column in columns)
        slices = iter_slices(row_sizes, slice_bytes)
        result = pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )
        # Workers are reused across tasks, and Arrow would otherwise retain its freed buffers.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(process_batch, return_type)(*map(as_text, texts))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
